"""The monthly refresh end to end on the landing table, run twice into one folder."""

from __future__ import annotations

import os

from prospecta.plans import refresh


def snapshot_of(spark, folder: str):
    return sorted((tuple(r) for r in spark.read.parquet(folder).collect()), key=repr)


def site_record(key: str) -> bytes:
    values = [key, "0001", "00", "1", "", "02", "", "", "", "", "20200101", "4110700", *[""] * 9, "11", "33334444", *[""] * 7]
    return ";".join(f'"{v}"' for v in values).encode()


def partner_record(key: str, document: str) -> bytes:
    return f'"{key}";"2";"ANA";"{document}";"49";"20200101";;;;"00";"5"'.encode()


def test_backfill_equals_the_refresh_of_its_newest_month(spark, tiny, scratch_dir):
    rows = {r["competencia"]: r for r in refresh.backfill_registry_months(spark, tiny).collect()}
    newest = refresh.monthly_refresh(spark, tiny, scratch_dir).first()
    # Ages are taken on another day, which can change who is too young but not the counts of rows.
    assert [rows[newest["competencia"]][c] for c in ("leads", "partners", "groups")] == [newest[c] for c in ("leads", "partners", "groups")]
    assert all(r["qualified"] + r["blacklisted"] == r["leads"] for r in rows.values())
