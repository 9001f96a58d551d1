"""Writers: exact round trips of the extract, lead table, segments and contact files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from prospecta import sinks
from prospecta.operators import contacts, reports, segments
from prospecta.plans.leads import LeadRun
from prospecta.sources import extracts
from tests.builders import extract_rows, lead


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_extract_csv_round_trip_keeps_text_and_empty_values(spark, scratch_dir):
    # Made-up rows with leading zeros, quotes, separators, line breaks and empty text.
    df = extract_rows(spark, [
        lead("00000001", razao_social='ALFA "X", LTDA', capital_social=1500.5, cep="01001000",
             telefone1="0800", complemento="SALA 1\nBLOCO 2", email="", bairro=" blank \t"),
        lead("00000002", razao_social=None, capital_social=None, uf="SP"),
    ])
    path = os.path.join(scratch_dir, "extract")
    sinks.write_csv(df, path)
    back = extracts.read_extract(spark, path)
    assert rows(back) == rows(df)
    assert back.filter(F.col("cnpj_basico") == "00000001").first()["cep"] == "01001000"


def test_lead_table_and_segments_round_trip(spark, small, scratch_dir):
    run = LeadRun(spark, small)
    path = os.path.join(scratch_dir, "leads")
    sinks.write_leads(run.leads, path)
    stored = extracts.read_leads(spark, path)
    assert rows(stored) == rows(run.leads)
    members = segments.segment_membership(stored)
    display = list(reports.REPORT_PRESET) + ["motivo_exclusao"]
    out = os.path.join(scratch_dir, "segments")
    sinks.write_segments(members.select("segment", "position", *display), display, segments.SEGMENT_NAMES, out)
    back = spark.read.parquet(out)
    assert sorted(r["segment"] for r in back.select("segment").distinct().collect()) == sorted(
        r["segment"] for r in members.select("segment").distinct().collect()
    )
    for name in segments.SEGMENT_NAMES:
        assert os.path.isdir(os.path.join(out, f"segment={name}"))
    reasons = back.filter(F.col("segment") == "lista_negra").agg(F.count_if(F.col("motivo_exclusao") == "")).first()[0]
    assert reasons == 0


def test_contact_files_hold_one_value_per_line(spark, small, scratch_dir):
    scored = LeadRun(spark, small).scored
    phones = contacts.phone_list(scored)
    path = os.path.join(scratch_dir, "phones")
    sinks.write_lines(phones, "telefone", path)
    lines = [r["value"] for r in spark.read.text(path).collect()]
    assert lines == [r["telefone"] for r in phones.orderBy("position").collect()]


def test_exports_follow_view_order(spark, small, scratch_dir):
    from prospecta.plans import exports

    run = LeadRun(spark, small)
    slice_path = os.path.join(scratch_dir, "slice")
    exports.write_export_slice(spark, small, slice_path, n=100)
    written = spark.read.option("header", True).csv(slice_path)
    assert written.columns == list(reports.LIST_PRESET)
    expected = [r["cnpj"] for r in contacts.export_slice(run.scored, 100).orderBy("position").collect()]
    assert [r["cnpj"] for r in written.collect()] == expected
    contact_path = os.path.join(scratch_dir, "contacts")
    exports.write_contact_list(spark, small, contact_path)
    back = spark.read.option("header", True).csv(contact_path)
    assert [r["cnpj"] for r in back.collect()] == [
        r["cnpj"] for r in contacts.contact_list(run.scored).orderBy("position").collect()
    ]
