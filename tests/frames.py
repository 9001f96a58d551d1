"""Helpers that compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

REGISTRY_TABLES = ("establishments", "companies", "partners", "landing_files")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in REGISTRY_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, digits):.10g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return round(float(v), digits) + 0.0
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, digits: int = 6, show: int = 5) -> str:
    """'' when both row multisets agree (doubles to ``digits`` places), else a report."""
    a, b = normalise(spark_rows, digits), normalise(sql_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark={sum(a.values())} rows sql={sum(b.values())} rows; "
             f"{sum(only_a.values())} only in spark, {sum(only_b.values())} only in sql"]
    lines += ["  spark: " + repr(r) for r in list(only_a)[:show]]
    lines += ["  sql:   " + repr(r) for r in list(only_b)[:show]]
    return "\n".join(lines)
