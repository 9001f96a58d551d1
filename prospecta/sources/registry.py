"""Registry tables (establishments, companies, partners) and the current snapshot.

The tables hold several monthly snapshots (``competencia``) with late loads and exact
repeats. The current snapshot is the greatest month of the establishments table; every
lead job works on that month only, each site or company once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("establishments", "companies", "partners")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One registry table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int) -> DataFrame:
    """The files of one table under ``root`` as a stream, whether the table is a single Parquet
    file or a folder of them.

    File streams take a plain path for a folder, so the name is given as a pattern.
    """
    folder = root.rstrip("/")
    return (
        spark.readStream.schema(read_table(spark, root, name).schema)
        .option("basePath", folder)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def latest_month(establishments: DataFrame) -> str:
    """Greatest snapshot month of the establishments table.

    One scalar comes back to the driver, so later filters on the month are literals
    that reach the Parquet scan (and prune month partitions of a partitioned table).
    """
    month = establishments.agg(F.max("competencia").alias("m")).first()["m"]
    if month is None:
        raise ValueError("the establishments table holds no snapshot month")
    return month


def month_rows(df: DataFrame, month: str, key: tuple[str, ...] | None) -> DataFrame:
    """Rows of one month, each copy once.

    Rows equal in ``key`` within a month are exact copies of one record, so a hash
    ``distinct`` keeps exactly one row per key; ``key=None`` keeps all rows.
    """
    rows = df.filter(F.col("competencia") == F.lit(month))
    if key is None:
        return rows
    return rows.distinct()


@dataclass
class Snapshot:
    """The current month of the three registry tables.

    Repeated copies are still present: each consumer filters and projects first and
    de-duplicates only what it keeps, which is far cheaper on the full tables.
    """

    month: str
    establishments: DataFrame
    companies: DataFrame
    partners: DataFrame


def snapshot(
    establishments: DataFrame, companies: DataFrame, partners: DataFrame, month: str | None = None
) -> Snapshot:
    """Current-month rows of the three tables, repeats included.

    Consumers project the columns they need and then de-duplicate (copies are identical
    rows), so scans read only those columns.
    """
    month = month or latest_month(establishments)
    return Snapshot(
        month=month,
        establishments=month_rows(establishments, month, None),
        companies=month_rows(companies, month, None),
        partners=month_rows(partners, month, None),
    )


def read_snapshot(spark: SparkSession, root: str, month: str | None = None) -> Snapshot:
    """Current snapshot of the registry tables stored under ``root``."""
    est, comp, part = (read_table(spark, root, t) for t in TABLES)
    return snapshot(est, comp, part, month)
