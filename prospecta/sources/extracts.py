"""Readers for the stored sector extract (CSV) and the enriched lead table (Parquet).

The CSV writer leaves null fields empty and writes empty text as ``""``. The readers
set the null marker to a NUL character, which registry text never contains (decoding
removes NUL bytes), so an unquoted empty field reads as null and ``""`` as empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.schemas import SECTOR_PARTNER_COLUMNS, extract_schema, string_schema

NULL_MARKER = "\u0000"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The sector extract CSV with an explicit schema: keys, codes and phones stay text."""
    return (
        spark.read.schema(extract_schema())
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def read_sector_partners(spark: SparkSession, path: str | None) -> DataFrame:
    """The partner extract CSV; a missing extract reads as an empty table."""
    schema = string_schema(SECTOR_PARTNER_COLUMNS)
    if path is None:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .csv(path)
    )


def read_leads(spark: SparkSession, path: str) -> DataFrame:
    """The enriched lead table; a null cnpj reads as ''."""
    df = spark.read.parquet(path)
    return df.withColumn("cnpj", F.coalesce(F.col("cnpj"), F.lit("")))
