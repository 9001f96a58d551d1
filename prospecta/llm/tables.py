"""Reading corpus tables and storing intermediate ones in the run's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prospecta.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps then read the rows instead of computing them again, a lost executor costs
    one task, and the planner knows the real size when it picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
