"""Turns a table of raw documents into training sequences.

Each stage takes what the one before it kept, as (spark, docs, folder), where ``folder``
also holds the ``benchmark`` table. ``run`` stores every stage's result as Parquet in the
folder that ``spark.checkpoint.dir`` names, so a failed run can be looked into there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prospecta.llm import benchmark_overlap, host_quality, near_duplicates, packing, personal_data
from prospecta.llm.tables import stored, table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules, which are stricter on poor hosts."""
    return host_quality.keep_good(docs)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return benchmark_overlap.without_overlap(docs, table(spark, folder, "benchmark"))


def masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data, plain or disguised."""
    return personal_data.without_personal_data(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicate_groups),
    ("decontamination", decontamination),
    ("personal data", masking),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
