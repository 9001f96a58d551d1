"""Continuous ingestion of registry archives as they land.

The landing listing is read as a stream of arriving files (oldest modification time
first). Every micro-batch lands its selected archives of every month folder through the
same decode/parse/write path as the monthly ingestion and writes its per-archive ledger rows
under the batch id. Replaying a batch replaces them, and of a path that arrives again the
newest batch counts, so every file counts once, also across restarts from the stream
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.plans import ingest
from prospecta.session import checkpoint_dir, scratch_path
from prospecta.sources import landing
from prospecta.sources.registry import stream_table

STREAM_LEDGER = "_stream_ledger"
SUMMARY_COLUMNS = ("archive_group", "competencia", "archives", "rows_written", "rows_dropped", "nul_bytes")


def newest_of_each_path(archives: DataFrame) -> DataFrame:
    """Of files that a batch lists more than once, those with the latest modification time."""
    latest = archives.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    return archives.join(latest, ["path", "modification_time"], "left_semi")


def land_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    archives = newest_of_each_path(landing.selected_archives(batch))
    if archives.select("path").limit(1).count() == 0:
        return
    ledger = ingest.land_archives(spark, archives, out)
    ledger.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{out}/{STREAM_LEDGER}/batch_id={batch_id}"
    )


def run_landing_stream(stream: DataFrame, out: str, trigger_once: bool = True):
    checkpoint_dir(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(lambda df, i: land_batch(df, i, out)).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def current_archives(spark: SparkSession, out: str) -> DataFrame:
    """The newest ledger row of every path that has arrived."""
    ledger = spark.read.parquet(f"{out}/{STREAM_LEDGER}")
    newest = ledger.groupBy("path").agg(F.max("batch_id").alias("batch_id"))
    return ledger.join(newest, ["path", "batch_id"], "left_semi")


def read_streamed(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One registry table with the current rows of all months that have arrived."""
    return ingest.read_archives(spark, out, table, current_archives(spark, out))


def stream_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per (archive_group, competencia) over every file landed so far."""
    return (
        current_archives(spark, out)
        .groupBy("archive_group", "competencia")
        .agg(
            F.count(F.lit(1)).alias("archives"),
            *[F.sum(c).cast("long").alias(c) for c in ("rows_written", "rows_dropped", "nul_bytes")],
        )
        .select(*SUMMARY_COLUMNS)
    )


def ingest_landing_stream(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Stream ``<root>/landing_files.parquet`` into registry tables under ``out`` (default:
    a new folder under the checkpoint folder) and return the per-group, per-month summary."""
    out = out or scratch_path(spark, "landing-stream")
    run_landing_stream(stream_table(spark, root, "landing_files", max_files_per_trigger), out)
    return stream_summary(spark, out)
