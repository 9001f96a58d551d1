"""Latest known record of every establishment, maintained from a stream of registry rows.

Rows arrive in load order, and a row of an older month can arrive after newer ones. Each
micro-batch is reduced to one row per site key (greatest month, earliest load among
copies) and added to ``changes`` in a folder of its own. From time to time everything is
merged into a new table under ``merged``; the state is the newest whole merge and the
changes since.

Files are only ever added, so a stop at any moment loses nothing, and a small batch costs
no more than its own rows. Both rules are maximums: the state does not depend on the order
of rows or on how they are cut into batches, and a batch that is replayed after a failure
changes nothing. Merges before the newest, and changes that it covers, can be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.schemas import SITE_KEY
from prospecta.session import scratch_path
from prospecta.sources.registry import stream_table

STATE_COLUMNS = ("situacao_cadastral", "email", "cnae_principal", "competencia", "loaded_at")
_SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'loaded_at' else 'string'}" for c in (*SITE_KEY, *STATE_COLUMNS))
MERGE_EVERY = 20


def latest_per_site(rows: DataFrame) -> DataFrame:
    """One row per site key: the greatest month, and among its copies the first loaded."""
    rank = F.struct(F.col("competencia"), (-F.unix_micros(F.col("loaded_at"))).alias("first"))
    best = F.max_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), rank)
    return rows.groupBy(*SITE_KEY).agg(best.alias("s")).select(
        *SITE_KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS]
    )


def _newest_merge(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """The last batch in the newest merge that was written to its end, and its folder."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(f"{out}/merged")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    for name in sorted(names, reverse=True):
        if fs.exists(new_path(f"{out}/merged/{name}/_SUCCESS")):
            return int(name.split("-")[0]), f"{out}/merged/{name}"
    return -1, None


def read_state(spark: SparkSession, out: str) -> DataFrame:
    """The latest record of every site that the stream into ``out`` has seen."""
    last, merged = _newest_merge(spark, out)
    changes = spark.read.schema(f"{_SCHEMA}, batch long").parquet(f"{out}/changes")
    rows = changes.filter(F.col("batch") > last).drop("batch")
    if merged:
        rows = rows.unionByName(spark.read.schema(_SCHEMA).parquet(merged))
    return latest_per_site(rows)


def upsert(batch: DataFrame, number: int, out: str, merge_every: int = MERGE_EVERY) -> None:
    """Add one batch of rows to the state under ``out``."""
    changes = latest_per_site(batch).withColumn("batch", F.lit(number).cast("long"))
    changes.write.mode("append").partitionBy("batch").parquet(f"{out}/changes")
    if (number + 1) % merge_every == 0:
        read_state(batch.sparkSession, out).write.parquet(f"{out}/merged/{number:012d}-{uuid.uuid4().hex[:8]}")


def run_site_state(stream: DataFrame, out: str, merge_every: int = MERGE_EVERY, trigger_once: bool = True):
    """Start (and, with ``trigger_once``, finish) the stream that keeps the state under
    ``out``. Its checkpoint numbers the batches, so it belongs to the state: move or delete
    the folder as a whole."""
    writer = (
        stream.select(*SITE_KEY, *STATE_COLUMNS)
        .writeStream.foreachBatch(lambda df, number: upsert(df, number, out, merge_every))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def latest_site_state_stream(spark: SparkSession, root: str, out: str | None = None,
                             max_files_per_trigger: int = 1, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Stream ``<root>/establishments.parquet`` into a current state under ``out`` (default: a
    new folder under the checkpoint folder) and return that state.

    ``merge_every`` sets after how many batches the whole state is written anew: fewer make
    reading cheaper, more make writing cheaper."""
    out = out or scratch_path(spark, "site-state")
    run_site_state(stream_table(spark, root, "establishments", max_files_per_trigger), out, merge_every)
    return read_state(spark, out)
