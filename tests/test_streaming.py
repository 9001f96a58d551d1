"""Streaming jobs on files that arrive one by one, against batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from prospecta.schemas import SITE_KEY
from prospecta.streaming import site_state


def write_arrivals(frames, folder: str) -> None:
    """Write each frame as its own Parquet file, in order, like files landing over time."""
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival={i:03d}"))


def expected_state(rows):
    order = Window.partitionBy(*SITE_KEY).orderBy(F.col("competencia").desc(), F.col("loaded_at").asc())
    return rows.withColumn("_r", F.row_number().over(order)).filter("_r = 1").select(
        *SITE_KEY, *site_state.STATE_COLUMNS
    )


def test_site_state_keeps_the_newest_month_across_late_arrivals(spark, tiny, scratch_dir):
    rows = spark.read.parquet(f"{tiny}/establishments.parquet")
    ordered = rows.withColumn("_b", F.ntile(4).over(Window.orderBy("loaded_at")))
    frames = [ordered.filter(F.col("_b") == b).drop("_b") for b in range(1, 5)]
    source = os.path.join(scratch_dir, "source")
    write_arrivals(frames[:2], source)
    stream = (
        spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(source)
    )
    out = os.path.join(scratch_dir, "state")
    site_state.run_site_state(stream, out, merge_every=3)
    write_arrivals(frames, source)
    stream = (
        spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(source)
    )
    site_state.run_site_state(stream, out, merge_every=3)
    got = sorted(tuple(r) for r in site_state.read_state(spark, out).collect())
    assert got == sorted(tuple(r) for r in expected_state(rows).collect())
    site_state.run_site_state(stream, out, merge_every=3)
    assert sorted(tuple(r) for r in site_state.read_state(spark, out).collect()) == got


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_site_state_survives_a_stop_during_a_merge(spark, tiny, scratch_dir, monkeypatch):
    rows = spark.read.parquet(f"{tiny}/establishments.parquet")
    ordered = rows.withColumn("_b", F.ntile(3).over(Window.orderBy("loaded_at")))
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "state")
    write_arrivals([ordered.filter(F.col("_b") == b).drop("_b") for b in (1, 2)], source)
    stream = lambda: (
        spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(source)
    )

    def stopped(session, folder):
        # Half a merge, made up for the test: rows are there, the end marker is not.
        half = os.path.join(folder, "merged", "000000000001-half")
        rows.select(*SITE_KEY, *site_state.STATE_COLUMNS).limit(5).write.parquet(half)
        os.remove(os.path.join(half, "_SUCCESS"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(site_state, "read_state", stopped)
        with pytest.raises(StreamingQueryException):
            site_state.run_site_state(stream(), out, merge_every=2)
    site_state.run_site_state(stream(), out, merge_every=2)
    before = _files(out)
    small = ordered.filter(F.col("_b") == 3).drop("_b")
    small.coalesce(1).write.parquet(os.path.join(source, "arrival=002"))
    site_state.run_site_state(stream(), out, merge_every=2)
    after = _files(out)
    assert before.items() <= after.items()
    assert all("changes/batch=2" in f for f in after.keys() - before.keys())
    got = sorted(tuple(r) for r in site_state.read_state(spark, out).collect())
    assert got == sorted(tuple(r) for r in expected_state(rows).collect())


def test_registered_site_state_job_reads_the_whole_table(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/establishments.parquet")
    got = site_state.latest_site_state_stream(spark, tiny)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected_state(rows).collect())


def test_site_state_is_read_from_a_table_in_several_files(spark, tiny, scratch_dir):
    rows = spark.read.parquet(f"{tiny}/establishments.parquet")
    rows.repartition(3).write.parquet(os.path.join(scratch_dir, "establishments.parquet"))
    got = site_state.latest_site_state_stream(spark, scratch_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected_state(rows).collect())
