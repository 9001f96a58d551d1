"""Ordered outputs: 1-based positions over a whole table, and top-k lists.

A window ordered over the whole table (no PARTITION BY) pulls every row into one task.
``with_position`` instead range-partitions the rows on the sort keys, numbers them
inside each partition, and adds the sizes of the earlier partitions, which form a tiny
table (one row per partition and group). The numbered rows are checkpointed first so
that both passes see exactly the same partitions, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospecta.session import checkpoint_dir

_PID, _RID, _FIRST, _OFFSET = "_pos_pid", "_pos_rid", "_pos_first", "_pos_offset"


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within its group.

    ``order`` must make the order total (end it with a unique key). ``partition_by``
    columns should have few distinct values (segments, not companies); the offsets
    table holds one row per (range partition, group) and is broadcast.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in partition_by] + list(order)
    # Without a number of partitions, Spark merges small ones before they are numbered.
    numbered = (
        df.repartitionByRange(*([partitions] if partitions else []), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    groups = list(partition_by)
    sizes = numbered.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_RID).alias(_FIRST)
    )
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn(
        _OFFSET, F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    ).drop("_n")
    return (
        numbered.join(F.broadcast(offsets), [_PID, *groups], "inner")
        .withColumn(name, (F.col(_OFFSET) + F.col(_RID) - F.col(_FIRST) + 1).cast("long"))
        .drop(_PID, _RID, _FIRST, _OFFSET)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based place.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a merge of
    at most k rows per partition, so only k rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def by_score(score: str = "lead_score", key: str = "cnpj") -> list[Column]:
    """Best score first, the key breaking ties."""
    return [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()]


def by_capital(capital: str = "capital_social", key: str = "cnpj") -> list[Column]:
    return [F.col(capital).desc_nulls_last(), F.col(key).asc_nulls_last()]


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    partition_by: Sequence[str] = (),
    name: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows up to and including this one in
    ``order`` within its group.

    Rows are range-partitioned on (group, order), so a group holding a third of all rows
    is spread over many tasks. Each task sums its own rows; the totals of the earlier
    partitions of the same group come from a tiny broadcast table. ``order`` must be total.
    """
    checkpoint_dir(df.sparkSession)
    groups = list(partition_by)
    keys = [F.col(c).asc_nulls_last() for c in groups] + list(order)
    ranged = (
        df.repartitionByRange(*([partitions] if partitions else []), *keys)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy(_PID, *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = ranged.groupBy(_PID, *groups).agg(F.sum(weight).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn(_OFFSET, F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    return (
        ranged.withColumn("_pos_local", F.sum(weight).over(inside))
        .join(F.broadcast(offsets), [_PID, *groups], "inner")
        .withColumn(name, F.col(_OFFSET) + F.col("_pos_local"))
        .drop(_PID, _OFFSET, "_pos_local")
    )
