"""Join conditions for keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(*columns: tuple[Column, Column]) -> Column:
    """Equality of column pairs, as a join condition that Spark can split under skew.

    A side that is already partitioned by the plain column (an aggregate, for instance)
    gets no exchange of its own, and then a hub's rows all meet in one task. Comparing
    structs makes both sides plain exchanges, whose large partitions are split. Two nulls
    count as equal.
    """
    return F.struct(*(a.alias(f"k{i}") for i, (a, _) in enumerate(columns))) == F.struct(
        *(b.alias(f"k{i}") for i, (_, b) in enumerate(columns))
    )
