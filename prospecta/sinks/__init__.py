"""Writers for extracts, lead tables, segment outputs and contact files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Header CSV, comma separated, '"' quoted and escaped, UTF-8; blanks around values stay."""
    (
        df.write.mode(mode)
        .partitionBy(*partition_by)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_leads(df: DataFrame, path: str) -> None:
    """The enriched lead table as Snappy Parquet, replacing the previous one."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_lines(df: DataFrame, column: str, path: str, order: str = "position") -> None:
    """One value per line, in ``order``; range partitioning keeps files in order."""
    df.orderBy(order).select(F.col(column).cast("string")).write.mode("overwrite").text(path)


def write_segments(members: DataFrame, columns, names, path: str) -> None:
    """One Parquet output per segment under ``path/segment=<name>``.

    ``members`` holds (segment, position, columns...). Segments without rows still get an
    output folder holding the schema, so every segment can be read back. Ranges of
    positions are written by different tasks, so a segment that holds most leads becomes
    several files, in order.
    """
    spark = members.sparkSession
    keep = ["segment", "position", *columns]
    rows = members.select(*keep)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, "segment", "position").sortWithinPartitions("segment", "position").write.mode(
        "overwrite"
    ).partitionBy("segment").parquet(path)
    present = {r["segment"] for r in rows.select("segment").distinct().collect()}
    empty = spark.createDataFrame([], rows.drop("segment").schema)
    for name in names:
        if name not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/segment={name}")
