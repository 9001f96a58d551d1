"""Removes lines that several documents share, such as menus, notices and signatures.

Every document is exploded into its lines, which are compared by a checksum of the line in
small letters and without the space around it. The documents of each checksum are counted,
the lines over the threshold are marked in all documents but the first, and each document is
put together again from the places that are left. Only checksums and places are shuffled to
find the lines; the texts move once, when they meet their marked places.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table

SPACE = " \t\n\x0b\f\r"
LEAST_LENGTH = 10
LEAST_DOCUMENTS = 2


def line_keys(text: Column) -> Column:
    """What the lines of a text are compared by: no space around them, A-Z as small letters."""
    folded = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def without_places(text: Column, places: Column) -> Column:
    """``text`` without the lines at the sorted ``places``, from 0."""

    def joined(lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), places)
        after = F.concat(places, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")

    return F.transform(F.array(F.split(text, "\n")), joined)[0]  # splits the text only once


def without_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """``docs`` with shorter texts, and the columns ``n_lines`` (before) and ``n_dropped``.

    A line of ``least_length`` characters or more that ``least_documents`` documents hold
    stays in the one with the smallest ``key`` only, there as often as it occurs. Rows with
    the same key are one document; rows without a key are one too, which comes last. A null
    text is one empty line and stays null. Other columns may have any names, but those of the
    two results are replaced.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(
        F.struct(*own).alias("doc"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body")
    ).withColumn("version", F.xxhash64("body"))
    lines = stored(
        rows.select("id", "version", F.posexplode(line_keys(F.col("body"))).alias("place", "line"))
        .filter(F.char_length("line") >= least_length)
        .select("id", "version", "place", F.md5("line").alias("line")),
        "lines",
    )
    holders = F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))
    shared = lines.groupBy("line").agg(F.min("id").alias("first"), holders.alias("holders"))
    shared = stored(shared.filter(F.col("holders") >= least_documents).select("line", "first"), "shared-lines")
    marked = lines.join(shared, "line").filter(~F.col("id").eqNullSafe(F.col("first")))
    marked = marked.groupBy("id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))
    marked = stored(marked.select(F.col("id").alias("of"), F.col("version").alias("of_version"), "places"), "marked-lines")

    found = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    kept = F.when(F.col("places").isNull(), F.col("doc")[text]).otherwise(without_places(F.col("body"), F.col("places")))
    columns = {c: kept if c == text else F.col("doc")[c] for c in docs.columns}
    columns |= {
        "n_lines": F.size(F.split("body", "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("places"), F.lit(0)).cast("long"),
    }
    return rows.join(marked, found, "left").select(*(c.alias(name) for name, c in columns.items()))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and the checksum of the rest, for every document."""
    kept = without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
