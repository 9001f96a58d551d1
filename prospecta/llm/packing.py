"""Documents packed into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces. Pieces are then dealt at
random into groups that one task packs in memory. For the longest piece left, the packer
tries every permitted length: it fills the sequence with the longest pieces that still
fit, and opens the length that costs least for what it would hold. In the end each
sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from prospecta.llm.tables import stored, table
from prospecta.session import checkpoint_dir

LENGTHS = (2048, 4096, 8192, 16384, 32768)
GROUP_ROWS = 100_000
#: Length at which attention costs as much as the rest of a training step.
ATTENTION_KNEE = 131_072


def cost(length: int) -> float:
    """Relative cost of training on one sequence, padding included."""
    return length * (1 + length / ATTENTION_KNEE)


class _Left:
    """How many pieces of each size are left, with the largest size up to a limit."""

    def __init__(self, sizes: np.ndarray, longest: int) -> None:
        self.count = np.bincount(sizes, minlength=longest + 1).tolist()
        self.below = [size if n else size - 1 for size, n in enumerate(self.count)]
        self.below[0] = 0

    def largest(self, limit: int) -> int:
        """The largest size left that is at most ``limit``, or 0."""
        below, root = self.below, limit
        while below[root] != root:
            root = below[root]
        while below[limit] != root:
            below[limit], limit = root, below[limit]
        return root

    def take(self, size: int) -> None:
        self.count[size] -= 1
        if not self.count[size]:
            self.below[size] = size - 1

    def fill(self, first: int, length: int) -> list[int]:
        """The sizes that best fit puts into a sequence that starts with ``first``."""
        chosen, room, again = [first], length - first, 1
        size = self.largest(min(room, first))
        while size:
            again = again + 1 if size == chosen[-1] else 1
            if again > self.count[size]:
                size = self.largest(size - 1)
                again = 0
                continue
            chosen.append(size)
            room -= size
            size = self.largest(min(room, size))
        return chosen


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset, length of the sequence) for each of ``sizes``, all from 1 to the
    longest permitted length."""
    lengths = sorted(lengths)
    left = _Left(sizes, lengths[-1])
    shrunk = lambda total: lengths[int(np.searchsorted(lengths, total))]
    order = np.argsort(-sizes, kind="stable")
    next_of = dict(zip(*(x.tolist() for x in np.unique(-sizes[order], return_index=True))))
    sequence, offset, length = (np.zeros(len(sizes), np.int64) for _ in range(3))
    number = 0
    while first := left.largest(lengths[-1]):
        best: tuple[float, list[int]] | None = None
        for permitted in lengths:
            if permitted >= first:
                chosen = left.fill(first, permitted)
                total = sum(chosen)
                price = cost(shrunk(total)) / total
                if best is None or price < best[0]:
                    best = (price, chosen)
        at, total = 0, sum(best[1])
        for size in best[1]:
            left.take(size)
            row = order[next_of[-size]]
            next_of[-size] += 1
            sequence[row], offset[row], length[row] = number, at, shrunk(total)
            at += size
        number += 1
    return sequence, offset, length


def packed(docs: DataFrame, size: str, lengths: Sequence[int] = LENGTHS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where every document goes: its columns except ``size``, and for each piece

    ``piece`` (from 0), ``piece_start`` and ``piece_size`` within the document,
    ``sequence_id``, ``sequence_length`` and ``offset`` within the sequence.

    Sizes are whole numbers; null and 0 give no piece. Nothing is dropped or cut short, and
    repeated rows are packed as often as they occur. ``docs`` should be narrow: keys, not
    texts. Its columns may not have the names above.
    """
    checkpoint_dir(docs.sparkSession)
    longest = max(lengths)
    total = F.col("total")
    start = F.explode(F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1, F.lit(longest).cast("long"))))
    pieces = (
        docs.select(F.struct(docs.drop(size)["*"]).alias("document"), F.col(f"`{size}`").cast("long").alias("total"))
        .withColumn("piece_start", start)
        .withColumn("piece", (F.col("piece_start") / longest).cast("int"))
        .withColumn("piece_size", F.least(total - F.col("piece_start"), F.lit(longest)).cast("int"))
        .drop("total")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    groups = pieces.count() // group_rows + 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).drop("row")

    def pack_group(rows: pa.Table) -> pa.Table:
        sequence, offset, length = pack(rows["piece_size"].to_numpy(), lengths)
        ids = rows["pack_group"].to_numpy().astype(np.int64) << 32 | sequence
        out = rows.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(ids))
        out = out.append_column("sequence_length", pa.array(length.astype(np.int32)))
        return out.append_column("offset", pa.array(offset.astype(np.int32)))

    schema = dealt.drop("pack_group").schema.add("sequence_id", LongType()).add("sequence_length", IntegerType()).add("offset", IntegerType())
    placed = dealt.groupBy("pack_group").applyInArrow(pack_group, schema)
    return placed.select("document.*", *placed.columns[1:])


def packed_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Training sequences for a byte-level model: one token for each UTF-8 byte and one to
    end the document, which a null or empty text has as well.

    One row for each piece of a document, with the columns of ``packed`` and ``content``, the
    piece's bytes. The last piece of a document is one longer than its content, for the end.
    ``document_row`` tells rows with the same ``doc_id`` apart.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("document_row"), "doc_id", text.alias("text"), (F.length(text) + 1).alias("n_tokens")), "texts")
    places = stored(packed(rows.drop("text"), "n_tokens", lengths), "places")
    content = F.substring("text", (F.col("piece_start") + 1).cast("int"), F.col("piece_size"))
    return places.join(rows.select("document_row", "text"), "document_row").withColumn("content", content).drop("text")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document piece with the training sequence that holds it, and where."""
    return packed_documents(table(spark, folder, "documents"))
