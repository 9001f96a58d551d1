"""Training documents that hold passages of benchmark items.

Each task splits its documents into shards of bounded size and sorts a suffix array of
every shard. Each window of the benchmark is binary-searched in it, which finds all its
occurrences, and those that start a verbatim match are followed to the end of the match.
Documents are read once and never shuffled. The benchmark travels to the tasks in blocks
of bounded size; a larger benchmark takes further passes over the documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import table

WINDOW = 10
SHARD_WORDS = 1 << 20
BLOCK_WORDS = 1 << 21

# Words are digits, a-z and everything outside ASCII; capitals A-Z count as small letters.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

RESULT = (
    "n_words long, spans array<struct<start: int, end: int>>, items array<string>, "
    "matches array<struct<item_id: string, item_start: int, doc_start: int, n_words: int>>"
)


def words_of(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_FOLD).split()


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words or more that follow them."""
    rank, step = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while step < depth and len(rank):
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if rank[order[-1]] == len(rank) - 1:
            break
        step *= 2
    return order


class Block:
    """Benchmark items as word numbers, with the items of every distinct window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.number: dict[bytes, int] = {}
        self.items: list[tuple[str | None, bytes]] = []
        self.windows: dict[bytes, list[tuple[int, int]]] = {}
        for k, (item_id, words) in enumerate(items):
            coded = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], ">u4").tobytes()
            self.items.append((item_id, coded))
            size = 4 * min(window, len(words))
            for at in range(0, len(coded) - size + 1, 4) if size else ():
                self.windows.setdefault(coded[at : at + size], []).append((k, at))
        self.shortest = min(map(len, self.windows), default=0) // 4
        self.longest = max((len(coded) for _, coded in self.items), default=0) // 4


class Shard:
    """The suffix array of several documents' words, numbered as in a block; 0 stands for
    words that no item has, and ends each document. No match crosses a 0, so stretches
    without room for the shortest window are left out."""

    def __init__(self, words: np.ndarray, shortest: int, longest: int) -> None:
        ends = np.flatnonzero(words == 0)
        starts = np.append(0, ends[:-1] + 1)
        room = ends - starts >= shortest
        starts, sizes = starts[room], ends[room] - starts[room] + 1
        before = np.cumsum(sizes) - sizes
        self.origin = np.repeat(starts - before, sizes) + np.arange(sizes.sum())
        self.coded = words[self.origin].astype(">u4").tobytes()
        self.array = suffix_array(words[self.origin], longest)

    def _prefix(self, size: int):
        return lambda i: self.coded[4 * i : 4 * i + size]

    def occurrences(self, window: bytes) -> np.ndarray:
        """Where the words of ``window`` start."""
        prefix = self._prefix(len(window))
        low = bisect_left(self.array, window, key=prefix)
        if low == len(self.array) or prefix(self.array[low]) != window:
            return self.array[:0]
        return self.origin[self.array[low : bisect_right(self.array, window, lo=low, key=prefix)]]


def longest_matches(words: np.ndarray, starts: np.ndarray, item: np.ndarray, at: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, words) of the matches that begin at ``starts`` and at word ``at`` of ``item``,
    where ``size`` words are known to match. Those that also match one word earlier are
    parts of a longer match and left out. ``words`` ends with a 0, which no item has."""
    if at:
        starts = starts[words[starts - 1] != item[at - 1]]
    while len(starts):
        more = words[starts + size] == item[at + size] if at + size < len(item) else np.zeros(len(starts), bool)
        yield from ((int(start), size) for start in starts[~more])
        starts, size = starts[more], size + 1


def search_shard(docs: list[np.ndarray], block: Block) -> list[tuple]:
    """For each document a row as in ``RESULT``."""
    offsets = np.cumsum([0, *(len(d) + 1 for d in docs)])
    words = np.zeros(offsets[-1], np.int64)
    for at, d in zip(offsets, docs):
        words[at : at + len(d)] = d
    shard = Shard(words, block.shortest, block.longest)
    owner = lambda at: np.searchsorted(offsets, at, side="right") - 1
    depth = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set() for _ in docs]
    matches: list[list[tuple]] = [[] for _ in docs]
    for window, places in block.windows.items():
        starts = shard.occurrences(window)
        if not len(starts):
            continue
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + len(window) // 4, -1)
        ids = {block.items[k][0] for k, _ in places} - {None}
        for d in np.unique(owner(starts)):
            items[d] |= ids
        for k, at in places:
            item_id, coded = block.items[k]
            for start, n in longest_matches(words, starts, np.frombuffer(coded, ">u4"), at // 4, len(window) // 4):
                d = int(owner(start))
                matches[d].append((item_id, at // 4, int(start - offsets[d]), n))
    hit = np.cumsum(depth[:-1]) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    spans: list[list[tuple[int, int]]] = [[] for _ in docs]
    for d, start, end in zip(owner(edges[::2]), edges[::2], edges[1::2]):
        spans[d].append((int(start - offsets[d]), int(end - offsets[d])))
    return [(len(d), s, sorted(i), m) for d, s, i, m in zip(docs, spans, items, matches)]


def _blocks(benchmark: DataFrame, window: int, key: str) -> Iterator[Block]:
    items, total = [], 0
    for item_id, data in benchmark.select(F.col(key).cast("string"), F.col("text").cast("binary")).toLocalIterator():
        items.append((item_id, words_of(data)))
        total += len(items[-1][1])
        if total >= BLOCK_WORDS:
            yield Block(items, window)
            items, total = [], 0
    yield Block(items, window)


def _searcher(sent: Broadcast):
    """A UDF that searches texts for the items of a broadcast block."""

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        block = sent.value
        for texts in batches:
            rows: list[tuple] = []
            docs: list[np.ndarray] = []
            room = SHARD_WORDS
            for data in texts:
                words = words_of(data)
                docs.append(np.fromiter((block.number.get(w, 0) for w in words), np.int64, len(words)))
                room -= len(words)
                if room <= 0:
                    rows += search_shard(docs, block)
                    docs, room = [], SHARD_WORDS
            if docs:
                rows += search_shard(docs, block)
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items", "matches"])

    return search


def _joined(a: Column, b: Column) -> Column:
    """The results of two blocks as one; touching spans are merged."""
    last = lambda spans: F.element_at(spans, -1)
    merge = lambda done, x: F.when(
        (F.size(done) > 0) & (x["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
        F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end"))),
        ),
    ).otherwise(F.concat(done, F.array(x)))
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(spans, F.slice(spans, 1, 0), merge).alias("spans"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
        F.concat(a["matches"], b["matches"]).alias("matches"),
    )


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, key: str = "item_id", name: str = "overlap"
) -> DataFrame:
    """Add a struct ``name`` with the fields of ``RESULT``: the number of words, the word
    spans that lie in windows of the benchmark, the items they come from, and the longest
    matches, which no further word on either side would fit.

    A window is ``window`` consecutive words of an item; a shorter item is one window. Null
    texts have no words. Items with a null id mark words but are not listed, and rows that
    repeat an id count as one item.
    """
    found = None
    for block in _blocks(benchmark, window, key):
        result = _searcher(docs.sparkSession.sparkContext.broadcast(block))(F.col(text).cast("binary"))
        found = result if found is None else _joined(found, result)
    return docs.withColumn(name, found)


def without_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, with their own columns."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return with_overlap(whole, benchmark, f"doc.{text}", window).filter(F.size("overlap.spans") == 0).select("doc.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its words in benchmark windows and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = with_overlap(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "doc_id",
        "overlap.n_words",
        hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"),
        "overlap.matches",
    )
