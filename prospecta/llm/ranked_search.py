"""Finds the documents that fit each query best, by the words that they share.

A first pass over the documents counts them, their terms, and the documents of every term that
a query has. In a second pass each task indexes its documents in shards of bounded size, every
shard as a K2-treap over all its terms, and looks up all queries in it. Only the best
documents of each shard are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.llm.benchmark_overlap import words_of as terms_of
from prospecta.llm.impact_treap import ImpactTreap
from prospecta.llm.tables import table

BEST = 10
#: Terms of a shard's documents, and of the queries that are looked up in one pass.
SHARD_TERMS = 1 << 22
BLOCK_TERMS = 1 << 20


class Statistics:
    """The corpus as the scores see it."""

    def __init__(self, documents: int, terms: int, holders: dict[bytes, int]) -> None:
        self.documents, self.terms, self.holders = documents, terms, holders

    def weight(self, term: bytes) -> int:
        """How telling a term is: more so the fewer documents hold it."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holders[term] + 1)))

    def impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds that occurs ``times`` in a document of ``length`` terms."""
        share = 10 + 90 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * times // (1000 * times + 8 * share)


class Shard:
    """Documents that are indexed together."""

    def __init__(self) -> None:
        self.rows: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.keys: list[pa.Array] = []
        self.terms: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: pa.Array, texts: list[bytes | None]) -> None:
        self.keys.append(keys)
        for text in texts:
            terms = terms_of(text)
            self.terms.append(np.fromiter(map(self.rows.__getitem__, terms), np.int64, len(terms)))
            self.size += len(terms)

    def index(self, corpus: Statistics) -> tuple[ImpactTreap, pa.Array]:
        """The treap, with the documents in ascending order of their keys, and these."""
        keys = pa.concat_arrays(self.keys)
        order = pc.sort_indices(keys)
        column = np.empty(len(keys), np.int64)
        column[order.to_numpy()] = np.arange(len(keys))
        lengths = np.array([len(t) for t in self.terms])
        entries, times = np.unique(np.repeat(column, lengths) << 32 | np.concatenate(self.terms), return_counts=True)
        of, row = entries >> 32, entries & 0xFFFFFFFF
        return ImpactTreap(row, of, corpus.impact(times, lengths[order.to_numpy()][of])), keys.take(order)


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """The queries' keys and distinct terms, in blocks of bounded size."""
    kind = queries.select(key).limit(0).toArrow().schema.field(0).type
    keys, terms, size = [], [], 0
    for name, data in queries.select(key, F.col(text).cast("binary")).toLocalIterator():
        keys.append(name)
        terms.append(sorted(set(terms_of(data))))
        size += len(terms[-1])
        if size >= BLOCK_TERMS:
            yield pa.array(keys, kind), terms
            keys, terms, size = [], [], 0
    yield pa.array(keys, kind), terms


def statistics(docs: DataFrame, text: str, terms: set[bytes]) -> Statistics:
    """Documents with terms, all their terms, and the documents of each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought, holders, documents, total = shared.value, Counter(), 0, 0
        for batch in batches:
            for words in map(terms_of, batch["text"].to_pylist()):
                documents += bool(words)
                total += len(words)
                holders.update(sought.intersection(words))
        columns = [None, None, *holders], [0, 1, *[2] * len(holders)], [documents, total, *holders.values()]
        kinds = pa.binary(), pa.int32(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["term", "kind", "n"])

    counts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(tally, "term binary, kind int, n long")
    rows = counts.groupBy("kind", "term").agg(F.sum("n").alias("n")).collect()
    whole = {r.kind: r.n for r in rows if r.term is None}
    return Statistics(whole.get(0, 0), whole.get(1, 0), {bytes(r.term): r.n for r in rows if r.term is not None})


def ranked(
    docs: DataFrame, queries: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``best`` documents for each query, from rank 1: ``query_key``, ``rank``, ``key`` and
    ``score``. Documents that share no telling term with a query are not listed for it.

    Of equal scores, the document with the smaller key comes first. Every row of ``queries``
    is a query and every row of ``docs`` a document, also where keys repeat or are null; texts
    that are null or empty fit nothing. Other columns are left out, and the two keys must have
    different names, also from ``rank`` and ``score``.
    """
    spark, results = docs.sparkSession, []
    kinds = f"`{query_key}` {queries.schema[query_key].dataType.simpleString()}, `{key}` {docs.schema[key].dataType.simpleString()}"
    for number, (names, terms) in enumerate(_blocks(queries, query_key, query_text)):
        corpus = statistics(docs, text, {t for query in terms for t in query})
        weights = {t: w for t in corpus.holders if (w := corpus.weight(t)) > 0}
        sought = [[t for t in query if t in weights] for query in terms]
        shared = spark.sparkContext.broadcast((names, sought, weights, Statistics(corpus.documents, corpus.terms, {})))

        def answers(shard: Shard) -> Iterator[pa.RecordBatch]:
            names, sought, weights, corpus = shared.value
            treap, keys = shard.index(corpus)
            for query, terms in enumerate(sought):
                held = [t for t in terms if t in shard.rows]
                rows, weight = np.array([shard.rows[t] for t in held], np.int64), np.array([weights[t] for t in held])
                found, scores = treap.search(rows, weight, best)
                of = np.full(len(found), query)
                columns = [names.take(pa.array(of)), keys.take(pa.array(found)), pa.array(of), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, [query_key, key, "_query", "score"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = Shard()
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    shard.add(part[key], part["_text"].to_pylist())
                    if shard.size >= SHARD_TERMS:
                        yield from answers(shard)
                        shard = Shard()
            if shard.keys:
                yield from answers(shard)

        found = docs.select(key, F.col(text).cast("binary").alias("_text")).mapInArrow(search, f"{kinds}, _query long, score long")
        results.append(found.withColumn("_block", F.lit(number)))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    order = Window.partitionBy("_block", "_query").orderBy(F.col("score").desc(), F.col(key).asc_nulls_last())
    return whole.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(query_key, "rank", key, "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
