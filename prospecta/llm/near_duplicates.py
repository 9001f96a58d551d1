"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The 64 bits of a fingerprint are dealt into partitions, with bits that tend to agree in
the same one. By the generalised pigeonhole principle, two fingerprints that differ in at
most ``max_distance`` bits differ in at most ``t`` bits of some partition whenever the
partitions' thresholds ``t`` add up to ``max_distance - partitions + 1``. Dynamic
programming picks the thresholds with the fewest expected signatures and candidates. Each
fingerprint is indexed by its value in every partition and probes the values within the
threshold; candidates are verified on all 64 bits.

Copies share a fingerprint and are collapsed before the search. A crowded bucket, such as
thousands of variants of one page, is not expanded into pairs: two fingerprints at most
2r bits apart have a common neighbour within r bits of both, so its members are linked
through such neighbours, which costs the same for each member however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table
from prospecta.operators.groups import connected_components
from prospecta.session import checkpoint_dir

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
#: A fingerprint has 65 values within one bit, as many as it has pairs in a bucket of 130.
CROWDED = 2 * BITS
_CHUNK = 1 << 16


def simhash(data: bytes | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words.

    A bit is set if it is set in over half the hashes of the word shingles, repeats
    included. A text with fewer words than a shingle is one shingle.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.dtype("<u8"), total)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a long. The whole text counts."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, of_texts(F.col(text).cast("binary")))


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many set both."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float64)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": range(BITS * BITS), "n": both.ravel().astype("int64")})

    counts = prints.select("fingerprint").mapInPandas(partial, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in counts.collect():
        both[cell] = n
    return prints.count(), both.reshape(BITS, BITS)


def correlated_partitions(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of about equal size, each filled with the bits
    that correlate most with those it has."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (related[b, left].sum(), -b))]
        left.remove(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def thresholds(n: int, p: np.ndarray, groups: list[list[int]], max_distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``max_distance - parts + 1``; -1 leaves a
    partition out. The cost is the expected number of signatures and candidate pairs,
    with bits differing as often as their shares of ones imply."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(len(group) + 1)
        within[0] = 1.0
        for b in group:
            differ = 2 * p[b] * (1 - p[b])
            within[1:] = within[1:] * (1 - differ) + within[:-1] * differ
            within[0] *= 1 - differ
        near = np.cumsum(within)
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                signatures = sum(comb(len(group), d) for d in range(t + 1))
                new = cost + (0 if t < 0 else n * signatures + n * n / 2 * near[t])
                if total + t not in step or new < step[total + t][0]:
                    step[total + t] = (new, [*chosen, t])
        best = step
    return best[max_distance - len(groups) + 1]


def search_plan(prints: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """The partitions to search, as (bits, threshold), from counts over all fingerprints."""
    n, both = _bit_counts(prints)
    p = np.diag(both) / max(n, 1)
    plans = []
    for parts in range(1, max_distance + 3):
        groups = correlated_partitions(n, both, parts)
        cost, chosen = thresholds(n, p, groups, max_distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _mask(bits: Iterable[int]) -> int:
    """``bits`` set in a signed 64-bit integer."""
    m = sum(1 << b for b in bits)
    return m - (1 << BITS) if m >= 1 << (BITS - 1) else m


def _flips(bits: Iterable[int], radius: int) -> list[int]:
    """Every mask with at most ``radius`` of ``bits`` set."""
    return [_mask(chosen) for d in range(radius + 1) for chosen in combinations(bits, d)]


def _exploded(prints: DataFrame, value: Column, flips: list[int], name: str) -> DataFrame:
    """One row for each fingerprint and mask: ``name`` is ``value`` with the mask flipped."""
    return prints.select("fingerprint", F.explode(F.array(*map(F.lit, flips)).cast("array<bigint>")).alias("flip")).select(
        "fingerprint", value.bitwiseXOR(F.col("flip")).alias(name), (F.col("flip") == 0).alias("home")
    )


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (hi, lo) that connect all distinct fingerprints at most ``max_distance`` bits
    apart: directly in ordinary buckets, along a chain of links in crowded ones."""
    signatures = None
    for k, (bits, radius) in enumerate(search_plan(prints, max_distance)):
        own = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
        part = _exploded(prints, own, _flips(bits, radius), "value").withColumn("part", F.lit(k))
        signatures = part if signatures is None else signatures.unionByName(part)
    key = ["part", "value"]
    full = stored(signatures.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > crowded).select(*key), "crowded")
    ordinary = signatures.join(full, key, "left_anti")
    a = ordinary.filter("home").select(*key, F.col("fingerprint").alias("lo"))
    b = ordinary.select(*key, F.col("fingerprint").alias("hi"))
    near = F.bit_count(F.col("lo").bitwiseXOR(F.col("hi"))) <= max_distance
    pairs = a.join(b, key).filter((F.col("lo") < F.col("hi")) & near).select("hi", "lo")
    dense = signatures.join(full, key, "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(_through_neighbours(dense, max_distance)).distinct()


def _through_neighbours(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links for fingerprints in crowded buckets: every value within half the distance of a
    fingerprint links all that reach it to the smallest of them. With an odd distance one
    side reaches a bit farther, and only the nearer ones are linked to."""
    inner, outer = max_distance // 2, (max_distance + 1) // 2
    reach = _exploded(prints, F.col("fingerprint"), _flips(range(BITS), outer), "value")
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("value"))) <= inner
    centre = reach.filter(close).groupBy("value").agg(F.min("fingerprint").alias("centre"))
    joined = reach.join(centre, "value").filter(F.col("fingerprint") != F.col("centre"))
    return joined.select(F.greatest("fingerprint", "centre").alias("hi"), F.least("fingerprint", "centre").alias("lo")).distinct()


def with_component(prints: DataFrame, max_distance: int = MAX_DISTANCE, key: str = "doc_id") -> DataFrame:
    """Add ``component_id``, the smallest ``key`` among the documents that links reach.

    ``prints`` has ``key`` and ``fingerprint``. Null keys do not take part in the minimum;
    the id is null only where a whole component has null keys.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    groups = connected_components(links(distinct, max_distance).checkpoint()).select(
        F.col("node").alias("fingerprint"), "group_id"
    )
    placed = distinct.join(groups, "fingerprint", "left").withColumn("group_id", F.coalesce("group_id", "fingerprint"))
    smallest = placed.groupBy("group_id").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(smallest, "group_id").select("fingerprint", "component_id"), "fingerprint")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE, key: str = "doc_id") -> DataFrame:
    """The document with the smallest ``key`` of each group of near duplicates.

    Of rows that repeat a key and fingerprint one stays; documents with a null key go only
    if their group has a document with a key. Columns stay as they are, whatever their
    names; an empty table stays empty.
    """
    checkpoint_dir(docs.sparkSession)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    marked = with_fingerprint(whole, "doc.text", shingle).withColumn("key", F.col("doc")[key])
    prints = marked.select("key", "fingerprint").checkpoint()
    # A struct compares nulls as equal, and serves the window and the join with one shuffle.
    identity = F.struct("key", "fingerprint").alias("identity")
    chosen = with_component(prints, max_distance, "key").filter(F.col("key").eqNullSafe(F.col("component_id")))
    first = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    single = marked.select("doc", identity).withColumn("copy", first).filter(F.col("copy") == 1)
    return single.join(chosen.select(identity).distinct(), "identity", "left_semi").select("doc.*")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the id of its group of near duplicates."""
    checkpoint_dir(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    prints = with_fingerprint(docs).select("doc_id", "fingerprint").checkpoint()
    return with_component(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
