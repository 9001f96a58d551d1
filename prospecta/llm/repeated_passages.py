"""Removes passages of many words that occur more than once in a corpus.

A passage is long if it has at least ``window`` words. Hashing every window of the corpus
would cost several times the text, so only shorter anchors at selected positions are
compared first. The positions form a difference cover: for any two places in two texts
there is a shift below the period at which both are selected. Hence every long match
holds an anchor that both sides have hashed. Only around anchors that occur twice are whole
windows compared, and the words of those that occur twice are removed.

Documents with the same words are settled by one checksum, and one of them stands for all
in the search. What repeats within a batch of documents is settled there, so a passage that
a third of all documents share does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table
from prospecta.session import checkpoint_dir

WINDOW = 35
#: Every number below the period is a difference of two of these, modulo the period.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: So many words of the corpus for each group of hashes that one task compares.
GROUP_WORDS = 2_000_000
#: At most so many settled places go to a group together.
SETTLED_PLACES = 1 << 18

# A row holds many hashes of one group, column by column, which shuffles less than half of
# what single rows would: both parts of the hashes, the keys of the documents in a row, how
# many hashes each has, and their places. Settled places have no hashes.
_BLOCK = "group int, first binary, second binary, keys binary, counts binary, places binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes, joined from powers of two."""
    if len(words) < size:
        return words[:0]
    power, span, base = words, 1, _BASES[which]
    done, length = np.zeros(len(words) + 1, np.uint64), 0
    while True:
        if size & span:
            n = len(power) - length
            done, length = done[:n] * base + power[length : length + n], length + span
        if length == size:
            return _mixed(done[: len(words) - size + 1])
        power, base, span = power[:-span] * base + power[span:], base * base, 2 * span


def _block(group: int, first: np.ndarray, second: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple:
    runs = np.flatnonzero(np.append(True, np.diff(key) != 0)[: len(key)])
    counts = np.diff(np.append(runs, len(key)))
    return group, *(x.tobytes() for x in (first, second, key[runs], counts.astype(np.int32), at.astype(np.int32)))


def _blocks(found: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]], groups: int) -> pd.DataFrame:
    """Rows as in ``_BLOCK`` for (key, places, two parts of a hash) of some documents.

    What occurs twice here is settled, and only one hash of it, without a place, goes on to
    its group, to tell other batches. Its places need no comparing, so documents rather than
    hashes choose their groups: a passage found in every batch does not bring them together."""
    key = np.repeat(np.array([k for k, *_ in found], np.int64), [len(at) for _, at, *_ in found])
    at, first, second = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
    again, start = _again(first, second)
    told = start & again
    group = (first % np.uint64(groups)).astype(np.int64)
    rows, none = [], first[:0]
    for chosen, places in ((~again, True), (told, False)):
        order = np.flatnonzero(chosen)
        order = order[np.argsort(group[order], kind="stable")]
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(part):
                owner = part if places else part[:0]
                rows.append(_block(int(group[part[0]]), first[part], second[part], key[owner], at[owner]))
    settled = np.flatnonzero(again)
    for part in np.split(settled, range(SETTLED_PLACES, len(settled), SETTLED_PLACES)):
        if len(part):
            rows.append(_block(int(key[part[0]] % groups), none, second[:0], key[part], at[part]))
    return pd.DataFrame(rows, columns=["group", "first", "second", "keys", "counts", "places"])


def _again(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more, and which entry is the first of its kind."""
    order = np.lexsort((second, first))
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    again, start = np.zeros(len(first), bool), np.zeros(len(first), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    start[order[np.append(True, ~same)[: len(order)]]] = True
    return again, start


def _compared(rows: pd.DataFrame, groups: int) -> pd.DataFrame:
    """The places of what occurs twice or more in the blocks of one group, as blocks of
    documents that will meet in one task again."""
    column = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name]]
    first, second = column("first", np.uint64), column("second", np.uint32)
    again, _ = _again(np.concatenate(first), np.concatenate(second))
    keys, places, at = [], [], 0
    for own, key, count, place in zip(first, column("keys", np.int64), column("counts", np.int32), column("places", np.int32)):
        twice = again[at : at + len(own)] if len(own) else np.ones(len(place), bool)
        at += len(own)
        if len(place):
            keys.append(np.repeat(key, count)[twice])
            places.append(place[twice])
    key, place = np.concatenate([*keys, np.zeros(0, np.int64)]), np.concatenate([*places, np.zeros(0, np.int32)])
    order = np.lexsort((key, key % groups))
    cuts = np.flatnonzero(np.diff(key[order] % groups)) + 1
    none = np.zeros(0, np.uint8)
    out = [_block(int(key[part[0]] % groups), none, none, key[part], place[part]) for part in np.split(order, cuts) if len(part)]
    return pd.DataFrame(out, columns=["group", "first", "second", "keys", "counts", "places"])


def _gathered(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of the blocks, with all its places."""
    joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
    key, place = np.repeat(joined("keys", np.int64), joined("counts", np.int32)), joined("places", np.int32)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[: len(order)])
    data = place[order].tobytes()
    places = [data[4 * a : 4 * b] for a, b in zip(starts, np.append(starts[1:], len(order)))]
    return pd.DataFrame({"key": key[order][starts], "places": places})


def _anchors(key: int, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    hashes = window_hashes(_hashed((text or b"").split()), WINDOW - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    return key, at, hashes[at], np.zeros(len(at), np.uint32)


def _windows(key: int, text: bytes, places: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The whole windows around repeated anchors."""
    words, anchors = _hashed(text.split()), np.frombuffer(places, np.int32)
    first = window_hashes(words, WINDOW)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(edge, anchors + 1, -1)
    at = np.flatnonzero(np.cumsum(edge)[: len(first)])
    second = window_hashes(_mixed(words), WINDOW, 1)[at] >> np.uint64(32)
    return key, at, first[at], second.astype(np.uint32)


def _repeated(docs: DataFrame, hashes: Callable[..., tuple], groups: int) -> DataFrame:
    """(key, places) of the hashes of ``docs`` that occur twice or more."""

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield _blocks([hashes(*row) for row in rows.itertuples(index=False)], groups)

    compare = lambda rows: _compared(rows, groups)
    compared = docs.mapInPandas(block, _BLOCK).groupBy("group").applyInPandas(compare, _BLOCK)
    return compared.groupBy("group").applyInPandas(_gathered, "key long, places binary")


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for key, text, places in zip(rows["key"], rows["text"], rows["places"]):
            words = text.split()
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, np.frombuffer(places, np.int32), 1)
            np.add.at(edge, np.frombuffer(places, np.int32) + WINDOW, -1)
            left = [w for w, hit in zip(words, np.cumsum(edge)) if not hit]
            out.append((key, len(words) - len(left), b" ".join(left)))
        yield pd.DataFrame(out, columns=["key", "n_removed", "kept"])


def _summed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        split = [(t or b"").split() for t in texts]
        yield pd.DataFrame({"n_words": map(len, split), "sha": [hashlib.sha256(b" ".join(w)).digest() for w in split]})


def _keyed(docs: DataFrame) -> DataFrame:
    """``key`` stands for a row's id and text."""
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document, and what is left of those that lose some words but not all.

    The first table has ``doc_id``, ``key``, ``n_words``, ``sha`` (SHA-256 of the words joined
    by blanks) and ``copied``, which is true if the whole text is a long passage found in
    another row. The second has ``key``, ``n_removed`` and ``kept``, the words that stay. Null
    texts have no words; rows that repeat are copies of each other.
    """
    checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs)
    summed = F.pandas_udf(_summed, "n_words long, sha binary")(F.col("text"))
    whole = rows.select("doc_id", "key", summed.alias("s")).select("doc_id", "key", "s.*").checkpoint()
    copies = (
        whole.filter(F.col("n_words") >= WINDOW).groupBy("sha").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("keeper"))
        .filter(F.col("n") > 1).select("sha", "keeper")
    )
    whole = whole.join(copies, "sha", "left").withColumn("copied", F.col("keeper").isNotNull()).checkpoint()
    others = whole.filter("copied and key != keeper").select("key").distinct()

    groups = (whole.agg(F.sum("n_words")).first()[0] or 0) // GROUP_WORDS + 1
    anchors = _repeated(rows.select("key", "text"), _anchors, groups).join(others, "key", "left_anti")
    near = stored(rows.select("key", "text").join(anchors, "key"), "near-passages")
    windows = _repeated(near, _windows, groups)
    settled = whole.filter("copied").select("key").distinct()
    partly = near.select("key", "text").join(windows.join(settled, "key", "left_anti"), "key")
    return whole.drop("keeper"), partly.mapInPandas(_kept, "key long, n_removed long, kept binary")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses, and a checksum of the rest."""
    whole, partly = repeated_passages(table(spark, folder, "documents"))
    left = partly.select("key", "n_removed", F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["key"])
    removed = F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    rest = F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("sha"))))
    return whole.join(left, "key", "left").select("doc_id", "n_words", removed.cast("long").alias("n_removed"), rest.alias("kept_sha256"))
