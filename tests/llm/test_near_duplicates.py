"""Fingerprints and their groups, compared with brute force."""

import random

import numpy as np
import pytest
import xxhash

from prospecta.llm import near_duplicates as nd


def _simhash(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "A", "a b", "a b c", "É B c d a b C", "x y " * 70_000])
def test_fingerprint(text):
    assert nd.simhash(text and text.encode()) % (1 << 64) == _simhash(text)


def _groups(prints, distance):
    first = list(range(len(prints)))

    def find(a):
        while first[a] != a:
            a = first[a]
        return a

    values = np.array(prints, np.int64).view(np.uint64)
    for i, x in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[:i] ^ x) <= distance):
            a, b = sorted((find(i), find(int(j))))
            first[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [nd.CROWDED, 1])
def test_groups_equal_brute_force(spark, monkeypatch, distance, crowded):
    monkeypatch.setattr(nd.links, "__defaults__", (nd.MAX_DISTANCE, crowded))
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(rng.choice(prints) ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}))
    signed = [p - (p >> 63 << 64) for p in prints] + [0, 0]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in nd.with_component(rows, distance).collect()}
    assert [got[k] for k in range(len(signed))] == _groups(signed, distance)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(3, long, 1), (2, long + " end", 1), (2, long + " end", 1), (5, "other text here", 1), (None, "other text here", 1), (7, None, 1), (6, "", 1), (None, "all alone now", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1 for r in kept.collect())) == [-1, 2, 5, 6]
    assert nd.keep_one(docs.limit(0)).count() == 0
