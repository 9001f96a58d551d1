"""Repeated passages, compared with a plain search over all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from prospecta.llm import repeated_passages as rp


def _brute_force(texts):
    split = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for w in split:
        hit = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        left = " ".join(x for k, x in enumerate(w) if k not in hit)
        out.append((len(w), len(hit), hashlib.sha256(left.encode()).hexdigest()))
    return out


def test_cover_has_every_difference():
    assert {(a - b) % rp.PERIOD for a in rp.COVER for b in rp.COVER} == set(range(rp.PERIOD))


def _rows(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return rp.document_remainders(spark, folder).collect()


@pytest.mark.parametrize("group_words", [rp.GROUP_WORDS, 300])
def test_same_as_plain_search(spark, scratch_dir, monkeypatch, group_words):
    monkeypatch.setattr(rp, "GROUP_WORDS", group_words)
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b,", "É", "long-word", "Über"]) + str(rng.randrange(400))
    text = lambda n: [word() for _ in range(n)]
    passages = [text(n) for n in (34, 35, 36, 55, 56, 80, 300)]
    texts = [None, "", "one", " \t\n ", " ".join(passages[1]), " ".join(["same"] * 36), " ".join(["same"] * 35)]
    for _ in range(120):
        parts = [text(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), text(rng.randrange(40))]
        texts.append(rng.choice([" ", "\n"]).join(w for p in parts for w in p))
    texts += texts[20:30]
    rows = [(k if k % 50 else None, t) for k, t in enumerate(texts)] + [(21, texts[21])]
    expected = Counter((i, *r) for (i, _), r in zip(rows, _brute_force([t for _, t in rows])))
    assert Counter(map(tuple, _rows(spark, scratch_dir, rows))) == expected


def test_places_of_a_common_header_are_spread_over_groups():
    header, groups = b" ".join(b"header%d" % k for k in range(60)), 50
    held = Counter()
    for batch in range(200):
        keys = [int(k) for k in np.random.default_rng(batch).integers(-(2**63), 2**63 - 1, 3)]
        rows = rp._blocks([rp._anchors(k, header + b" own%d" % k) for k in keys], groups)
        for group, first, places in zip(rows["group"], rows["first"], rows["places"]):
            held[group] += 0 if first else len(places)
    assert max(held.values()) < 0.1 * sum(held.values())


def test_empty_table(spark, scratch_dir):
    assert _rows(spark, scratch_dir, []) == []
