"""Ranked documents, compared with scores of all documents by plain loops."""

import math
import re
from collections import Counter

import numpy as np

from prospecta.llm import ranked_search as rs
from prospecta.llm.impact_treap import ImpactTreap

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(docs, queries, best=10):
    """(query, rank, document, score) with every document scored for every query."""
    counts = [(name, Counter(TERMS.findall((text or "").translate(FOLD)))) for name, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        terms = {t for t in TERMS.findall((text or "").translate(FOLD)) if t in holders}
        scored = []
        for name, c in counts:
            share = 10 + 90 * c.total() * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * share))
                for t in terms if t in c
            )
            scored.append((-score, name is None, name or 0))
        for rank, (score, null, name) in enumerate(sorted(s for s in scored if s[0])[:best], 1):
            out.append((item, rank, None if null else name, -score))
    return sorted(out, key=repr)


def test_the_treap_finds_what_a_full_search_finds():
    random = np.random.default_rng(3)
    for rows, columns, n in ((1, 1, 1), (1, 50, 20), (300, 5, 100), (40, 3000, 9000), (5000, 700, 30_000)):
        places = np.unique(random.integers(0, rows * columns, n))
        row, column = np.divmod(places, columns)
        impacts = random.integers(1, 5, len(places)) * 1000
        treap = ImpactTreap(row, column, impacts)
        for _ in range(20):
            terms = random.choice(rows, min(rows, 6), replace=False)
            weights = random.integers(1, 4, len(terms))
            sums = np.zeros(columns, np.int64)
            for term, weight in zip(terms, weights):
                sums[column[row == term]] += weight * impacts[row == term]
            expected = [c for c in np.lexsort((np.arange(columns), -sums)) if sums[c]][:10]
            found, scores = treap.search(terms, weights, 10)
            assert found.tolist() == expected and scores.tolist() == sums[expected].tolist()
    assert len(ImpactTreap(*[np.zeros(0, np.int64)] * 3).search(np.array([0]), np.array([1]), 10)[0]) == 0


def test_equals_plain_scores(spark, tiny, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_TERMS", 400)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    docs += [(10_000 + k, docs[5][1]) for k in range(30)] + [(None, docs[5][1]), (7, "Élan ÉLAN élan x1"), (7, None), (8, ""), (9, "word " * 50_000)]
    queries = [(r.item_id, r.text) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    queries += [(queries[0][0], queries[1][1]), (None, docs[5][1]), (900, None), (901, "Élan X1 word"), (902, "nowhere-at-all")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    result = rs.ranked(frame, items)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, result.collect()), key=repr) == _plain(docs, queries)
    assert rs.ranked(frame.limit(0), items).count() == 0
    assert rs.ranked(frame, items.limit(0)).count() == 0


def test_every_item_gets_its_documents(spark, tiny):
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{tiny}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(map(tuple, rs.benchmark_matches(spark, tiny).collect()), key=repr) == _plain(docs, items)
