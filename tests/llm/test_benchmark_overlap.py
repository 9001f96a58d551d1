"""Benchmark passages in documents, compared with a plain search for every window."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from prospecta.llm import benchmark_overlap as overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute_force(text, items, window=10):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit |= {*range(j, j + size)}
                    found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found), bool(hit)


PASSAGE = "the quick brown fox jumps over the lazy dog while seven örtliche boats leave port at dawn"
ITEMS = [(1, PASSAGE), (10, "Short, item!"), (2, None), (3, "..."), (1, PASSAGE), (None, "a b c"), (4, "x " * 14)]
DOCS = [
    (1, f"Intro. {PASSAGE.upper()}! End", 0),
    (2, None, 0),
    (3, "", 0),
    (4, "a short item here, and a SHORT item there", 0),
    (5, "x " * 40, 0),
    (6, "a-b-c " + " ".join(PASSAGE.split()[3:13]) + " port", 0),
    (6, "a-b-c " + " ".join(PASSAGE.split()[3:13]) + " port", 0),
    (7, " ".join(PASSAGE.split()[3:12]), 0),
    (None, PASSAGE + " " + PASSAGE, 0),
    (8, "word " * 3000 + PASSAGE, 0),
]


@pytest.mark.parametrize("block_words", [1 << 21, 5])
def test_same_as_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(overlap, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, overlap int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = overlap.with_overlap(docs, benchmark, name="found").select("text", "found").collect()
    assert len(rows) == len(DOCS)
    for text, found in rows:
        hit = sum(s.end - s.start for s in found["spans"])
        assert (found.n_words, hit, found["items"], hit > 0) == _brute_force(text, ITEMS)


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame(DOCS[:1], "doc_id long, text string, x int")
    benchmark = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    match, = overlap.with_overlap(docs, benchmark).first().overlap.matches
    # A capital Ö is another word than ö, so the match ends before it.
    assert tuple(match) == ("1", 0, 1, _words(PASSAGE).index("örtliche"))


def _longest_matches(text, items, window=10):
    words, found = _words(text), set()
    for item_id, item in items:
        item = _words(item)
        for i in range(len(item)):
            for j in range(len(words)):
                if i and j and item[i - 1] == words[j - 1]:
                    continue
                n = 0
                while i + n < len(item) and j + n < len(words) and item[i + n] == words[j + n]:
                    n += 1
                if n >= min(window, len(item)):
                    found.add((None if item_id is None else str(item_id), i, j, n))
    return found


def test_every_document_has_its_longest_matches(spark):
    tail = " ".join(PASSAGE.split()[5:])
    items = [*ITEMS, (7, f"{tail} {PASSAGE}")]
    docs = [*DOCS, *((k, f"{'more ' * k}{PASSAGE} and {tail}", 0) for k in range(20, 30))]
    frame = spark.createDataFrame(docs, "doc_id long, text string, x int").coalesce(1)
    rows = overlap.with_overlap(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    for r in rows:
        assert {tuple(m) for m in r.overlap.matches} == _longest_matches(r.text, items)
        assert bool(r.overlap.matches) == bool(r.overlap.spans)


def test_affected_documents_go_and_columns_stay(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, overlap int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = overlap.without_overlap(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 7]
    assert overlap.without_overlap(docs.limit(0), benchmark).count() == 0
    assert overlap.without_overlap(docs, benchmark.limit(0)).count() == len(DOCS)


def test_query_over_tables(spark, tiny):
    items = spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = overlap.benchmark_overlap(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in [r for r in rows if r.contaminated][:5] + rows[:20]:
        n, hit, found, bad = _brute_force(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), bad)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
