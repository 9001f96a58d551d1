"""Toxic documents, and the sentences that make them so, learned from document labels.

A document is a bag of sentences and is toxic if any of them is. Each sentence has a score
from its words; "noisy or" combines them into the document's score, which is trained
against the document labels. No sentence is ever labelled, yet the trained sentence scores
tell where the toxic parts are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import table

#: Training uses at most so many labelled documents of each class, of at most so many bytes,
#: which bounds the texts that meet in one place. Every document is scored, at any length.
SAMPLE = 3000
LONGEST_EXAMPLE = 1 << 16
#: Log-odds of a sentence without any telling word. Such sentences count once for a document,
#: however many it has.
NOTHING_SAID = -10.0
#: Words whose difference could well be chance, in standard errors, get none.
LEAST_SURPRISE = 4.0
STEPS = 300
PENALTY = 0.02

RESULT = "score double, sentences array<struct<start: int, end: int, score: double>>"

# Small letters for A-Z, a line feed where sentences end, and blanks for other signs.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".!?\n" else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def _features(sentence: bytes) -> set[bytes]:
    """The words of a folded sentence, and how the longer ones begin, for inflected forms."""
    words = set(sentence.split())
    return words.union([w[:4] + b"*" for w in words if len(w) > 4], [w[:5] + b"*" for w in words if len(w) > 5])


def fit(texts: Iterable[bytes], labels: Iterable[int]) -> dict[bytes, float]:
    """Weights of words, from documents labelled 1 (toxic) or 0."""
    sentences = lambda text: (text or b"").translate(_FOLD).split(b"\n")
    texts, y = list(texts), np.array(list(labels), float)
    seen = [Counter(), Counter()]
    for text, label in zip(texts, y):
        seen[int(label)].update(set().union(*map(_features, sentences(text))))
    of = [max(int((y == k).sum()), 1) for k in (0, 1)]
    telling: dict[bytes, float] = {}
    for w in seen[0].keys() | seen[1].keys():
        a, b = seen[1][w], seen[0][w]
        if a + b >= 5:
            share = (a + b) / sum(of)
            telling[w] = abs(a / of[1] - b / of[0]) / math.sqrt(share * (1 - share) * (1 / of[0] + 1 / of[1]) + 1e-12)
    number = {w: k for k, w in enumerate(sorted(w for w, z in telling.items() if z >= LEAST_SURPRISE))}
    owners, words = [], []
    for d, text in enumerate(texts):
        for part in sentences(text):
            telling = number.keys() & _features(part)
            if telling:
                owners.append(d)
                words.append(sorted(number[w] for w in telling))
    owner = np.array(owners, np.int64)
    sentence = np.repeat(np.arange(len(words)), [len(w) for w in words])
    word = np.array([k for w in words for k in w], np.int64)
    base = math.log1p(math.exp(NOTHING_SAID))

    weights, mean, square = (np.zeros(len(number)) for _ in range(3))
    balance = np.where(y == 1, 0.5 / of[1], 0.5 / of[0])
    for step in range(1, STEPS + 1 if len(word) else 1):
        odds = NOTHING_SAID + np.bincount(sentence, weights[word], len(words))
        evidence = base + np.bincount(owner, np.logaddexp(0, odds), len(texts))
        pull = balance * np.where(y == 1, -1 / np.expm1(np.minimum(evidence, 50)), 1.0)
        slope = pull[owner] / (1 + np.exp(-odds))
        gradient = np.bincount(word, slope[sentence], len(number)) + PENALTY * weights / len(texts)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return {w: float(weights[k]) for w, k in number.items() if abs(weights[k]) > 1e-3}


def score(data: bytes | None, weights: dict[bytes, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """The document's score, and (start, end, score) of the sentences that are more likely
    toxic than not, in characters."""
    evidence, found, at = math.log1p(math.exp(NOTHING_SAID)), [], 0
    known = weights.keys()
    for part in (data or b"").translate(_FOLD).split(b"\n"):
        telling = known & _features(part)
        if telling:
            odds = NOTHING_SAID + math.fsum(map(weights.__getitem__, telling))
            if odds > NOTHING_SAID:  # harmless words say no more than none
                evidence += float(np.logaddexp(0, odds))
            if odds > 0:
                start = len(data[:at].decode())
                found.append((start, start + len(data[at : at + len(part)].decode()), 1 / (1 + math.exp(-odds))))
        at += len(part) + 1
    return -math.expm1(-evidence), found


def toxicity(text: Column, weights: dict[bytes, float]) -> Column:
    """A struct with the score of ``text`` from 0 to 1 and its offending sentences. The
    whole text counts; null and empty texts score next to 0."""

    def score_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([score(t, weights) for t in texts], columns=["score", "sentences"])

    return F.pandas_udf(score_all, RESULT)(text.cast("binary"))


def fit_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, longest: int = LONGEST_EXAMPLE) -> dict[bytes, float]:
    """Weights from at most ``sample`` documents of each class, picked by a hash of their id,
    leaving out texts of more than ``longest`` bytes. ``labels`` has ``doc_id`` and ``toxic``;
    rows without a label or an id are left out. Of rows that share an id, one text counts."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    parts = [known.filter(F.col("toxic") == k).orderBy(*order).limit(sample) for k in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= longest).select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit([r.text for r in rows], [r.toxic for r in rows])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and its offending sentences."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    weights = fit_sample(docs, labels.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), weights).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.7).cast("int").alias("predicted"), "t.sentences")
