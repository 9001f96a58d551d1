"""Toxicity learned from document labels: held-out accuracy, and the sentences found. The
insults are made-up words."""

import random
import zlib

from prospecta.llm import toxicity

INSULTS = ["grobble", "snarfing", "klutzeling"]


def _document(rng, toxic):
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("bdfgklmnprst") for _ in range(rng.randrange(1, 4)))
    sentences = [[word() for _ in range(rng.randrange(3, 12))] for _ in range(rng.randrange(1, 25))]
    if toxic:
        rng.choice(sentences).insert(1, rng.choice(INSULTS) + rng.choice(["", "s", "ly"]))
    return ". ".join(" ".join(s).capitalize() for s in sentences) + "."


def test_held_out_documents_and_their_sentences():
    rng = random.Random(5)
    labels = [k % 4 == 0 for k in range(1600)]
    texts = [_document(rng, toxic) for toxic in labels]
    weights = toxicity.fit([t.encode() for t in texts[:800]], labels[:800])
    right = 0
    for text, toxic in zip(texts[800:], labels[800:]):
        score, found = toxicity.score(text.encode(), weights)
        right += (score >= 0.7) == toxic
        if toxic and score >= 0.7:
            assert any(i[:5] in text[start:end].lower() for start, end, _ in found for i in INSULTS)
    assert right >= 0.97 * 800


def test_length_alone_is_harmless():
    weights = {b"grobble": 14.0, b"thanks": -1.0}
    for text in (b"All is well. ", b"Thanks a lot. ", b"\n", b"Chapter ..... 3.5\n"):
        score, found = toxicity.score(text * 100_000, weights)
        assert score < 0.01 and not found
        assert toxicity.score(text * 100_000 + b"You grobble", weights)[0] > 0.7


def test_blank_lines_in_training_change_nothing():
    rng = random.Random(6)
    labels = [k % 4 == 0 for k in range(400)]
    texts = [_document(rng, toxic).encode() for toxic in labels]
    assert toxicity.fit([t + b"\n" * 5000 for t in texts], labels) == toxicity.fit(texts, labels) != {}


def test_every_telling_word_gets_a_weight():
    words = [f"insult{chr(97 + k // 676)}{chr(97 + k // 26 % 26)}{chr(97 + k % 26)}" for k in range(5000)]
    texts = [" ".join(words).encode() if k % 2 else b"all is well" for k in range(60)]
    weights = toxicity.fit(texts, [k % 2 for k in range(60)])
    assert {w.encode() for w in words} <= weights.keys()


def test_repeated_ids_and_long_texts_in_training(spark):
    rng = random.Random(7)
    rows = [(k, _document(rng, k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(402)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    more = spark.createDataFrame([*rows, *rows, (400, "grobble " * 9000), (401, "grobble " * 9000)], "doc_id long, text string")
    assert toxicity.fit_sample(more, labels) == toxicity.fit_sample(docs, labels) != {}


def test_labelled_table(spark, odd):
    rows = toxicity.document_toxicity(spark, odd).collect()
    texts = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert len(rows) == texts
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "Schöne Grüße. You grobble! Bye"), (3, "Schöne Grüße. You grobble! Bye"), (None, "fine. " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = docs.select("text", toxicity.toxicity(docs.text, {b"grobble": 14.0}).alias("t")).collect()
    assert [r.t.score > 0.7 for r in out] == [False, False, True, True, False]
    assert all(out[k].t.score < 0.01 for k in (0, 1, 4))
    start, end, _ = out[2].t.sentences[0]
    assert out[2].text[start:end] == " You grobble"
    labels = spark.createDataFrame([(3, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.fit_sample(docs, labels) == {} == toxicity.fit_sample(docs.limit(0), labels)
