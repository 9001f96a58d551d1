"""Quality rules, compared with a plain count, and verdicts on hosts."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from prospecta.llm import host_quality as hq

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(lines))


def test_counts_equal_a_plain_count(spark):
    texts = [None, "", " \n\t ", "a", "x " * 5000, "ab ab ab ab ab ab", "\U0001f600 é\x0b#\r\n#"]

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(["a", "b", "c#", "é", "\n", "\n\n", "a b c d e", "\U0001f600", "<p>", "\r"]), max_size=40).map(" ".join))
    def more(text):
        texts.append(text)

    more()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in hq.measured(docs, ["doc_id"]).collect():
        assert tuple(r.quality) == _plain(texts[r.doc_id]), repr(texts[r.doc_id])


def _clean(k):
    return " ".join(f"word{k}x{i}" for i in range(60))


def test_poor_hosts_are_judged_strictly(spark):
    # On "spam" nine in ten documents repeat themselves; "fair" has one such document.
    middling = " ".join([_clean(0), *["a b c d e"] * 2])
    rows = [(k, "again and again " * 9, "spam", 1) for k in range(90)]
    rows += [(100 + k, _clean(k), "spam", 1) for k in range(9)] + [(110, middling, "spam", 1)]
    rows += [(200 + k, _clean(k), "fair", 1) for k in range(99)] + [(310, middling, "fair", 1), (311, "too short", "fair", 1)]
    rows += [(400, None, "fair", 1), (401, _clean(1), None, 1), (401, _clean(1), None, 1), (None, _clean(2), "new", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    kept = hq.keep_good(docs)
    assert kept.columns == docs.columns
    expected = [*range(100, 109), *range(200, 299), 310, 401, 401, None]
    assert Counter(r.doc_id for r in kept.collect()) == Counter(expected)
    assert hq.keep_good(docs.limit(0)).count() == 0
