"""Shared lines, compared with a plain search through all documents."""

import hashlib
import random
from collections import defaultdict

from prospecta.llm import repeated_lines as rl

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line):
    return line.strip(rl.SPACE).translate(FOLD)


def _plain(docs, least=10):
    """(lines, dropped, text left) for each row of (id, text)."""
    holders = defaultdict(set)
    for name, text in docs:
        for line in (text or "").split("\n"):
            holders[_key(line)].add((name is None, name or 0))
    out = []
    for name, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(_key(line)) < least or len(holders[_key(line)]) < 2 or min(holders[_key(line)]) == (name is None, name or 0)
        ]
        out.append((name, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_equals_a_plain_search(spark):
    random.seed(5)
    lines = ["", " ", "short", "A notice on every page", "  a NOTICE on every page\t\r", "Élan vital partout", "élan vital partout",
             "ten chars.", "nine char", "\U0001f600" * 10, " a notice on every page"]
    docs = [(k % 70, "\n".join(random.choices([*lines, f"own line of {k}"], k=random.randrange(8)))) for k in range(100)]
    docs += [(200, None), (201, ""), (None, "A notice on every page\nonly here, once"), (None, "only here, once"), (7, docs[7][1])]
    docs += [(300, "\n".join(f"line number {i}" for i in range(30_000))), (301, "\n".join(f"LINE number {i}" for i in range(0, 30_000, 2)))]
    rows = [(name, text, k, "x") for k, (name, text) in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, places string")
    result = rl.without_repeated_lines(frame)
    assert result.columns == ["doc_id", "text", "n_lines", "places", "n_dropped"]
    found = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in result.collect()), key=repr)
    assert found == sorted(_plain(docs), key=repr)
    assert rl.without_repeated_lines(frame.limit(0)).count() == 0


def test_a_line_may_be_common_in_fewer_documents_than_the_threshold(spark):
    docs = spark.createDataFrame([(k, "seen in three documents") for k in range(3)] + [(5, "seen in two documents"), (6, "seen in two documents")], "doc_id int, text string")
    left = {r.doc_id: r.text for r in rl.without_repeated_lines(docs, least_documents=3).collect()}
    assert left == {0: "seen in three documents", 1: "", 2: "", 5: "seen in two documents", 6: "seen in two documents"}


def test_no_python_runs_and_every_document_has_a_row(spark, tiny):
    result = rl.document_lines(spark, tiny)
    assert not any(word in result._jdf.queryExecution().toString() for word in ("Python", "Arrow", "Pandas"))
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    expected = {(name, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for name, n, dropped, text in _plain(texts)}
    assert {tuple(r) for r in result.collect()} == expected
