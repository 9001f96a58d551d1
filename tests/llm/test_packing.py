"""Packing: every piece placed once, without overlap, in a permitted length."""

from collections import defaultdict

import numpy as np
import pytest

from prospecta.llm import packing


@pytest.mark.parametrize("sizes", [[], [1], [8], [8, 8, 8], [5, 3, 3, 5, 1], [1] * 50, np.random.default_rng(1).integers(1, 33, 3000).tolist()])
def test_pack(sizes):
    lengths = (8, 16, 32)
    sequence, offset, length = packing.pack(np.array(sizes, np.int64), lengths)
    held = defaultdict(list)
    for s, o, n, size in zip(sequence, offset, length, sizes):
        held[s].append((o, size, n))
    for pieces in held.values():
        total = sum(size for _, size, _ in pieces)
        assert {n for *_, n in pieces} == {min(n for n in lengths if n >= total)}
        ends = np.cumsum([size for _, size, _ in sorted(pieces)])
        assert [o for o, *_ in sorted(pieces)] == [0, *ends[:-1]]
    if len(sizes) > 1000:
        assert sum(sizes) > 0.98 * sum(p[0][2] for p in held.values())


def test_documents_are_covered_by_their_pieces(spark):
    rows = [(1, 10, "a"), (1, 10, "a"), (2, 70, "b"), (3, None, "c"), (None, 5, "d"), (4, 0, "e"), (5, 64, "f")]
    docs = spark.createDataFrame(rows, "doc_id int, n long, tag string")
    out = packing.packed(docs, "n", (16, 32), group_rows=3).collect()
    pieces = sorted((r.tag, r.piece, r.piece_start, r.piece_size) for r in out)
    assert pieces == [("a", 0, 0, 10), ("a", 0, 0, 10), ("b", 0, 0, 32), ("b", 1, 32, 32), ("b", 2, 64, 6), ("d", 0, 0, 5), ("f", 0, 0, 32), ("f", 1, 32, 32)]
    assert len({(r.sequence_id, r.offset) for r in out}) == len(out)
    assert packing.packed(docs.limit(0), "n").count() == 0


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(5, "a", "b", "c", "d")], "n long, row string, pack_group string, total string, document string")
    (row,) = packing.packed(docs, "n").collect()
    assert (row.row, row.pack_group, row.total, row.document) == ("a", "b", "c", "d")


def test_documents_can_be_rebuilt(spark):
    rows = [(1, "Grüße " * 9), (1, "Grüße " * 9), (2, None), (None, "x"), (3, ""), (4, "\U0001f600" * 40), (5, "y" * 31), (6, "z" * 32)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, content string")
    texts, ids, held = defaultdict(bytes), {}, defaultdict(dict)
    for r in sorted(packing.packed_documents(docs, (16, 32)).collect(), key=lambda r: (r.document_row, r.piece)):
        assert len(texts[r.document_row]) == r.piece_start
        texts[r.document_row] += r.content
        ids[r.document_row] = r.doc_id
        held[r.sequence_id, r.sequence_length].update(dict.fromkeys(range(r.offset, r.offset + r.piece_size)))
    rebuilt = sorted(((ids[k], texts[k].decode()) for k in ids), key=repr)
    assert rebuilt == sorted(((i, t or "") for i, t in rows), key=repr)
    assert sum(map(len, held.values())) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert all(max(places) < length for (_, length), places in held.items())
    assert packing.packed_documents(docs.limit(0)).count() == 0
