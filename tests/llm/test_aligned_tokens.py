"""Token links, compared with plain loops over the tokenizers' own results."""

import hashlib
import os
from collections import Counter, defaultdict, deque

import pytest
import sentencepiece
from tokenizers import Tokenizer

from prospecta.llm import aligned_tokens as at

TEXTS = [
    None, "", " ", "a", "Hello there, <|endoftext|> and <s> it's 12345!", "  two  spaces\t\n\n and\r\nlines ", "▁ already a mark",
    "naïve café \U0001f600\U0001f600 你好 ﬁ 　 \x00 \x07", "word " * 9000, "x" * 3000, " " * 20_000, "a" + "\n" * 1_100_000 + "b", " " * 120_000,
    "Hello there, again", "Hello there, again",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, at.BYTE_LEVEL), os.path.join(folder, at.PIECES)


def _plain(texts):
    """(n_a, n_b, n_links, groups, links) for each text, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, at.PIECES))
    # The letters that byte-level vocabularies write bytes as: printable ones as they are.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        tokens_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        tokens_b = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == f" {text}".encode():
            yield 0, 0, 0, "", []
            continue
        groups, links, end_a, end_b, group_a, group_b = [], [], 0, 0, [], []
        rest = deque(zip(b, tokens_b))
        for i, token in zip(a, tokens_a):
            group_a.append(i)
            end_a += len(token)
            while rest and end_b + len(rest[0][1]) <= end_a:
                group_b.append(rest[0][0])
                end_b += len(rest.popleft()[1])
            if end_a == end_b:
                groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
                links.append((i, group_b[-1]))
                group_a, group_b = [], []
        yield len(a), len(b), len(links), ";".join(groups), links


def test_equals_plain_loops(spark, tiny, files):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    docs = spark.createDataFrame([(k // 2 or None, text, 7) for k, text in enumerate(texts)], "doc_id int, text string, links int")
    links = at.aligned(docs, *files).cache()
    expected = list(_plain(texts))
    found = [(r.n_a, r.n_b, r.n_links, r.groups) for r in links.collect()]
    assert sorted(found) == sorted(e[:4] for e in expected)
    assert [n for n in at.aligned(docs.limit(0), *files).collect()] == []

    pairs, highest = Counter(p for e in expected for p in e[4]), defaultdict(int)
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    counts = at.pair_counts(links, *files)
    assert {(r.a, r.b): r["count"] for r in counts.collect()} == pairs
    result = at.with_pair_counts(links, counts, *files)
    assert result.columns == ["doc_id", "n_a", "n_b", "n_links", "groups", "n_best", "count_sum"]
    sums = Counter((e[3], sum(pairs[p] == highest[p[1]] for p in e[4]), sum(pairs[p] for p in e[4])) for e in expected)
    assert Counter((r.groups, r.n_best, r.count_sum) for r in result.collect()) == sums


def test_every_document_has_a_row(spark, tiny, files):
    rows = at.document_token_links(spark, tiny).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    expected = {k: e for k, e in zip(texts, _plain(texts.values()))}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        e = expected[r.doc_id]
        digest = hashlib.sha256(e[3].encode()).hexdigest() if e[3] else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (*e[:3], e[2], digest)
