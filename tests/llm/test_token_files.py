"""Token files: round trips against the tokenizer, and lookups against a plain array."""

import os
import random
import zlib

import numpy as np
import pytest

from prospecta.llm import token_files
from prospecta.llm.tokens import encoder
from prospecta.llm.wavelet_matrix import WaveletMatrix

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER)


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (7, 2), (513, 5), (5000, 49408), (3000, 1 << 20)])
def test_lookups_equal_a_plain_array(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids, np.array([size])).to_bytes())
    assert matrix.ids().tolist() == ids.tolist() and matrix.lengths.tolist() == [size]
    for place in range(0, size, 97):
        token = int(ids[place])
        assert matrix.id_at(place) == token
        assert matrix.occurrences(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, place // 2, place + 1) == (ids[place // 2 : place + 1] == token).sum()
    assert matrix.count(1 << 30) == 0


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["It's, well... the Größe of don't!", "<|endoftext|> x<|endoftext|>y", "<|EndOfText|>", "ΟΔΥΣΣΕΥΣ ΑΣ.", "é x ́y", "a\x1cb \x85", "", " ", "word.,", "A.B,c", "ÀÉÎÕÜ÷ß×ÿ ŸÞþ", "naïve$$$ ÉTÉ’s l'été (a) a( a's! a<b> a|b x--", "e\u0301t\u0327 Ae\u0301", "µª º1a1", "日本 語 \U0001f600"]
    for text, ids in zip(texts, encoder(TOKENIZER).encode([t.encode() for t in texts])):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("most", [token_files.FILE_TOKENS, 10])
def test_documents_come_back_in_order(spark, scratch_dir, monkeypatch, most):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_TOKENS", most)
    whole = Tokenizer.from_file(TOKENIZER)
    rows = [(5, "five five"), (None, "nothing"), (1, None), (3, ""), (3, "three three three"), (5, "five five"), (2, "zwei " * 3000), ((1 << 60) + 1, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    out = sorted(token_files.document_token_files(spark, scratch_dir, TOKENIZER).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == [None, 1, 2, 3, 3, 5, 5, (1 << 60) + 1]
    assert [r.start for r in out] == np.cumsum([0, *(r.n_tokens for r in out)]).tolist()[:-1]
    ids = lambda text: np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert sorted((r.n_tokens, r.ids_crc32) for r in out) == sorted((len(ids(t)) // 4, zlib.crc32(ids(t))) for _, t in rows)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert token_files.document_token_files(spark, scratch_dir, TOKENIZER).count() == 0


def test_parts_of_words_get_the_ids_of_the_tokenizer():
    own = encoder(TOKENIZER)
    assert own._merge is not None
    random.seed(4)
    letters = ["etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz", "aeiouàéèçüößñ", "!#$%&()*+,./:;=?@^_~-"]
    words = {"".join(random.choices(letters[k % 4], k=random.randrange(1, 25))) for k in range(20_000)}
    for word in words:
        expected = own._tokenizer.encode(word, add_special_tokens=False).ids
        assert next(own.encode([word.encode()])).tolist() == expected, word
