"""Links between the tokens that two tokenizers make of the same text.

Tokens are linked where they end at the same byte. To find these places, one pointer into the
tokens of each tokenizer moves through every document, all documents of a batch in lockstep:
in each step, the pointer whose token ends first moves on, or both do and leave a link. Long
documents are cut into stretches of equal size with pointers of their own, so a batch takes
few steps whatever it holds.

How often two ids are linked in the corpus says which ids stand for each other. Of two linked
tokens, one ends with the other, so there are fewer pairs of ids than both vocabularies have
bytes: a table of the pairs is small at any corpus size.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.tables import stored, table

#: How rank files of byte-level vocabularies expect a text to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The splitter runs out of memory on more white space in a row, so that is taken out first,
#: except the last of it if more text follows: it belongs to the next token, as in SPLIT.
LONG_SPACE = 100_000
_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(rf"({_SPACE}{{{LONG_SPACE},}}(?={_SPACE}|\Z))")
BYTE_LEVEL, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BATCH_BYTES = 2 << 20
STRETCH_BYTES = 1024


class Ranks:
    """A byte-level vocabulary from a rank file. Special tokens are plain text."""

    exact = True  # its tokens always make up the text

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding, self._unsplit = (
            tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}) for split in (SPLIT, r"[\s\S]+")
        )
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return (self._of_text(f" {text}") for text in texts)

    def _of_text(self, text: str) -> list[int]:
        if len(text) < LONG_SPACE:
            return self._encoding.encode_ordinary(text)
        parts = _LONG_SPACE.split(text)
        return [i for k, part in enumerate(parts) for i in (self._unsplit if k % 2 else self._encoding).encode_ordinary(part)]


class Pieces:
    """A vocabulary of pieces, which puts a space before each text by itself."""

    exact = False  # a mark that stands for a space is lost, for instance

    def __init__(self, path: str) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = self._model.id_to_piece
        self.tokens = [
            bytes([int(piece(i)[1:-1], 16)]) if self._model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self._model.vocab_size())
        ]

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Ranks | Pieces:
    """The worker's tokenizer for a file: pieces in a ``.model`` file, ranks in any other."""
    return Pieces(path) if path.endswith(".model") else Ranks(path)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens end where one of the other side does, as a mask for each side.

    ``ends_a`` and ``ends_b`` are the ascending places where tokens end, and ``stretches``
    those where the stretches of all documents do.
    """
    linked_a, linked_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    stops = np.stack([np.searchsorted(ends, stretches, side="right") for ends in (ends_a, ends_b)])
    at = np.concatenate([np.zeros((2, 1), np.int64), stops[:, :-1]], axis=1)
    while True:
        live = (at < stops).all(axis=0)
        if not live.all():
            at, stops = at[:, live], stops[:, live]
        if not at.shape[1]:
            return linked_a, linked_b
        a, b = ends_a[at[0]], ends_b[at[1]]
        same = a == b
        linked_a[at[0][same]] = True
        linked_b[at[1][same]] = True
        at[0] += a <= b
        at[1] += b <= a


def _cells(tokens: int, after: str) -> np.ndarray:
    """Every id in decimal with a mark after it, in eight bytes each."""
    return np.array([f"{i}{after}".encode() for i in range(tokens)], "S8").view(np.uint64)


@lru_cache(maxsize=4)
def _written(tokens: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The cells of all ids for each mark, and the characters of each id with a mark."""
    return {mark: _cells(tokens, mark) for mark in (",", "|", ";", "")}, np.char.str_len(np.arange(tokens).astype("S7")) + 1


class Alignment:
    """The links of several texts, in arrays over all their tokens in a row."""

    def __init__(self, texts: list[str | None], first: Ranks | Pieces, second: Ranks | Pieces) -> None:
        texts = [text or "" for text in texts]
        self.first, self.second = first, second
        ids, whole = ([], []), [f" {text}".encode() if text else b"" for text in texts]
        for text, a, b in zip(whole, first.encode(texts), second.encode(texts)):
            exact = text and all(t.exact or b"".join(map(t.tokens.__getitem__, x)) == text for t, x in ((first, a), (second, b)))
            ids[0].append(np.array(a if exact else (), np.int64))
            ids[1].append(np.array(b if exact else (), np.int64))
        self.counts = [np.array([len(x) for x in side], np.int64) for side in ids]
        self.a, self.b = map(np.concatenate, ids)
        sizes = [np.array([len(t) for t in side.tokens]) for side in (first, second)]
        ends = [np.cumsum(size[x]) for size, x in zip(sizes, (self.a, self.b))]
        of_text = np.array([len(text) if n else 0 for text, n in zip(whole, self.counts[0])], np.int64)
        stretches = -(-of_text // STRETCH_BYTES)
        within = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches) + 1
        stops = np.minimum(within * STRETCH_BYTES, np.repeat(of_text, stretches))
        linked = lockstep(*ends, np.repeat(np.cumsum(of_text) - of_text, stretches) + stops)
        self.cuts_a, self.cuts_b = (np.flatnonzero(x) + 1 for x in linked)
        self.links = np.diff(np.searchsorted(self.cuts_a, np.cumsum(self.counts[0]), side="right"), prepend=0)

    def codes(self) -> pa.Array:
        """For each text, its links as numbers that :func:`pair_of` takes apart."""
        kind = code_type(self.first, self.second)
        codes = self.a[self.cuts_a - 1] * len(self.second.tokens) + self.b[self.cuts_b - 1]
        return _sliced(pa.binary(), codes.astype(kind), self.links * kind.itemsize)

    def groups(self) -> pa.Array:
        """For each text, its ids in groups that end with a link: ``a1,a2|b1;a3|b2,b3``."""
        cells = np.empty(len(self.a) + len(self.b), np.uint64)
        last_a, last_b = self.cuts_a - 1, self.cuts_b - 1
        place_a = np.arange(len(self.a)) + np.repeat(np.append(0, self.cuts_b)[:-1], np.diff(self.cuts_a, prepend=0))
        place_b = np.arange(len(self.b)) + np.repeat(self.cuts_a, np.diff(self.cuts_b, prepend=0))
        (marks_a, width_a), (marks_b, width_b) = (_written(len(t.tokens)) for t in (self.first, self.second))
        cells[place_a], cells[place_b] = marks_a[","][self.a], marks_b[","][self.b]
        cells[place_a[last_a]], cells[place_b[last_b]] = marks_a["|"][self.a[last_a]], marks_b[";"][self.b[last_b]]
        final = np.cumsum(self.counts[1])[self.counts[1] > 0] - 1
        cells[place_b[final]] = marks_b[""][self.b[final]]
        sizes = [
            np.diff(np.append(0, np.cumsum(width[ids]))[np.cumsum(n)], prepend=0)
            for width, ids, n in ((width_a, self.a, self.counts[0]), (width_b, self.b, self.counts[1]))
        ]
        written = cells.view(np.uint8)
        return _sliced(pa.string(), written[written != 0], sizes[0] + sizes[1] - (self.counts[1] > 0))


def _sliced(kind: pa.DataType, values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Texts or bytes of the given sizes, cut from ``values``."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def code_type(first: Ranks | Pieces, second: Ranks | Pieces) -> np.dtype:
    return np.dtype(np.min_scalar_type(len(first.tokens) * len(second.tokens)))


def pair_of(code: np.ndarray, second: Ranks | Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a link."""
    return np.divmod(code, len(second.tokens))


def _batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with texts of bounded size in all, or with one text."""
    sizes = np.cumsum(pc.binary_length(rows["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, side="right")))
        yield rows.slice(start, end - start)
        start = end


def aligned(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The links in each text between the tokens of the files ``first`` and ``second``.

    Returns ``key``, the tokens ``n_a`` and ``n_b``, the number of links ``n_links``, all
    tokens in ``groups`` that end with a link, such as ``a1,a2|b1;a3|b2,b3``, and ``links``,
    which :func:`pair_counts` and :func:`with_pair_counts` read. Both tokenizers get the text
    with a space before it. A text that is null or empty, or that either tokenizer does not
    give back byte for byte, has no tokens. Each row is taken by itself, so keys may be null
    or repeat; other columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer(first), tokenizer(second)
        for rows in (part for batch in batches for part in _batches(batch)):
            found = Alignment(rows["text"].to_pylist(), a, b)
            columns = [rows[key], *(pa.array(n) for n in (*found.counts, found.links)), found.groups(), found.codes()]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_a", "n_b", "n_links", "groups", "links"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a long, n_b long, n_links long, groups string, links binary"
    return docs.select(key, F.col(text).alias("text")).mapInArrow(align, schema)


def pair_counts(links: DataFrame, first: str, second: str) -> DataFrame:
    """How often each pair of ids is linked: ``code``, ``a``, ``b`` and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer(first), tokenizer(second)
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(_flat(batch["links"], code_type(a, b))[0], return_counts=True)
            codes, place = np.unique(np.append(codes, new.astype(np.int64)), return_inverse=True)
            counts = np.bincount(place, np.append(counts, n), len(codes)).astype(np.int64)
        ids = pair_of(codes, b)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (codes, *ids, counts)], ["code", "a", "b", "count"])

    parts = links.select("links").mapInArrow(count, "code long, a long, b long, count long")
    return parts.groupBy("code", "a", "b").agg(F.sum("count").alias("count"))


def _flat(links: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The links of all rows in a row, and how many each row has."""
    values = links.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(v) // kind.itemsize for v in values], np.int64)


def with_pair_counts(links: DataFrame, counts: DataFrame, first: str, second: str) -> DataFrame:
    """Replace ``links`` by ``n_best``, the links to the id of the first tokenizer that the
    other id is linked with most often in ``counts``, and ``count_sum``, over all links.

    The counts travel to every task. They are few by nature: see the top of this module.
    """
    pairs = counts.select("code", "b", "count").toArrow().sort_by("code")
    codes, b, n = (pairs[c].to_numpy() for c in ("code", "b", "count"))
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    shared = links.sparkSession.sparkContext.broadcast((codes, n, n == most[b]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = shared.value
        kind = code_type(tokenizer(first), tokenizer(second))
        codes = codes.astype(kind)
        for batch in batches:
            flat, sizes = _flat(batch["links"], kind)
            place, ends = np.searchsorted(codes, flat), np.cumsum(sizes)
            sums = [np.diff(np.append(0, np.cumsum(x[place], dtype=np.int64))[ends], prepend=0) for x in (best, counts)]
            rest = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, sums)], [*rest.schema.names, "n_best", "count_sum"])

    return links.mapInArrow(look_up, links.drop("links").schema.add("n_best", "long").add("count_sum", "long"))


def document_token_links(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, and how usual its links
    are. The files are those in the folder that TOKENIZER_DIR names, unless given."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL)
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    docs = aligned(table(spark, folder, "documents"), first, second)
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    links = stored(docs.withColumn("groups_sha256", digest).drop("groups"), "token-links")
    counts = pair_counts(links, first, second)
    return with_pair_counts(links, counts, first, second).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
