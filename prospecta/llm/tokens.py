"""Token ids of texts, with the words that a task has met before looked up, not encoded.

The tokenizer splits at white space before anything else, so a text's ids are those of its
words in a row. Frequent words are encoded once for each Python worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np

MOST_WORDS = 600_000
#: Letters from A to ÿ in UTF-8, then marks that the tokenizer keeps together.
_PLAIN = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!#$%&()*+,./:;=?@^_~-]*)")


class _Found(dict):
    """Values by key, each found by ``find`` when it is first asked for.

    ``limit`` sets keys aside once there are many; those that are asked for again before
    the next time stay, so frequent ones are found once.
    """

    def __init__(self, find: Callable[[bytes], bytes]) -> None:
        self._find, self._aside = find, {}

    def __missing__(self, key: bytes) -> bytes:
        value = self._aside.get(key)
        if value is None:
            value = self._find(key)
        self[key] = value
        return value

    def limit(self, most: int) -> None:
        if len(self) > most:
            self._aside = dict(self)
            self.clear()


def _merger(tokenizer):
    """Merges the bytes of a word's part as the tokenizer's model does, but much faster.

    This works for byte-level models whose merges are numbered in the order in which they
    apply, after the 256 bytes with and without the mark for the last token of a part. For
    others there is None. Here a zero byte is that mark.
    """
    import tiktoken

    model = json.loads(tokenizer.to_str())["model"]
    end, vocabulary = model.get("end_of_word_suffix"), model.get("vocab", {})
    if model["type"] != "BPE" or not end or model.get("continuing_subword_prefix") or model.get("dropout"):
        return None
    merged = [vocabulary["".join(pair)] for pair in model["merges"]]
    # The letters that byte-level vocabularies write bytes as: printable ones as they are.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    letters = {b: b for b in printable} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in printable)}
    if merged != sorted(merged) or len(vocabulary) - len(merged) != 512 or min(merged, default=0) < 512:
        return None
    ranks = {t.removesuffix(end).translate(letters).encode("latin-1") + b"\0" * t.endswith(end): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("parts", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Encoder:
    """Encodes with a tokenizer file whose pre-tokenizer drops white space."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._words, self._parts = _Found(self._of_word), _Found(self._of_part)
        split = getattr(self._tokenizer.pre_tokenizer, "pre_tokenize_str", lambda text: [(text, None)])
        self._as_pieces = {code: "".join(piece for piece, _ in split(chr(code))) for code in range(0xDF, 0x100)}
        self._merge = _merger(self._tokenizer)
        probe = "Größe,$É.".encode()
        self._has_parts = self._whole(probe) == b"".join(map(self._of_part, ("größe".encode(), b",$", "é".encode(), b".")))

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
        """The ids of UTF-8 texts, without special tokens around them; null has none."""
        for text in texts:
            self._words.limit(MOST_WORDS)
            self._parts.limit(MOST_WORDS)
            yield np.frombuffer(b"".join(map(self._words.__getitem__, (text or b"").split())), "<u4")

    def _of_word(self, word: bytes) -> bytes:
        """A word of letters with marks after them has the ids of both parts, whatever the
        letters' case, if the tokenizer works that way. Others are encoded as they are."""
        plain = _PLAIN.fullmatch(word) if self._has_parts else None
        if not plain:
            return self._whole(word)
        letters = plain[1]
        letters = self._parts[letters.lower() if letters.isascii() else letters.decode().lower().encode()]
        return letters + self._parts[plain[2]] if plain[2] else letters

    def _whole(self, word: bytes) -> bytes:
        return _packed(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def _of_part(self, part: bytes) -> bytes:
        if self._merge:
            return _packed(self._merge(f"{part.decode()}\0"))
        return _packed([t.id for t in self._tokenizer.model.tokenize(part.decode().translate(self._as_pieces))])


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
