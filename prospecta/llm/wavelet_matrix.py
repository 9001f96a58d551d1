"""Token ids in a wavelet matrix: succinct bit planes in one compressed file.

Plane k holds bit k of every id, the highest first, and below each plane the ids are
reordered: those with a 0 first, then those with a 1. Counting ones up to a place (rank)
leads from one plane to the next, and finding the n-th one (select) leads back. So the file
gives the id at any place, counts an id in any range and finds its occurrences.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_MAGIC = b"WAVM"
_HEADER = struct.Struct("<4sBIQ")
_BLOCK = 64


class _Plane:
    """One bit for each id, packed, with the ones counted before every 64 bytes."""

    def __init__(self, packed: np.ndarray, size: int) -> None:
        self.packed, self.size = packed, size
        ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK), dtype=np.int64) if size else []
        self.before = np.append(0, np.cumsum(ones, dtype=np.int64))
        self.zeros = size - int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size).view(bool)

    def get(self, place: int) -> int:
        return int(self.packed[place >> 3]) >> (7 - (place & 7)) & 1

    def rank(self, bit: int, place: int) -> int:
        """How many of the first ``place`` bits equal ``bit``."""
        block, byte = place // (8 * _BLOCK), place >> 3
        ones = int(self.before[block]) + int(np.bitwise_count(self.packed[block * _BLOCK : byte]).sum())
        if place & 7:
            ones += (int(self.packed[byte]) >> (8 - (place & 7))).bit_count()
        return ones if bit else place - ones

    def select(self, bit: int, n: int) -> int:
        """The place of the ``n``-th bit, from 0, that equals ``bit``."""
        starts = np.arange(len(self.before)) * 8 * _BLOCK
        before = self.before if bit else np.minimum(starts, self.size) - self.before
        block = int(np.searchsorted(before, n, side="right")) - 1
        part = np.unpackbits(self.packed[block * _BLOCK : (block + 1) * _BLOCK], count=min(8 * _BLOCK, self.size - block * 8 * _BLOCK))
        return block * 8 * _BLOCK + int(np.flatnonzero(part == bit)[n - int(before[block])])


class WaveletMatrix:
    """A sequence of token ids split into documents."""

    def __init__(self, planes: list[_Plane], lengths: np.ndarray) -> None:
        self.planes, self.lengths = planes, lengths
        self.size = planes[0].size

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray) -> WaveletMatrix:
        """``ids`` of all documents in a row, and how many each document has."""
        width = max(int(ids.max(initial=0)).bit_length(), 1)
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for k in reversed(range(width)):
            ones = (ids >> k & 1).astype(bool)
            planes.append(_Plane(np.packbits(ones), len(ids)))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(planes, lengths)

    def to_bytes(self) -> bytes:
        body = b"".join([self.lengths.astype("<u4").tobytes(), *(p.packed.tobytes() for p in self.planes)])
        return _HEADER.pack(_MAGIC, len(self.planes), len(self.lengths), self.size) + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, docs, size = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        body = np.frombuffer(zstandard.decompress(data[_HEADER.size :]), np.uint8)
        planes = body[4 * docs :].reshape(width, -1)
        return cls([_Plane(p, size) for p in planes], body[: 4 * docs].view("<u4"))

    def ids(self) -> np.ndarray:
        """All ids in their order, rebuilt from the lowest plane up."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            ones, above = plane.bits(), np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[: plane.zeros]
            above[np.flatnonzero(ones)] = out[plane.zeros :] | out.dtype.type(1 << k)
            out = above
        return out

    def id_at(self, place: int) -> int:
        out = 0
        for plane in self.planes:
            bit = plane.get(place)
            place = plane.rank(bit, place) + bit * plane.zeros
            out = out << 1 | bit
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range stand below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for k, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token >> k & 1
            start, end = (plane.rank(bit, x) + bit * plane.zeros for x in (start, end))
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int, start: int = 0, end: int | None = None) -> list[int]:
        """All places of ``token`` from ``start`` up to ``end``."""
        out = []
        for place in range(*self._range(token, start, self.size if end is None else end)):
            for k, plane in enumerate(reversed(self.planes)):
                bit = token >> k & 1
                place = plane.select(bit, place - bit * plane.zeros)
            out.append(place)
        return out
