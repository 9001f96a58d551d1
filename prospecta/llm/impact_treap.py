"""A K2-treap: the grid of terms and documents as a quadtree of impact maxima.

Every cell covers a square of the grid and is cut into four. It knows which of them hold
anything, and the greatest impact in it. A cell with a single entry is not cut further but
keeps the entry, so there are fewer than two cells for each entry on most grids.

A search follows the row of each of its terms down the tree, all rows together over the same
range of documents. The maxima of the cells on the way bound the score of every document in
the range, so ranges are opened best first, and what cannot reach the best documents is never
opened.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

WIDTH = 256
_QUADRANTS = np.arange(4)
#: For each set of quadrants that hold something, how many of them come before a quadrant.
_BEFORE = np.array([[(held & (1 << q) - 1).bit_count() for q in _QUADRANTS] for held in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """The lower 32 bits of numbers, with a 0 before each bit."""
    for by, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << by) & mask
    return x


class ImpactTreap:
    """Built from entries: the row and column of each, all different, and its impact."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.height = max(int(max(rows.max(initial=0), columns.max(initial=0))).bit_length(), 1)
        self.width = int(columns.max(initial=0)).bit_length()
        path = _spread(rows.astype(np.int64)) << 1 | _spread(columns.astype(np.int64))
        order = np.argsort(path)
        path, impacts = path[order], impacts[order]
        held, first, most, row, column = [], [], [], [], []
        live, cells = np.arange(len(path)), 0
        for level in range(self.height + 1):
            cell = path[live] >> 2 * (self.height - level)
            starts = np.flatnonzero(np.diff(cell, prepend=-1))
            sizes = np.diff(np.append(starts, len(live)))
            if level:
                parents = np.flatnonzero(np.diff(cell[starts] >> 2, prepend=-1))
                inner = held[-1] > 0
                if len(parents):
                    held[-1][inner] = np.bitwise_or.reduceat(1 << (cell[starts] & 3), parents)
                first[-1][inner] = cells + parents
            alone = sizes == 1
            entry = order[live[starts]]
            held.append(np.where(alone, 0, 1).astype(np.uint8))
            first.append(np.zeros(len(starts), np.int32))
            most.append(np.maximum.reduceat(impacts[live], starts) if len(starts) else impacts[:0])
            row.append(np.where(alone, rows[entry], -1).astype(np.int32))
            column.append(np.where(alone, columns[entry], 0).astype(np.int32))
            cells += len(starts)
            live = live[np.repeat(~alone, sizes)]
        # The last cell is an empty one, which rows lead to that hold nothing in a range.
        self.empty = cells
        self.held, self.first, self.row, self.column = (
            np.concatenate([*parts, np.array([end], parts[0].dtype)]) for parts, end in ((held, 0), (first, 0), (row, -1), (column, 0))
        )
        self.most = np.append(np.concatenate(most), 0).astype(np.float64)

    def _below(self, cells: np.ndarray, level: int, rows: np.ndarray, half: int) -> np.ndarray:
        """Where the paths of ``rows`` lead from ``cells`` in one half of their documents."""
        shift = self.height - 1 - level
        quadrant = (rows >> shift & 1) * 2 + half
        held = self.held[cells]
        below = np.where(held >> quadrant & 1, self.first[cells] + _BEFORE[held, quadrant], self.empty)
        below = np.where((held == 0) & (self.column[cells] >> shift & 1 == half), cells, below)
        row = self.row[below]
        return np.where((row == rows) | (row < 0), below, self.empty)

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the highest sums of weight times impact over ``rows``, and
        these sums, which must stay below 2 ** 53. Smaller columns come first among equals;
        columns without a sum above 0 are left out."""
        weights = weights.astype(np.float64)
        scores, found = np.zeros(0), np.zeros(0, np.int64)

        def may_enter(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
            if len(scores) < k:
                return bounds > 0
            return (bounds > scores[-1]) | (bounds == scores[-1]) & (starts < found[-1])

        number = count()
        root = np.zeros((1, len(rows)), np.int64)
        ranges = [(-np.inf, 0, next(number), 0, np.zeros(1, np.int64), root, np.array([np.inf]))] if self.empty and len(rows) else []
        while ranges:
            best, _, _, level, starts, cells, bounds = heapq.heappop(ranges)
            if len(scores) == k and -best < scores[-1]:
                break
            keep = may_enter(bounds, starts)
            starts, cells = starts[keep], cells[keep]
            halves = (0, 1) if self.height - level <= self.width else (0,)
            cells = np.concatenate([self._below(cells, level, rows, half) for half in halves])
            starts = np.concatenate([starts + (half << self.height - 1 - level) for half in halves])
            bounds = self.most[cells] @ weights
            keep = np.flatnonzero(may_enter(bounds, starts))
            keep = keep[np.lexsort((starts[keep], -bounds[keep]))]
            if level + 1 == self.height:
                scores, found = np.append(scores, bounds[keep]), np.append(found, starts[keep])
                top = np.lexsort((found, -scores))[:k]
                scores, found = scores[top], found[top]
                continue
            for part in (keep[i : i + WIDTH] for i in range(0, len(keep), WIDTH)):
                entry = -bounds[part[0]], int(starts[part[0]]), next(number), level + 1, starts[part], cells[part], bounds[part]
                heapq.heappush(ranges, entry)
        return found, scores.astype(np.int64)
