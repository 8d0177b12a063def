"""An FM-index over a sequence of small numbers: find and locate many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class _WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            before = np.append(0, np.cumsum(~ones))
            self.levels.append((shift, before, int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=1)))
        _, at = np.unique(symbols, return_index=True)
        self.begin = np.zeros(len(self.first), np.int64)
        self.begin[symbols[at]] = at

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for shift, zeros, total in self.levels:
            ends = np.where(symbols >> shift & 1 == 1, total + ends - zeros[ends], zeros[ends])
        return ends - self.begin[symbols]


class FMIndex:
    """Index of ``text``, whose symbols are positive; a 0 ends a stretch that no phrase crosses."""

    def __init__(self, text: np.ndarray):
        self.text = text = np.append(text, 0).astype(np.int64)
        order = self._suffixes(text)
        self.last = text[order - 1]  # the symbol before each suffix, in suffix order
        self.tree = _WaveletMatrix(self.last)
        counts = np.bincount(text, minlength=int(text.max()) + 2)
        self.starts = np.append(0, np.cumsum(counts))
        # Sampled positions: every eighth, and where a stretch begins, as the walk back ends there.
        sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.positions = np.where(sampled, order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Start positions of all suffixes in order; each 0 counts as a symbol of its own."""
        n = len(text)
        ends = text == 0
        rank = text + ends.sum()
        rank[ends] = np.arange(ends.sum())
        width = 1
        while True:
            second = np.zeros(n, np.int64)
            second[:-width] = rank[width:] + 1
            key = rank * (int(second.max(initial=0)) + 1) + second
            order = np.argsort(key, kind="stable")
            new = np.append(0, np.cumsum(np.diff(key[order]) != 0))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1 or width * 2 >= n:
                return order
            width *= 2

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; row i holds its symbols right-aligned."""
        known = len(self.starts) - 2
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.text))
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[live, -back]
            absent = symbols > known
            high[live[absent]] = low[live[absent]]
            live, symbols = live[~absent], symbols[~absent]
            present = self.starts[symbols] < self.starts[symbols + 1]
            high[live[~present]] = low[live[~present]]
            live, symbols = live[present], symbols[present]
            seen = symbols < len(self.tree.begin)
            low[live[seen]], high[live[seen]] = (self.starts[symbols[seen]] + self.tree.rank(symbols[seen], x[live[seen]]) for x in (low, high))
            high[live[~seen]] = low[live[~seen]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(self.positions[rows] < 0)
        while len(open_):
            at = rows[open_]
            symbols = self.last[at]
            rows[open_] = self.starts[symbols] + self.tree.rank(symbols, at)
            steps[open_] += 1
            open_ = open_[self.positions[rows[open_]] < 0]
        return self.positions[rows] + steps
