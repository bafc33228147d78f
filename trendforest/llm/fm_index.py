"""A full-text index over word numbers: suffix order, wavelet matrix, sampled positions.

All searches run on arrays of patterns at once.  Symbol 0 separates texts and is never part
of a pattern.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length they are sorted by."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, width = len(text), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - width)] = rank[width:] + 1
        keys = rank * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        width *= 2


class FMIndex:
    """Index of ``text`` (numbers from 0 to ``symbols - 1``)."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.concatenate((text, [0])).astype(np.int64)
        order = suffix_array(text)
        last = text[order - 1]  # the symbol before each suffix
        self.size = len(text)
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.bits = max(1, int(symbols - 1).bit_length())
        self.ones: list[np.ndarray] = []
        level = last
        for shift in range(self.bits - 1, -1, -1):
            bit = (level >> shift) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            level = np.concatenate((level[bit == 0], level[bit == 1]))
        self.last = last
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands among the first ``at`` symbols of the transform."""
        start = np.zeros_like(at)
        for ones, shift in zip(self.ones, range(self.bits - 1, -1, -1), strict=True):
            bit = ((symbol >> shift) & 1).astype(bool)
            zeros = self.size - ones[-1]
            start = np.where(bit, zeros + ones[start], start - ones[start])
            at = np.where(bit, zeros + ones[at], at - ones[at])
        return at - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each pattern, read backwards from its last word.

        ``patterns`` is right-aligned: row i holds its words in the last ``lengths[i]`` columns.
        """
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.size, dtype=np.int64)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if not len(live):
                break
            word = patterns[live, -back]
            low[live] = self.below[word] + self.rank(word, low[live])
            high[live] = self.below[word] + self.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled position."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), dtype=np.int64)
        live = np.flatnonzero(~self.sampled[at])
        while len(live):
            word = self.last[at[live]]
            at[live] = self.below[word] + self.rank(word, at[live])
            steps[live] += 1
            live = live[~self.sampled[at[live]]]
        return self.samples[self.sample_rank[at]] + steps
