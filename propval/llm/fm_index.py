"""A compressed full-text index over word sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the text is kept as a wavelet matrix: one bit vector
per bit of the alphabet, with counts every 64 bits.  Backward search extends each
pattern to the left by one word per step, for all patterns together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(counts, dtype=np.int32) - counts
        self.zeros = len(bits) - int(counts.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Index of several passages; no match crosses from one into the next.

    ``symbols`` are numbered from 1 and each passage ends with a 0.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.suffixes = suffix_order(symbols)
        last = symbols[self.suffixes - 1]
        self.depth = max(1, int(symbols.max()).bit_length())
        self.levels: list[BitVector] = []
        for level in reversed(range(self.depth)):
            bit = (last >> level) & 1
            self.levels.append(BitVector(bit))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        counts = np.bincount(symbols)
        self.first = np.cumsum(counts) - counts
        self.base = np.zeros(len(counts), np.int64)
        self.base = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in zip(reversed(range(self.depth)), self.levels, strict=True):
            ones = bits.ones(at)
            at = np.where((symbol >> level) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the patterns with ``symbol`` put before them."""
        shift = self.first[symbol] - self.base[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)

    def first_occurrence(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest text position in each suffix interval."""
        starts, back = np.unique(low, return_inverse=True)
        ends = np.zeros(len(starts), np.int64)
        ends[back] = high
        cuts = np.stack([starts, ends], axis=1).ravel()
        padded = np.append(self.suffixes, len(self.suffixes))
        return np.minimum.reduceat(padded, cuts)[::2][back] if len(cuts) else back


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, each compared up to the end of its passage."""
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        distinct, rank = np.unique(rank * (len(rank) + len(symbols) + 2) + after, return_inverse=True)
        if len(distinct) == len(rank):
            return np.argsort(rank)
        step *= 2


def occurs_earlier(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each start also start at a smaller position.

    A pattern is given up as soon as its interval holds only itself.
    """
    index = FmIndex(symbols)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(symbols), np.int64)
    open_ = np.arange(len(starts))
    for i in reversed(range(length)):
        low, high = index.extend(symbols[starts[open_] + i], low, high)
        more = high - low > 1
        open_, low, high = open_[more], low[more], high[more]
    earlier = np.zeros(len(starts), bool)
    earlier[open_] = index.first_occurrence(low, high) < starts[open_]
    return earlier
