"""A compressed full-text index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class BitRank:
    """Packed bits with a count before every 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // WORD_BITS + 1) * WORD_BITS, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))[:-1]]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of set bits before each position."""
        word, bit = end >> 6, (end & 63).astype(np.uint64)
        part = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(part)


class WaveletTree:
    """Counts a symbol's occurrences before a position, one level of bits after another."""

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels, left = [], symbols
        for shift in reversed(range(max(1, (kinds - 1).bit_length()))):
            bits = ((left >> shift) & 1).astype(np.uint8)
            self.levels.append((shift, BitRank(bits), len(bits) - int(bits.sum(dtype=np.int64))))
            left = np.concatenate([left[bits == 0], left[bits == 1]])
        every = np.arange(kinds)
        self.start = self._place(every, np.zeros(kinds, np.int64))

    def _place(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where((symbol >> shift) & 1, zeros + ones, end - ones)
        return end

    def count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._place(symbol, end) - self.start[symbol]


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """Dense numbers of the pairs in two equally long columns, in their order."""
    high, low = columns
    return np.unique(high.astype(np.int64) * (int(low.max()) + 1) + low, return_inverse=True)[1]


class FmIndex:
    """Backward search for patterns of up to ``depth`` symbols, which are numbers from 0 to ``kinds`` - 1."""

    def __init__(self, symbols: np.ndarray, kinds: int, depth: int):
        rank, known = symbols.astype(np.int64), 1
        while known < depth:  # suffixes sorted by their first ``known`` symbols
            step = min(known, depth - known)
            rank = _numbered(rank + 1, np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)]))
            known += step
        self.suffixes = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.before = WaveletTree(symbols[self.suffixes - 1], kinds)

    def all_symbols(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with each symbol, as ranges."""
        return self.first[symbol], self.first[symbol + 1]

    def extend(self, symbol: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of the patterns with ``symbol`` put before them."""
        first = self.first[symbol]
        return first + self.before.count(symbol, start), first + self.before.count(symbol, end)
