"""A compressed full-text index over sequences of 64-bit symbols.

The text's Burrows-Wheeler transform is kept as a wavelet matrix: one bit vector
per bit of the symbol number, packed in 64-bit words with a running count per
word. Backward search narrows the interval of suffixes that start with a pattern,
one symbol at a time from its end. Many patterns are searched at once.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit vector with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """An index of ``symbols`` for patterns of up to 16 symbols.

    Suffixes are sorted by their first 16 symbols, which is all that such
    patterns can tell apart. Symbol 0 separates texts.
    """

    DEPTH = 16

    def __init__(self, symbols: np.ndarray):
        # A closing separator keeps patterns from running over the end to the start.
        closed = np.append(symbols, np.uint64(0))
        self.alphabet, text = np.unique(closed, return_inverse=True)
        n, rank, step = len(text), text.astype(np.int64), 1
        while step < self.DEPTH:
            after = np.zeros(n, np.int64)
            after[:-step] = rank[step:] + 1
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            step *= 2
        #: The start of each suffix, in sorted order.
        self.suffixes = np.argsort(rank, kind="stable")
        last = text[self.suffixes - 1]
        counts = np.bincount(text, minlength=len(self.alphabet))
        self.first = np.cumsum(counts) - counts
        self.size = n
        self.levels = []
        for bit in range(max(1, int(len(self.alphabet) - 1).bit_length()))[::-1]:
            bits = (last >> bit & 1).astype(np.uint8)
            self.levels.append((bit, _Bits(bits)))
            last = np.concatenate((last[bits == 0], last[bits == 1]))
        # Where each symbol's run starts on the lowest level.
        self.runs = self._descend(np.arange(len(self.alphabet)), np.zeros(len(self.alphabet), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> bit & 1, bits.zeros + ones, at - ones)
        return at

    def extend(
        self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The suffix intervals of the patterns with one more symbol in front."""
        shift = self.first[symbol] - self.runs[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, threshold: int, copies: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end position in ``symbols``: match length, up to the threshold, and suffix interval.

        The length is that of the longest stretch ending there that the indexed
        text holds at least ``copies`` times, without crossing symbol 0. With 2, a
        part of the indexed text itself is matched with the rest of it only.
        """
        text = np.searchsorted(self.alphabet, symbols)
        text[text == len(self.alphabet)] = 0
        text[self.alphabet[text] != symbols] = 0
        length = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size, np.int64)
        active = np.arange(len(ends))
        for step in range(threshold):
            active = active[ends[active] >= step]
            symbol = text[ends[active] - step]
            active, symbol = active[symbol > 0], symbol[symbol > 0]
            lo, hi = self.extend(symbol, low[active], high[active])
            found = hi - lo >= copies
            active = active[found]
            low[active], high[active] = lo[found], hi[found]
            length[active] = step + 1
        return length, low, high
