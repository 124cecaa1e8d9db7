"""Full-text index of word sequences: backward search over a wavelet matrix.

The Burrows-Wheeler transform of the words is kept as bit planes with a
directory of counts, about two bits per word and plane. A pattern is read from
its last word to its first; each step narrows the interval of suffixes that
start with the words read so far. Many patterns advance together.
"""

from __future__ import annotations

import numpy as np

#: Patterns may be this long: suffixes are sorted by so many words.
SORTED_WORDS = 64


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the ``SORTED_WORDS`` symbols that start there."""
    rank, span = symbols.astype(np.int64), 1
    while True:
        behind = np.zeros_like(rank)
        behind[:-span] = rank[span:]
        pairs = rank * (int(rank.max()) + 1) + behind
        order = np.argsort(pairs)
        span *= 2
        changes = np.diff(pairs[order]) != 0
        if span >= SORTED_WORDS or changes.all():
            return order
        rank[order] = np.r_[0, np.cumsum(changes)] + 1


class FmIndex:
    """Index of ``symbols``, whole numbers from 0; 0 is never part of a pattern."""

    def __init__(self, symbols: np.ndarray):
        before = symbols[suffix_order(symbols) - 1]
        self.levels = range(int(symbols.max()).bit_length() - 1, -1, -1)
        self.planes, self.counts, self.zeros = [], [], []
        for level in self.levels:
            bits = (before >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, bool)], bitorder="little").view("<u8")
            self.planes.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32))
            self.zeros.append(int(len(bits) - bits.sum()))
            before = np.concatenate([before[~bits], before[bits]])
        sizes = np.bincount(symbols)
        every = np.arange(len(sizes))
        #: From a place behind the last plane to the symbol's place among all suffixes.
        self.shift = np.cumsum(sizes) - sizes - self._descend(every, np.zeros(len(sizes), np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, plane, counts, zeros in zip(self.levels, self.planes, self.counts, self.zeros, strict=True):
            word = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(plane[word] & below)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place

    def narrow(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more symbol in front."""
        ends = self._descend(np.r_[symbol, symbol], np.r_[low, high]) + np.r_[self.shift[symbol], self.shift[symbol]]
        return ends[:len(symbol)], ends[len(symbol):]

    def unique_from(self, symbols: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """For each pattern ``symbols[first..last]``: the greatest start from
        which it occurs only once up to its end, or ``first - 1`` if all of it
        occurs more than once."""
        low, high = np.zeros(len(first), np.int64), np.full(len(first), int(len(symbols)))
        at, result, active = last.copy(), first - 1, np.arange(len(first))
        while len(active):
            low, high = self.narrow(symbols[at], low, high)
            single = high - low < 2
            result[active[single]] = at[single]
            going = ~single & (at > first[active])
            active, at, low, high = active[going], at[going] - 1, low[going], high[going]
        return result
