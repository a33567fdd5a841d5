"""An FM-index over sequences of word numbers, searched in batches.

The Burrows-Wheeler transform of the sequences is held in a wavelet matrix:
one bit vector per bit of the symbols, packed into 64-bit words with a running
count per word.  A backward step extends a whole batch of patterns by one word
to the left; each pattern keeps the interval of suffixes that start with it.

Suffixes are sorted by their first :data:`DEPTH` words, or as many as asked for,
which is exact for patterns of up to that length.
"""

from __future__ import annotations

import numpy as np

DEPTH = 16
_ONE = np.uint64(1)


class _Bits:
    """A packed bit vector that counts its ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
        self.words = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]].astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (_ONE << (at & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Index of ``symbols``, sequences of numbers from 1 each ended by a 0.

    ``depth`` is the length of the longest pattern, ``alphabet`` the largest
    number that patterns may hold (by default the largest in ``symbols``)."""

    def __init__(self, symbols: np.ndarray, depth: int = DEPTH, alphabet: int | None = None):
        n = len(symbols)
        alphabet = alphabet or int(symbols.max())
        rank, self.ranks, width = symbols.astype(np.int64), {}, 1
        while width < depth:
            nxt = np.zeros(n, np.int64)
            nxt[: max(0, n - width)] = rank[width:] + 1
            keys = rank * (n + int(symbols.max()) + 2) + nxt
            order = np.argsort(keys, kind="stable")
            new = np.r_[True, keys[order][1:] != keys[order][:-1]]
            starts = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            rank = np.empty(n, np.int64)
            rank[order] = starts
            width *= 2
            if width <= DEPTH:
                self.ranks[width] = (rank, order)
        self.suffixes = order
        column = symbols[order - 1]
        self.levels = []
        counts = np.bincount(symbols, minlength=alphabet + 1)
        places = np.arange(len(counts))
        for bit in range(max(1, alphabet.bit_length()) - 1, -1, -1):
            ones = (column >> bit) & 1 == 1
            self.levels.append((bit, _Bits(ones)))
            column = np.concatenate([column[~ones], column[ones]])
            ones = (places >> bit) & 1 == 1
            places = np.concatenate([places[~ones], places[ones]])
        first = np.empty(len(counts), np.int64)
        first[places] = np.cumsum(counts[places]) - counts[places]
        self.shift = np.cumsum(counts) - counts - first

    def starting(self, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that share ``width`` words (2, 4, 8 or 16)
        with the suffix at each position: the table that a search starts from."""
        rank, order = self.ranks[width]
        bounds = np.flatnonzero(np.r_[True, rank[order][1:] != rank[order][:-1]])
        ends = np.r_[bounds[1:], len(order)]
        low = rank[at]
        return low, ends[np.searchsorted(bounds, low)]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after putting one symbol in front of each pattern."""
        both = np.concatenate([low, high])
        symbols = np.concatenate([symbols, symbols])
        for bit, bits in self.levels:
            ones = bits.ones(both)
            both = np.where((symbols >> bit) & 1 == 1, bits.zeros + ones, both - ones)
        both += self.shift[symbols]
        return both[: len(low)], both[len(low) :]

    def preceding(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every symbol that stands in front of some suffix of each interval: the
        number of the interval, the symbol, and the interval after putting it in
        front."""
        owner, symbol = np.arange(len(low)), np.zeros(len(low), np.int64)
        for bit, bits in self.levels:
            low_ones, high_ones = bits.ones(low), bits.ones(high)
            one, zero = high_ones > low_ones, high - high_ones > low - low_ones
            low = np.concatenate([(low - low_ones)[zero], bits.zeros + low_ones[one]])
            high = np.concatenate([(high - high_ones)[zero], bits.zeros + high_ones[one]])
            owner, symbol = np.concatenate([owner[zero], owner[one]]), np.concatenate([symbol[zero], symbol[one] | 1 << bit])
        return owner, symbol, low + self.shift[symbol], high + self.shift[symbol]
