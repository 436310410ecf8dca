"""A compressed full-text index over sequences of numbers, searched for all places of many texts at once."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Numbers as one row of bits per binary digit; counts how often a number occurs before a position."""

    def __init__(self, values: np.ndarray) -> None:
        self.depth = int(values.max(initial=0)).bit_length()
        self.bits, self.before, self.zeros = [], [], []
        for digit in reversed(range(self.depth)):
            bit = values >> digit & 1
            padded = np.zeros(len(bit) // 64 * 64 + 64, np.uint8)
            padded[: len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.bits.append(words)
            self.before.append((np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)).astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            values = np.concatenate((values[bit == 0], values[bit == 1]))
        self.first = self._down(np.zeros(1 << self.depth, np.int64), np.arange(1 << self.depth))

    def _down(self, at: np.ndarray, value: np.ndarray) -> np.ndarray:
        for level, digit in enumerate(reversed(range(self.depth))):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.before[level][word] + np.bitwise_count(self.bits[level][word] & below)
            at = np.where(value >> digit & 1, self.zeros[level] + ones, at - ones)
        return at

    def count(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        return self._down(at, value) - self.first[value]


class FMIndex:
    """Finds where runs of ``length`` numbers occur in a text, by backward search.

    The text's suffixes are sorted by at least ``length`` numbers; kept are the number before each suffix, as a
    wavelet tree, and the first place of every run of ``length`` numbers.  Zero parts texts and matches nothing.
    """

    def __init__(self, text: np.ndarray, length: int) -> None:
        # With a zero at its end the text can be read in a circle.
        self.length, n = length, len(text) + 1
        self.symbols, text = np.unique(np.append(text, 0), return_inverse=True)
        rank = text

        def pairs(rank: np.ndarray, ahead: int) -> np.ndarray:
            return rank[:n].astype(np.int64) * (n + 2) + np.append(rank[ahead:n], np.zeros(min(ahead, n), np.int64))

        known, shorter = 1, [np.zeros(n, np.int64), None]
        while known < length:
            # Ranks by this many numbers tell runs of up to twice as many apart.
            shorter = [pairs(rank, want - known) if known <= want <= 2 * known else old for want, old in zip((length - 1, length), shorter, strict=True)]
            rank = np.unique(pairs(rank, known), return_inverse=True)[1] + 1
            known *= 2
        order = np.argsort(rank[:n], kind="stable")
        self.tree = WaveletTree(text[order - 1])
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(self.symbols)))))
        # Suffixes that share length - 1 numbers lie together, and so do those that share one more.
        starts = [np.flatnonzero(np.append(True, run[order][1:] != run[order][:-1])) for run in (shorter[0], text if length == 1 else shorter[1])]
        self.parents = np.append(starts[0], n)
        self.runs = starts[1]
        self.first = np.minimum.reduceat(order, starts[1])

    def first_places(self, texts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each place in texts: where the next ``length`` numbers occur first in the index, or -1.

        ``ends`` are the offsets of the texts.  All texts are read side by side, backwards.  A match of full length
        gives up its last number before it grows again; one that can't grow starts anew, one number further left.
        """
        found = np.full(len(texts), -1, np.int64)
        symbol = np.searchsorted(self.symbols, texts)
        symbol[symbol == len(self.symbols)] = 0
        symbol[(self.symbols[symbol] != texts) | (texts == 0)] = -1
        begin, at = ends[:-1].copy(), ends[1:] - 1
        low, high, size = np.zeros(len(at), np.int64), np.full(len(at), self.below[-1]), np.zeros(len(at), np.int64)
        while len(at):
            value = symbol[at]
            known = value >= 0
            value = np.where(known, value, 0)
            new_low = self.below[value] + self.tree.count(value, low)
            new_high = self.below[value] + self.tree.count(value, high)
            grown = known & (new_low < new_high)
            low, high = np.where(grown, new_low, 0), np.where(grown, new_high, self.below[-1])
            at = np.where(grown, at - 1, np.where(known & (size > 0), at + size - 1, at - 1))
            size = np.where(grown, size + 1, 0)
            if len(full := np.flatnonzero(size == self.length)):
                found[at[full] + 1] = self.first[np.searchsorted(self.runs, low[full], side="right") - 1]
                parent = np.searchsorted(self.parents, low[full], side="right")
                low[full], high[full], size[full] = self.parents[parent - 1], self.parents[parent], self.length - 1
            going = at >= begin
            if not going.all():
                begin, at, low, high, size = (x[going] for x in (begin, at, low, high, size))
        return found
