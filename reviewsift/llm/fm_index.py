"""An FM-index over a sequence of symbols, searched for many phrases at once.

The sequence's Burrows-Wheeler transform is held as wavelet-tree levels with
constant-time ranks.  Phrases are matched from their last symbol to the first;
matches are located by walking back to the nearest sampled suffix position.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray, bits: int) -> np.ndarray:
    """Start positions of all suffixes in ascending order.

    The first sort compares as many symbols as fit into one integer; each
    further round doubles that for the suffixes that still tie.
    """
    n, depth = len(symbols), 62 // bits
    padded = np.concatenate((symbols.astype(np.int64), np.zeros(depth, dtype=np.int64)))
    key = padded[:n].copy()
    for k in range(1, depth):
        key = (key << bits) | padded[k : n + k]
    order = np.argsort(key)
    key = key[order]
    slots = np.arange(n)
    rank = np.full(n + 1, -1, dtype=np.int64)
    while True:
        fresh = np.diff(key, prepend=-1) != 0
        group = np.maximum.accumulate(np.where(fresh, slots, 0))
        rank[order[slots]] = group
        tied = ~(fresh & np.append(fresh[1:], True))
        slots = slots[tied]
        if not len(slots):
            return order
        starts = order[slots]
        key = group[tied] * (n + 1) + rank[np.minimum(starts + depth, n)] + 1
        again = np.argsort(key)
        order[slots], key = starts[again], key[again]
        depth *= 2


class _Bits:
    """A bit sequence with the number of ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class FmIndex:
    """Index of ``symbols``, positive integers below ``2 ** bits``."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        text = np.append(symbols, 0)
        suffixes = suffix_array(text, bits)
        last = text[suffixes - 1]
        self.size = len(text)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << bits))))
        self.levels: list[tuple[int, int, _Bits]] = []
        for shift in reversed(range(bits)):
            ones = (last >> shift) & 1 == 1
            self.levels.append((shift, len(ones) - int(ones.sum()), _Bits(ones)))
            last = np.concatenate((last[~ones], last[ones]))
        sampled = suffixes % SAMPLE_EVERY == 0
        self.sampled, self.samples = _Bits(sampled), suffixes[sampled]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a row of the transform."""
        start = np.zeros_like(at)
        for shift, zeros, bits in self.levels:
            one = (symbol >> shift) & 1 == 1
            a, b = bits.ones(start), bits.ones(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for shift, zeros, bits in self.levels:
            one, before = bits.get(at), bits.ones(at)
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + before, at - before)
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each phrase; ``phrases`` holds them aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -step]
            low[live] = self.first[symbol] + self.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row's suffix."""
        found, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            there = self.sampled.get(rows)
            found[live[there]] = self.samples[self.sampled.ones(rows[there])] + steps[live[there]]
            live, rows = live[~there], rows[~there]
            steps[live] += 1
            symbol = self._symbol(rows)
            rows = self.first[symbol] + self.rank(symbol, rows)
        return found
