"""Vectorised word splitting and shingle hashing of UTF-8 texts with numpy.

The functions work on a batch of texts at once and run inside Spark tasks.
Words and shingles are 64-bit hashes that are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: ``bytes.translate`` table that lower-cases A-Z only.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; white space is ``\\x20`` and ``\\x09`` to ``\\x0D``.

    A word's hash is its slice of one polynomial prefix sum over all bytes.
    """
    blank = (raw == 32) | ((raw - np.uint8(9)) < 5)
    edge = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    up, down = _power_table(max(_BLOCK_BYTES * 2, 1 << len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    return start, mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as lower-cased UTF-8, grouped so that a block's arrays stay small."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").translate(LOWER)
        if block and size + len(data) > _BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def shingle_sets(texts: list[str | None], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of ``width`` words per text, block by block.

    Yields ``(hashes, ends)``: text ``i`` of the block owns the ascending
    hashes ``ends[i]`` to ``ends[i + 1]``.  A text of fewer words is one
    shingle; a text without words has none.
    """
    for block in _blocks(texts):
        raw = np.frombuffer(b" ".join(block) + b" ", dtype=np.uint8)
        begins = np.concatenate(([0], np.cumsum([len(data) + 1 for data in block])))
        start, words = word_hashes(raw)
        first = np.searchsorted(start, begins)
        counts = np.diff(first)
        total = np.zeros(len(words), dtype=np.uint64)
        for k in range(min(width, len(words))):
            # A text shorter than the width stops at its own last word.
            here = total[: len(words) - k]
            if k:
                short = np.repeat(np.where(counts < width, counts, width), counts)[: len(here)]
                here[:] = np.where(short > k, mix(here + words[k:]), here)
            else:
                here[:] = mix(words + np.repeat(np.minimum(counts, width), counts).astype(np.uint64))
        windows = np.where(counts, np.maximum(counts - width + 1, 1), 0)
        ends = np.concatenate(([0], np.cumsum(windows)))
        owner = np.repeat(np.arange(len(block)), windows)
        hashes = total[np.arange(ends[-1]) - ends[owner] + first[owner]]
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            hashes[a:b].sort()
        fresh = np.ones(len(hashes), dtype=bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        kept = np.bincount(owner[fresh], minlength=len(block))
        yield hashes[fresh], np.concatenate(([0], np.cumsum(kept)))
