"""Vectorised hashing of the words of many texts at once.

A word is a run of bytes other than space and the controls 0x09-0x0D; A-Z count as a-z. Texts
come as Arrow arrays; their bytes are hashed in slices, so memory follows the slice (or one
longer text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base & _MASK, np.uint64)], dtype=np.uint64)


class WordHasher:
    """Hashes of all words, with the text and the byte where each begins."""

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        lower = np.where((codes >= 65) & (codes <= 90), codes + np.uint64(32), codes)
        self.value = mix(lower + np.uint64(1)) | np.uint64(1)
        self.space = np.isin(codes, [9, 10, 11, 12, 13, 32])
        self.size = 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(n, SLICE_BYTES)
            self.up = _powers(_BASE, self.size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), self.size)

    def hashes(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes and start bytes in ``data``; no word spans a position in ``cuts``."""
        n = len(data)
        if n == 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        self._grow(n)
        solid = ~self.space[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = cuts[(cuts > 0) & (cuts < n)]
        begins[inner] = solid[inner]
        ends = solid.copy()
        ends[:-1] &= ~solid[1:] | begins[1:]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends)
        total = np.cumsum(self.value[data] * self.up[:n], dtype=np.uint64)
        before = np.where(start > 0, total[start - 1], np.uint64(0))
        return mix((total[stop] - before) * self.down[start] + (stop - start).astype(np.uint64)), start


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows in them) for runs of rows of about SLICE_BYTES."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last
