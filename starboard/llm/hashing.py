"""Hashes of many spans of a byte array at once.

A span's hash is a polynomial in random byte codes, read off running sums, so
any number of overlapping spans costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n`` at least."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 18), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class SpanHashes:
    """64-bit hashes of spans of a sequence of codes (bytes, or hashes of words)."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self._down = _power_table(pow(_BASE, -1, 2**64), n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, n)[:n], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHashes:
        return cls(_BYTE_CODES[data])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans from ``starts`` to before ``ends``."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts]
                     + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` codes, by start."""
        n = len(self._sums) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return mixed((self._sums[size:] - self._sums[:-size]) * self._down[:n] + np.uint64(size))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 256 << 10) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``max_bytes`` in ``column`` each, so that long texts don't pile up.

    Python workers outlive a task, so memory is handed back after each batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class Words:
    """The words of several texts: runs of bytes other than ASCII white space.

    ``data`` holds the texts' bytes one after the other; ``starts``, ``ends``
    and ``text`` give each word's span and the text it is in; ``hashes`` its hash.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        self.text_ends = np.cumsum([len(t) + 1 for t in texts])
        blank = _BLANK[self.data]
        edge = np.flatnonzero(np.diff(np.r_[True, blank].astype(np.int8)))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.text = np.searchsorted(self.text_ends, self.starts, side="right")
        self.spans = SpanHashes.of_bytes(self.data)
        self.hashes = self.spans.of(self.starts, self.ends)
        self.blank = blank

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(first word, hash)`` of every window of ``size`` words within one text."""
        hashes = SpanHashes(self.hashes).windows(size)
        first = np.flatnonzero(self.text[:len(hashes)] == self.text[size - 1:size - 1 + len(hashes)])
        return first, hashes[first]
