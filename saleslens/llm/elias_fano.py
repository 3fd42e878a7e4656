"""Sorted integers in little space, with successor search."""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file without a name, which goes when they are no longer used."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A non-decreasing ``uint64`` sequence: low bits as they are, high bits as a unary-coded bitmap.

    Low parts are rounded up to whole bytes of a machine integer.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        spread = max(1, top // max(1, self.size)).bit_length()
        width = next(w for w in (8, 16, 32, 64) if w >= min(spread, 64) or w == 64)
        self.shift = np.uint64(min(width, 63))
        low = values & np.uint64((1 << int(self.shift)) - 1)
        self.low = mapped(low.astype(f"u{width // 8}"))
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros(self.size + (int(high[-1]) if self.size else 0) + 1, bool)
        bits[high + np.arange(self.size)] = True
        self.high = mapped(np.packbits(bits))
        self._bits = len(bits)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, count=self._bits)) - np.arange(self.size)
        return (high.astype(np.uint64) << self.shift) | self.low.astype(np.uint64)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Place of the first value at or above each of ``wanted``; the size where there is none."""
        if not self.size:
            return np.zeros(len(wanted), np.int64)
        ends = np.flatnonzero(np.unpackbits(self.high, count=self._bits) == 0)
        ends = ends - np.arange(len(ends))  # ends[h]: values whose high part is at most h
        high = (wanted >> self.shift).astype(np.int64)
        inside = np.minimum(high, len(ends) - 1)
        lo = np.where(high < len(ends), np.where(inside > 0, ends[inside - 1], 0), self.size)
        hi = np.where(high < len(ends), ends[inside], self.size)
        low = wanted & np.uint64((1 << int(self.shift)) - 1)
        while (open_ := lo < hi).any():
            middle = (lo + hi) // 2
            below = open_ & (self.low[np.minimum(middle, self.size - 1)] < low)
            lo, hi = np.where(below, middle + 1, lo), np.where(open_ & ~below, middle, hi)
        return lo
