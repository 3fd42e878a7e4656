"""Words of UTF-8 texts as flat NumPy arrays, a slice of an Arrow batch at a time.

A word is a longest run of bytes other than space and the controls 0x09 to
0x0D.  Those bytes never occur inside a multi-byte character, so words are
found on the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    text: np.ndarray    # index of the text that holds the word
    hash: np.ndarray    # 64-bit hash of the word
    first: np.ndarray   # index of each text's first word, then the number of words


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])


def text_slices(batch: pa.RecordBatch, column: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``slice_bytes`` of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(size, dtype=np.int64) - size) // slice_bytes
    cuts = np.r_[0, np.flatnonzero(np.diff(piece)) + 1, batch.num_rows]
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield batch.slice(lo, hi - lo)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of ``texts``; nulls have none. ``lower`` folds A-Z to a-z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        raw = _LOWER[raw]
    inside = _WORD_BYTE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    if not len(start):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    letters = raw[inside]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    length = (np.flatnonzero(ends) - start + 1).astype(np.int32)
    head = np.cumsum(length, dtype=np.int32) - length
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(head, length)
    with np.errstate(over="ignore"):
        values = _BYTE_VALUES[letters] * _powers(int(length.max()))[place]
        hashes = mix(np.add.reduceat(values, head))
    first = np.searchsorted(start, at)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), hashes, first)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each run of ``n`` neighbouring values, the runs across text borders included."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for j, power in enumerate(_powers(n)[1:]):
            total += hashes[j:j + count] * power
        return mix(total)
