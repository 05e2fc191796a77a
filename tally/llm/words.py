"""White-space separated words of Arrow text columns, hashed with numpy.

A word is a longest run of bytes other than space and the control characters 0x09 to 0x0D. These bytes
never occur inside a multi-byte UTF-8 character, so the work is done on the UTF-8 bytes of a whole column
at once, without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """``data[starts[i]:ends[i]]`` is word ``i``; text ``d`` has the words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the ``len(column) + 1`` offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, cut so that one piece has about ``size`` bytes of text or a single row."""
    for batch in batches:
        for at, to in cuts(batch.column(column), size):
            yield batch.slice(at, to - at)
        release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system: Python workers live on between tasks, beside those of other stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def cuts(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows that have about ``size`` bytes of text each, or are a single row."""
    _, offsets = column_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def split_words(column: pa.Array, fold_case: bool = False, space: np.ndarray = SPACE) -> Words:
    """Words of every text with 64-bit hashes; ``fold_case`` lower-cases A to Z only, ``space`` marks the bytes between."""
    data, offsets = column_bytes(column)
    if fold_case:
        data = _LOWER[data]
    n = len(data)
    inside = ~space[data]
    texts = offsets[:-1][np.diff(offsets) > 0]
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[texts] = False
    after[texts[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, hash_ranges(data, starts, ends), np.searchsorted(starts, offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` eight bytes at a time, all ranges side by side."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) * _M1)
    rows, at, left = np.arange(len(starts)), starts, length
    while len(rows):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        lane = lanes[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
        out[rows] = mix((out[rows] ^ lane) * _M1 + _M2)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; entry ``i`` starts at word ``i``."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mix(out * _M1 + hashes[k:n + k])
    return out


class RangeHasher:
    """Hashes of arbitrary short runs of words, from sums of powers; runs must stay far below 1,000 words."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes) + 1
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(hashes * _powers(_BASE, n)[:-1], out=self.sums[1:])
        self.inverse = _powers(_BASE_INVERSE, n)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)
