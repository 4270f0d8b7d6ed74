"""Vectorised word and shingle hashes of whole Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Its 64-bit hash is a difference of prefix sums of a polynomial over the
UTF-8 bytes, so a batch of texts is hashed with a few numpy passes and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # bytes hashed at once; one longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_BYTES = np.arange(1, 257, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, UTF-8 bytes, row offsets into them) for runs of rows of about
    SLICE_BYTES; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        stop = min(n, max(stop, start + 1))
        yield start, stop - start, raw[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_hashes(raw: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of one slice, in order, and where each row's words begin (one
    more entry than rows). With ``lower`` the letters A-Z hash as a-z."""
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    up, down = _base_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER if lower else _BYTES)[raw] * up[:n], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each row, in order, and where each row's
    begin. A row of fewer words has one shingle, its whole sequence; an empty row has none."""
    counts = np.diff(bounds)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_row)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_row) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), per_row)
    out = length.astype(np.uint64)
    for i in range(size):
        here = length > i
        if here.all():
            out = scramble(out * np.uint64(3) + words[first + i])
        else:
            out[here] = scramble(out[here] * np.uint64(3) + words[first[here] + i])
    return out, out_bounds
