"""Vectorised reading of Arrow text columns: bytes, words and word shingles as numpy arrays.

A word is a run of digits, letters and non-ASCII characters after lower-casing
A-Z; everything else separates words.  All functions work on the column's
UTF-8 buffer for many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text handled at once; a single longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15 | 1
_FACTOR_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    """256 entries: the lower-cased byte inside words, 0 for separators."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if 0x41 <= b <= 0x5A:
            table[b] = b + 32
        elif 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80:
            table[b] = b
    return table


WORD_BYTES = _word_bytes()
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Longer tables, for very long texts, are not kept.
_KEPT_POWERS = 1 << 20


def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_kept_table = lru_cache(maxsize=32)(_power_table)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ..., base**n modulo 2**64."""
    table = _kept_table if n < _KEPT_POWERS else _power_table
    return table(base, 1 << (n + 1).bit_length())[:n + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each begins and ends; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64, count=n + 1, offset=8 * column.offset)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded number of text bytes, or one long text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and each text's first word index (with the end)."""
    lowered = WORD_BYTES[data]
    inside = lowered != 0
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    begins = at[:-1][at[:-1] < at[1:]]
    before[begins] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = ~before[1:] | ~inside[1:]
    if len(data):
        after[-1] = True
    ends = np.flatnonzero(inside & after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[lowered] * powers(_FACTOR, len(data))[:len(data)], out=sums[1:])
    back = powers(_FACTOR_INVERSE, len(data))
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, at)


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash of each text's whole sequence of words (0 for texts without words)."""
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    longest = int(np.diff(first).max(initial=0))
    own = words * powers(_FACTOR, longest)[place]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(own, out=sums[1:])
    total = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
    total[np.diff(first) == 0] = 0
    return total


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of `size` words of each text, and each text's first shingle index.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    n = len(words)
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    index = np.arange(n)
    steps = powers(_FACTOR, size)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        m = max(0, n - k)
        total[:m] += np.where(index[:m] + k < end[:m], words[k:] * steps[k], np.uint64(0))
    keep = (index + size <= end) | (index == np.repeat(first[:-1], counts))
    kept = np.zeros(n + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return mix(total[keep]), kept[first]
