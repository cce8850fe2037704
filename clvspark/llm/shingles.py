"""Word and shingle hashes of whole Arrow string columns with NumPy.

Words are maximal runs of characters other than space and U+0009-U+000D, with
A-Z lower-cased.  A word's hash is a polynomial in a random value per byte,
read off a running sum, so that a column is hashed in a few array passes
without a Python step per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at once; bounds the 64-bit work arrays.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


@functools.cache
def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE**i and its inverse, modulo 2**64, for i < n."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its rows;
    null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word, in order: hash, row, first byte and byte after the last."""
    inside = ~_SEPARATOR[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(start), np.uint64)
    values, i = _byte_values(), 0
    while i < len(start):
        # as many words as fit a block, one at least
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        a, b = start[i], end[j - 1]
        up, down = _powers(max(BLOCK, 1 << int(b - a - 1).bit_length()))
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * up[: b - a], out=total[1:])
        s, e = start[i:j] - a, end[i:j] - a
        hashes[i:j] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(hashes), np.searchsorted(offsets, start, "right") - 1, start, end


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n entries (len - n + 1 of them)."""
    size = max(0, len(hashes) - n + 1)
    total = np.full(size, n, np.uint64)
    for j in range(n):
        total = mix(total * np.uint64(0x9DDFEA08EB382D69) + hashes[j : j + size])
    return total


def shingle_sets(column: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes (63 bits, signed type) of its
    runs of n words; of the whole text if it has fewer words; none without words."""
    data, offsets = column_bytes(column)
    hashes, row, _, _ = words(data, offsets)
    runs = (ngrams(hashes, n) >> np.uint64(1)).astype(np.int64)
    bounds = np.searchsorted(row, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        else:
            yield (ngrams(hashes[a:b], b - a) >> np.uint64(1)).astype(np.int64) if b > a else np.zeros(0, np.int64)


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrays as an Arrow list column."""
    at = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=at[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(flat, kind))
