"""Words of whole texts as 64-bit codes, computed over Arrow's UTF-8 buffers.

A word is a run of letters a-z (A-Z count as lower case), digits and non-ASCII characters.
Working on bytes keeps the cost near ten nanoseconds a byte and the memory within a few
times the batch, however long a single text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# every byte of a word in lower case, and 0 for the bytes between words
_CLASS = np.zeros(256, np.uint8)
for _b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _CLASS[_b] = _b
_CLASS[0x41:0x5B] = np.arange(0x61, 0x7B)

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """``codes[bounds[i]:bounds[i + 1]]`` are the words of the i-th text; word ``j`` fills the bytes
    ``starts[j]`` to ``ends[j]`` of the column."""

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, classes: np.ndarray = _CLASS) -> Words:
    """Codes of all words of all texts of a column.

    ``classes`` has the byte that each byte counts as within a word, and 0 for those between words.
    """
    raw, offsets = utf8(column)
    if len(raw) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    text = classes[raw]
    inside = text > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        codes[first:last] = _hash(text, starts[first:last], ends[first:last])
        first = last
    return Words(codes, np.searchsorted(starts, offsets), starts, ends)


def _hash(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes from one running sum over the bytes of a piece."""
    lo, n = starts[0], int(ends[-1] - starts[0])
    up, down = (_UP, _DOWN) if n <= _PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(text[lo:lo + n] * up[:n], out=sums[1:])
    return mix((sums[ends - lo] - sums[starts - lo]) * down[starts - lo])


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` neighbouring words, across texts as well."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + codes[i:i + n]
    return mix(out)
