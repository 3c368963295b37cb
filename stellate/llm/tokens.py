"""Words of many texts at once: Arrow string columns as NumPy arrays, without a Python object for each word.

A column's UTF-8 bytes lie in one buffer, so word boundaries are found and words are hashed for a whole slice of rows
by array operations.  Columns are worked through in slices of a few megabytes, which bounds the memory of a task
whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a xor-shift and multiply finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@lru_cache(maxsize=1)
def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)


@dataclass
class Texts:
    """Bytes of some texts, the bounds of each, and their words: first byte, end, text and hash."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part of the column) for parts of about ``limit`` bytes, one row at least."""
    if len(column):
        size = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)])
        at = 0
        while at < len(column):
            to = max(at + 1, int(np.searchsorted(size, size[at] + limit, side="right")) - 1)
            yield at, column.slice(at, to - at)
            at = to


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows; a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def words_of(column: pa.Array, lower: bool = True) -> Texts:
    """The words of a string column; A to Z are lower-cased for the hashes unless told otherwise."""
    parts = [(at, _words_of(part, lower)) for at, part in slices(column)] or [(0, _words_of(column, lower))]
    if len(parts) == 1:
        return parts[0][1]
    shift = np.concatenate([[0], np.cumsum([len(t.data) for _, t in parts])])
    join = lambda arrays: np.concatenate(list(arrays))
    return Texts(join(t.data for _, t in parts), np.append(join(t.bounds[:-1] + k for k, (_, t) in zip(shift, parts)), shift[-1]),
                 join(t.start + k for k, (_, t) in zip(shift, parts)), join(t.end + k for k, (_, t) in zip(shift, parts)),
                 join(t.row + at for at, t in parts), join(t.code for _, t in parts))


def _words_of(column: pa.Array, lower: bool) -> Texts:
    data, bounds = texts_of(column)
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    full = bounds[:-1] < bounds[1:]
    begins[bounds[:-1][full]] = word[bounds[:-1][full]]
    ends[bounds[1:][full] - 1] = word[bounds[1:][full] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(bounds, start, side="right") - 1
    power, inverse = _both_powers(1 << max(20, int(len(data) + 1).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data] if lower else data] * power[:len(data)], out=total[1:])
    code = mix((total[end] - total[start]) * inverse[start])
    return Texts(data, bounds, start, end, row, code)


def runs(codes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` neighbouring codes within a row, and where each run begins."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = codes[:n].copy()
    for i in range(1, length):
        h = mix(h * np.uint64(BASE) + codes[i:i + n])
    at = np.flatnonzero(row[:n] == row[length - 1:])
    return h[at], at


def distinct(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) pairs sorted, each once."""
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]
