"""Vectorised word, line and n-gram hashing over Arrow text columns.

The operators that look at every word of a corpus run these NumPy kernels inside
``mapInArrow`` tasks. A column is walked in slices of half a megabyte, so memory follows
the slice (or the longest single text), never the partition.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``. Hashes are 64-bit
polynomial hashes with a final mixing step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
# Everything in ASCII that is not a letter or digit, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 array over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        step = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        step[0] = 1
        _powers[kind] = np.multiply.accumulate(step)
    return _powers[kind][:n]


class RangeHash:
    """Hashes of arbitrary byte ranges of one array from a single prefix sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_LOWER_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= _power_table("up", len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._down = _power_table("down", len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their bytes and where each row begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Walk a string column in slices of about ``most`` bytes; a null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, everything[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Word positions of a slice; ``first[r]:first[r + 1]`` are the words of row ``r``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(piece: TextSlice, breaks: np.ndarray = _SPACE) -> Words:
    """Locate the words of every row, split at the bytes that ``breaks`` flags; no word crosses rows."""
    if not len(piece.data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(piece.rows + 1, dtype=np.int64))
    space = breaks[piece.data]
    edge = np.zeros(len(space) + 1, dtype=bool)  # a row begins here
    edge[piece.bounds] = True
    before, after = edge.copy(), edge
    before[1:] |= np.append(space, True)[:-1]
    after[:-1] |= np.append(space, True)[:-1]
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, piece.bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes (runs may cross rows)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k]
    return mix(total)


def row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])
