"""Arrow text columns as byte arrays, cut into slices that fit a worker's memory.

The text operators work on UTF-8 bytes with numpy: one lookup table maps every
byte to a class, and sums over documents replace per-character Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a single longer document is a slice of its own.
SLICE_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


# Rows an operator handles at once; Spark's own batches hold many more.
BATCH_ROWS = 1000


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Spark's batches in smaller ones, so that copies made of them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into the bytes) of consecutive rows; nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if n == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset: column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start]
        start = stop


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags for the 256 byte values: true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low: high + 1] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A fixed 64-bit code per byte value, with A-Z coded like a-z.
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_CODES[65:91] = _CODES[97:123]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _MULTIPLIER), np.full(length, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Words:
    """The words of a slice: maximal runs of word bytes that stay inside one document.

    ``start``, ``end`` and ``row`` locate each word; ``hashes`` gives 64-bit codes
    in which A-Z equals a-z.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = in_word[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[offsets] = True
        self.start = np.flatnonzero(inside & (fresh | ~before))
        self.end = np.flatnonzero(before & (fresh | ~inside))
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self._data = data
        self._sums: np.ndarray | None = None

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """Codes of the words, or of their first ``longest`` bytes."""
        if not len(self.start):
            return np.empty(0, np.uint64)
        # Powers are kept for a few rounded lengths only.
        up, down = _powers(1 << max(18, int(len(self._data)).bit_length()))
        if self._sums is None:
            self._sums = np.zeros(len(self._data) + 1, np.uint64)
            np.cumsum(_CODES[self._data] * up[: len(self._data)], out=self._sums[1:])
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        return mix((self._sums[end] - self._sums[self.start]) * down[self.start])


def row_counts(classes: np.ndarray, offsets: np.ndarray, n_classes: int) -> np.ndarray:
    """How many bytes of each class every row holds: an array of (rows, classes)."""
    rows = len(offsets) - 1
    keys = np.repeat(np.arange(rows, dtype=np.int64) * n_classes, np.diff(offsets)) + classes
    return np.bincount(keys, minlength=rows * n_classes).reshape(rows, n_classes)
