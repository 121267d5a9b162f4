"""Whole columns of text as byte arrays: word boundaries and fingerprints of substrings, without a Python loop over words.

Functions run inside Spark tasks on the rows of one Arrow batch.  ``slices``
cuts a batch into runs of rows of about a megabyte, so the working arrays stay
small however large the batch is; one longer text makes a run of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: The bytes that separate words: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values one to one, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:size], _powers["down"][:size]


class Fingerprints:
    """64-bit fingerprints of any part of ``data`` in constant time each: bytes, or mixed 64-bit marks of words."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_CODES[data] if data.dtype == np.uint8 else data) * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def rolling(self, size: int) -> np.ndarray:
        """Fingerprints of all substrings of ``size`` bytes, by start."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        return (self._sums[size:] - self._sums[:-size]) * self._down[: len(self._sums) - size]


#: Of the C library, where it has it: returns freed memory to the system.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def _give_back() -> None:
    """Return what Arrow and the C library keep for later: workers live on between tasks, where it would add up."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


#: What this worker remembers between tasks, each with a method ``forget``.
MEMORIES: list = []


def slices(column: pa.Array, size: int = SLICE_BYTES, memory: object = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets in these bytes) for runs of rows; null counts as an empty text.

    Workers live on from one job to the next, so all memories but the given one are emptied first.
    """
    for other in MEMORIES:
        if other is not memory:
            other.forget()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        end = min(end, len(column))
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end
    _give_back()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross rows."""
    solid = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], solid))
    after = np.concatenate((solid, [False]))
    start = np.flatnonzero(after & (~before | cut))
    end = np.flatnonzero(before & (~after | cut))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_windows(words: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of each run of ``size`` words within a row, and the index of its first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - size + 1
    total = np.zeros(last, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + last]
    whole = np.flatnonzero(row[:last] == row[size - 1 :])
    return mixed(total[whole]), whole


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given pieces of ``data`` in one new array, and the offsets of the pieces in it."""
    offsets = np.concatenate(([0], np.cumsum(size)))
    return data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of the byte strings between ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def by_group(solve):
    """A task that hands ``solve`` all rows with one value in the first column at once, as a table.

    Rows must come sorted by that column.  Neighbouring small groups share a call.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column(0)
            last = key[-1]
            same = pc.is_null(key) if not last.is_valid else pc.fill_null(pc.equal(key, last), False)
            cut = int(np.argmax(same.to_numpy(zero_copy_only=False)))
            if waiting and (cut or not waiting[-1].column(0)[-1].equals(key[0])):
                yield solve(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield solve(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield solve(pa.Table.from_batches(waiting))
        waiting.clear()
        _give_back()

    return task
