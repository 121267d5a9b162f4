"""Packing tokenised documents into fixed windows, by a least-squares fit to the histogram of lengths.

Each batch of documents is packed where it is read, so nothing is shuffled and
a lost task is simply run again.  Whole windows are cut off first.  Of the
remainders, those combinations of up to three lengths that fill a window are
enumerated; non-negative least squares says how often to use each so that the
histogram is used up, and the counts are rounded down.  What is left is packed
greedily, longest first, cutting a document where a window is full.  The last,
open window ends at powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.textbatch import binary_array
from ledgermatch.llm.tokens import text_tokens

WINDOW = 2048
#: Lengths are counted in steps of this many tokens, rounded up; a piece costs half a step of padding on average.
STEP = 16
END = 1


@lru_cache(maxsize=4)
def _fillings(steps: int) -> np.ndarray:
    """All ways to write ``steps`` as a sum of one to three positive numbers, largest first; 0 for no part."""
    a, b = np.meshgrid(np.arange(1, steps + 1), np.arange(steps), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = steps - a - b
    good = (a >= b) & (b >= c) & (c >= 0)
    return np.stack((a[good], b[good], c[good]), axis=1)


def fitted_counts(fillings: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by active sets: how often to use each filling to use up the histogram.

    ``histogram`` is indexed by length; its entry 0 is ignored.
    """
    matrix = np.zeros((len(histogram), len(fillings)))
    for part in fillings.T:
        np.add.at(matrix, (part, np.arange(len(fillings))), 1)
    matrix[0] = 0
    target = histogram.astype(float)
    target[0] = 0
    x = np.zeros(len(fillings))
    active = np.zeros(len(fillings), bool)
    for _ in range(3 * len(histogram)):
        slope = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        best = int(np.argmax(slope))
        if slope[best] <= 1e-6 * max(1.0, target.max()):
            break
        active[best] = True
        while True:
            own = np.flatnonzero(active)
            z = np.linalg.lstsq(matrix[:, own], target, rcond=None)[0]
            if len(z) == 0 or z.min() > 0:
                break
            low = z <= 0
            step = np.min(x[own][low] / np.maximum(x[own][low] - z[low], 1e-12))
            x[own] += step * (z - x[own])
            active[own[x[own] <= 1e-9]] = False
            x[~active] = 0
        x[:] = 0
        x[own] = z
    return x


def packed(sizes: np.ndarray, window: int = WINDOW, step: int = STEP) -> tuple[np.ndarray, ...]:
    """Pieces of documents with these sizes as arrays: document, start, length, sequence, offset."""
    out: list[tuple[np.ndarray, ...]] = []
    doc = np.repeat(np.arange(len(sizes)), sizes // window)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(sizes // window) - sizes // window, sizes // window)
    used = len(doc)
    zero = np.zeros(used, np.int64)
    out.append((doc, nth * window, zero + window, np.arange(used), zero))
    rest = sizes % window
    left = np.flatnonzero(rest)
    bins = -(-rest[left] // step)
    order = np.argsort(bins, kind="stable")
    left, bins = left[order], bins[order]
    histogram = np.bincount(bins, minlength=window // step + 1)
    taken = np.cumsum(histogram) - histogram
    end = np.cumsum(histogram)
    gone = np.zeros(len(left), bool)
    fillings = _fillings(window // step)
    fillings = fillings[((histogram[fillings] > 0) | (fillings == 0)).all(axis=1)]
    if len(fillings):
        times = np.floor(fitted_counts(fillings, histogram) + 1e-6).astype(np.int64)
        for k in np.flatnonzero(times):
            parts, many = np.unique(fillings[k][fillings[k] > 0], return_counts=True)
            n = int(min(times[k], *((end[parts] - taken[parts]) // many)))
            if n <= 0:
                continue
            offset = np.zeros(n, np.int64)
            for part in fillings[k][fillings[k] > 0]:
                at = np.arange(taken[part], taken[part] + n)
                taken[part] += n
                gone[at] = True
                out.append((left[at], sizes[left[at]] - rest[left[at]], rest[left[at]], used + np.arange(n), offset))
                offset = offset + rest[left[at]]
            used += n
    # The rest in one row, longest first, cut at window borders; the last window at powers of two.
    doc = left[~gone][::-1]
    size = rest[doc]
    after = np.cumsum(size)
    total = int(after[-1]) if len(after) else 0
    borders = list(range(0, total, window)) or [0]
    while total - borders[-1]:
        borders.append(borders[-1] + min(window, 1 << ((total - borders[-1]).bit_length() - 1)))
    borders = np.array(borders)
    cuts = np.union1d(borders, after)[:-1] if total else np.zeros(0, np.int64)
    length = np.diff(np.append(cuts, total))
    own = np.searchsorted(after, cuts, "right")
    sequence = np.searchsorted(borders, cuts, "right") - 1
    first = sizes[doc] - size - (after - size)
    out.append((doc[own], cuts + first[own], length, used + sequence, cuts - borders[sequence]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*out))


PIECES = "doc_id {id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END, window: int = WINDOW) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Each row
    is a document of its own, also if it repeats another one: its ids by the
    tokenizer file, then the id ``end``.  A null or empty text has only that.
    Columns: ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (unsigned 32-bit little-endian integers).  Sequence ids are unique, not
    consecutive.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = TaskContext.get().partitionId() << 36
        for batch in batches:
            parts, sizes = [], []
            for begin, stop, ids, offsets in text_tokens(tokenizer).encode(batch.column(1)):
                closed = np.insert(ids, offsets[1:], end).astype(np.uint16 if ids.max(initial=end) < 1 << 16 else np.uint32)
                parts.append(closed)
                sizes.append(np.diff(offsets) + 1)
            if not parts:
                continue
            size = np.concatenate(sizes)
            doc, start, length, sequence, offset = packed(size, window)
            order = np.lexsort((start, doc))
            doc, start, length, sequence, offset = (x[order] for x in (doc, start, length, sequence, offset))
            # In this order the pieces follow each other like the ids, so each slice has a stretch of them.
            first, base = 0, 0
            for own, count in zip(parts, sizes):
                last = int(np.searchsorted(doc, base + len(count)))
                at = slice(first, last)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(doc[at])),
                        pa.array(start[at]),
                        pa.array(length[at]),
                        pa.array(size[doc[at]]),
                        pa.array(sequence[at] + used),
                        pa.array(offset[at]),
                        binary_array(own.astype("<u4").view(np.uint8), np.concatenate(([0], np.cumsum(length[at]))) * 4),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
                first, base = last, base + len(count)
            used += int(sequence.max()) + 1

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(task, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))
