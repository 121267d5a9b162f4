"""Exact removal of long repeated passages, wherever in the corpus the other copy stands.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another.  Positions are ranked by ever
longer substrings, as in the prefix doubling of suffix arrays, and leave as
soon as their rank is unique:

1. Every window of ``LENGTH`` bytes holds one substring of ``GRAM`` bytes whose
   fingerprint is the smallest.  Equal windows hold the same one, so a run of
   neighbouring windows with a smallest substring found nowhere else is unique.
   In running text about one position in seventy has to be counted for this.
2. The runs that are left are ranked by all bytes they span.  Equal runs repeat
   as a whole.  Only where runs agree in part, one of each kind is looked at
   again.
3. The windows of these are ranked at full length.  Where a passage stands in
   very many documents, the text around it makes as many different runs.  Their
   windows are dealt out by their own ranks, so no task gets all of these runs.

The passages found are joined to the documents, which drop them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import lean, stored
from ledgermatch.llm.sieve import passes, sieve
from ledgermatch.llm.textbatch import SLICE_BYTES, Fingerprints, binary_array, by_group, gathered, mixed, slices

LENGTH = 200
GRAM = 64
WHOLE = 1 << 62
#: Different runs with one smallest substring that a single call compares, some 3 MB of text.
MANY = 10_000


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of ``size`` neighbours."""
    count = len(x) - size + 1
    blocks = np.concatenate((x, np.full(-len(x) % size, x[-1], x.dtype))).reshape(-1, size)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:count], ahead[size - 1 : size - 1 + count])


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest substring: its rank, first window, number of windows, own repeat.

    The last tells whether the substring stands twice in the bytes of the run,
    which can then repeat a window by itself.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none.astype(bool)
    reach = length - gram + 1
    ranks = mixed(Fingerprints(data).rolling(gram))
    low = _sliding(ranks, reach, np.minimum)
    inside = np.arange(len(low)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(low)]
    new = np.ones(len(low) + 1, bool)
    new[1:-1] = (low[1:] != low[:-1]) | ~inside[1:] | ~inside[:-1]
    new[offsets[offsets < len(low)]] = True
    borders = np.flatnonzero(new)
    first = borders[:-1][inside[borders[:-1]]]
    count = np.diff(borders)[inside[borders[:-1]]]
    padded = np.concatenate((np.zeros(reach - 1, np.uint64), np.where(inside, low, 0), np.zeros(reach - 1, np.uint64)))
    chosen = np.flatnonzero(ranks == _sliding(padded, reach, np.maximum))
    again = np.concatenate(([0], np.cumsum(ranks[chosen[1:]] == ranks[chosen[:-1]]), [0]))
    left = np.searchsorted(chosen, first)
    right = np.searchsorted(chosen, first + count - 1 + reach - 1, "right") - 1
    return low[first], first, count, again[np.maximum(right, left)] > again[left]


def _ranks(length: int, gram: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                rank, _, _, _ = _runs(data, offsets, length, gram)
                if len(rank):
                    yield pa.record_batch([pa.array(rank.view(np.int64))], ["rank"])

    return task


def _places(rank: np.ndarray, doc: pa.Array, version: pa.Array, first: np.ndarray) -> np.ndarray:
    """A key for each run by where it stands."""
    doc, version = (pc.fill_null(x, 0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (doc, version))
    return mixed(mixed(mixed(doc) + version) + first.astype(np.uint64) + rank)


def _candidates(length: int, gram: int, seen):
    """Runs whose smallest substring may stand elsewhere.

    Of runs that are equal within a batch one goes on under their common key;
    all of them are known to repeat, and the others are spread.  So what reaches
    the task that gets a passage copied into very many documents is one run for
    each batch, not each copy.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, bool), np.zeros(0, np.uint64))]
            for row, _, data, offsets in slices(batch.column(2)):
                rank, first, count, twice = _runs(data, offsets, length, gram)
                keep = twice | passes(seen.value, rank)
                rank, first, count = rank[keep], first[keep], count[keep]
                place = np.searchsorted(offsets, first, "right") - 1
                whole = mixed(Fingerprints(data).of(first, first + count - 1 + length))
                parts.append((rank, row + place, first - offsets[place], count, twice[keep], whole))
            rank, row, first, count, twice, whole = (np.concatenate(x) for x in zip(*parts))
            _, one, which, copies = np.unique(whole + rank, return_index=True, return_inverse=True, return_counts=True)
            sent = np.zeros(len(rank), bool)
            sent[one] = True
            key = np.where(sent, mixed(whole + rank), mixed((row + first).astype(np.uint64) + rank))
            yield pa.record_batch(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(rank.view(np.int64)),
                    batch.column(0).take(pa.array(row)),
                    batch.column(1).take(pa.array(row)),
                    pa.array(first),
                    pa.array(count),
                    pa.array(twice),
                    pa.array(copies[which] > 1),
                    pa.array(sent),
                ],
                ["key", "rank", "doc", "version", "first", "count", "twice", "known", "sent"],
            )

    return task


def _equal_runs(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Passages that repeat as whole runs, and one run of each kind with its place; ``end`` is 0 if it has no equal."""
    key, rank, first, count, twice, known, sent = (
        rows[c].to_numpy() for c in ("key", "rank", "first", "count", "twice", "known", "sent")
    )
    _, one, which, copies = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    known = known | (copies[which] > 1)
    kind = np.zeros(len(key), bool)
    kind[one] = True
    kind &= sent
    doc, version = rows["doc"].combine_chunks(), rows["version"].combine_chunks()
    places = _places(rank.view(np.uint64), doc, version, first).view(np.int64)
    return pa.record_batch(
        [
            doc,
            version,
            pa.array(first),
            pa.array(np.where(known, first + count - 1 + length, 0)),
            pa.array(places, mask=~kind),
            pa.array(rank),
            pa.array(twice),
        ],
        ["doc", "version", "start", "end", "place", "rank", "twice"],
    ).filter(pa.array(known | kind))


def _places_in(ranks):
    """Places of the runs whose rank may be among ``ranks``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = passes(ranks.value, batch.column(0).to_numpy())
            yield pa.record_batch([batch.column(1).filter(pa.array(keep))], ["place"])

    return task


def _stretches(chosen: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of chosen windows; none goes beyond a run's bounds."""
    chosen = np.concatenate(([False], chosen, [False]))
    fresh = np.zeros(len(chosen), bool)
    fresh[bounds] = True
    start = np.flatnonzero(chosen[1:] & (~chosen[:-1] | fresh[:-1]))
    return start, np.flatnonzero(chosen[:-1] & (~chosen[1:] | fresh[:-1]))


def _windows(data: np.ndarray, rank: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Key, run, first window, number of windows and own repeat for the windows of runs.

    Each distinct window goes once under its rank at full length.  Stretches of
    windows that stand twice in ``data`` are known to repeat and spread.
    """
    at, bounds = gathered(np.arange(len(data)), first, count)
    run = np.repeat(np.arange(len(first)), count)
    window = mixed(Fingerprints(data).of(at, at + length)) + rank[run]
    _, one, which, copies = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
    start, end = _stretches(copies[which] > 1, bounds)
    begin = np.concatenate((one, start))
    key = np.concatenate((window[one], mixed(window[start] + at[start].astype(np.uint64))))
    size = np.concatenate((np.ones(len(one), np.int64), end - start))
    return key, run[begin], at[begin], size, np.arange(len(begin)) >= len(one)


def _again(length: int, gram: int, wanted, often):
    """The wanted runs with their bytes, or by windows and without bytes where a rank has very many runs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(2)):
                rank, first, count, _ = _runs(data, offsets, length, gram)
                place = np.searchsorted(offsets, first, "right") - 1
                own = pa.array(row + place)
                doc, version = batch.column(0).take(own), batch.column(1).take(own)
                keep = passes(wanted.value, _places(rank, doc, version, first - offsets[place]))
                many = np.flatnonzero(keep & passes(often.value, rank))
                few = np.flatnonzero(keep & ~passes(often.value, rank))
                text, bounds = gathered(data, first[few], count[few] - 1 + length)
                parts = [(rank[few], few, first[few], count[few], np.zeros(len(few), bool), binary_array(text, bounds))]
                if len(many):
                    key, run, start, size, known = _windows(data, rank[many], first[many], count[many], length)
                    parts.append((key, many[run], start, size, known, pa.nulls(len(key), pa.binary())))
                for key, run, start, size, known, text in parts:
                    chosen = pa.array(run)
                    yield pa.record_batch(
                        [
                            pa.array(key.view(np.int64)),
                            doc.take(chosen),
                            version.take(chosen),
                            pa.array(start - offsets[place[run]]),
                            pa.array(size),
                            pa.array(known),
                            text,
                        ],
                        ["rank", "doc", "version", "first", "count", "known", "bytes"],
                    )

    return task


def _covered(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Passages whose windows stand twice: in runs with the same smallest substring, or under the same key."""
    single = pc.is_null(rows["bytes"])
    windows, rows = rows.filter(single), rows.filter(pc.invert(single))
    _, which, copies = np.unique(windows["rank"].to_numpy(), return_inverse=True, return_counts=True)
    windows = windows.filter(pa.array(windows["known"].to_numpy() | (copies[which] > 1)))
    begin, size = windows["first"].to_numpy(), windows["count"].to_numpy()
    found = [(windows, np.arange(len(windows)), begin, begin + size)]
    if len(rows):
        rank, first, count = (rows[c].to_numpy() for c in ("rank", "first", "count"))
        _, _, data, offsets = next(slices(rows["bytes"], WHOLE))
        at, bounds = gathered(np.arange(len(data)), offsets[:-1], count)
        row = np.repeat(np.arange(len(rank)), count)
        window = mixed(Fingerprints(data).of(at, at + length)) + rank.view(np.uint64)[row]
        _, which, copies = np.unique(window, return_inverse=True, return_counts=True)
        start, end = _stretches(copies[which] > 1, bounds)
        shift = first[row[start]] - bounds[row[start]]
        found.append((rows, row[start], start + shift, end + shift))
    columns = [
        pa.concat_arrays([x for table, place, _, _ in found for x in table[c].take(pa.array(place)).cast(pa.int64()).chunks])
        for c in ("doc", "version")
    ]
    start, end = (np.concatenate([x[k] for x in found]) for k in (2, 3))
    return pa.record_batch([*columns, pa.array(start), pa.array(end - 1 + length)], ["doc", "version", "start", "end"])


def _compared(keyed: DataFrame, length: int, gram: int, many: int) -> tuple[DataFrame, DataFrame]:
    """Passages that repeat as whole runs, and by ``rank`` what has to be compared window by window.

    No ``rank`` has more than about ``many`` rows, or one for each slice of text if that is more.
    """
    ranks = keyed.select("text").mapInArrow(_ranks(length, gram), "rank long")
    seen = sieve(ranks.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank"))
    runs = keyed.mapInArrow(
        _candidates(length, gram, seen),
        "key long, rank long, doc long, version long, first long, count long, twice boolean, known boolean, sent boolean",
    )
    equal = stored(
        runs.repartition("key").sortWithinPartitions("key").mapInArrow(
            by_group(partial(_equal_runs, length=length)), f"{SPAN}, place long, rank long, twice boolean"
        ),
        "repeated-runs",
    )
    kinds = equal.where("place is not null")
    unlike = (
        kinds.groupBy("rank").agg(F.count("*").alias("n"), F.min("end").alias("least"), F.max("twice").alias("twice"))
        .where("twice or (n > 1 and least = 0)")
    )
    wanted = sieve(kinds.select("rank", "place").mapInArrow(_places_in(sieve(unlike.select("rank"))), "place long"))
    often = sieve(unlike.where(F.col("n") > many).select("rank"))
    again = keyed.mapInArrow(
        _again(length, gram, wanted, often),
        "rank long, doc long, version long, first long, count long, known boolean, bytes binary",
    )
    return equal.where("end > 0").select("doc", "version", "start", "end"), again


def _without(text: int, spans: int, as_bytes: bool):
    """Drop the spans in column ``spans`` from the text in column ``text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [x for k, x in enumerate(batch.schema.names) if k != spans]
            for row, end, data, offsets in slices(batch.column(text)):
                found = batch.column(spans).slice(row, end - row)
                pairs = found.flatten()
                place = np.repeat(np.arange(end - row), np.diff(_bounds(found)))
                step = np.zeros(len(data) + 1, np.int64)
                for name, sign in (("start", 1), ("end", -1)):
                    np.add.at(step, pairs.field(name).to_numpy() + offsets[place], sign)
                gone = np.cumsum(step[:-1]) > 0
                before = np.concatenate(([False], gone[:-1]))
                before[offsets[:-1][offsets[:-1] < len(data)]] = False
                total = np.concatenate(([0], np.cumsum(gone)))[offsets]
                runs = np.concatenate(([0], np.cumsum(gone & ~before)))[offsets]
                left = binary_array(data[~gone], offsets - total)
                if not as_bytes:
                    left = pa.array([x.decode("utf-8", "ignore") for x in left.to_pylist()], pa.string())
                rest = [left if k == text else x.slice(row, end - row) for k, x in enumerate(batch.columns) if k != spans]
                yield pa.record_batch([*rest, *(pa.array(np.diff(x)) for x in (offsets, total, runs))], [*names, *COUNTS])

    return task


def _bounds(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in the flattened column; null lists are empty."""
    return np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))


COUNTS = ("n_bytes", "n_removed", "n_spans")
SPAN = "doc long, version long, start long, end long"


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, as_bytes: bool = False, many: int = MANY
) -> DataFrame:
    """``docs`` with all passages removed from ``text`` that stand anywhere else too, and what that took.

    ``docs`` has ``doc_id`` and ``text``; other columns pass through, except
    that the new ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (maximal
    removed runs) replace columns of these names.  Matches are judged on the
    input, never cross documents and may overlap.  ``as_bytes`` gives the rest
    exactly, as binary; otherwise it is text again, without the pieces of
    characters that a cut may leave.

    A null text counts as empty and becomes empty.  Texts under ``length``
    bytes stay as they are.  Repeated rows are copies of each other, so both
    lose what they share; ``doc_id`` may be null.  ``many`` bounds the runs
    that one call compares and does not change the result.
    """
    docs = docs.drop(*COUNTS)
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc"), F.hash("text").cast("long").alias("version"), "text")
    keyed = keyed.where(F.octet_length("text") >= length)
    equal, again = _compared(keyed, length, gram, many)
    parts = again.repartition("rank").sortWithinPartitions("rank").mapInArrow(by_group(partial(_covered, length=length)), SPAN)
    spans = (
        equal.unionAll(parts)
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    with lean(spark, SLICE_BYTES):
        spans = stored(spans, "repeated-spans")
    columns = docs.columns
    text = [c.lower() for c in columns].index("text")
    joined = docs.alias("d").join(
        spans.alias("s"),
        F.col("d.doc_id").cast("long").eqNullSafe(F.col("s.doc")) & (F.hash("d.text").cast("long") == F.col("s.version")),
        "left",
    )
    joined = joined.select(*(F.col(f"d.`{c}`") for c in columns), F.col("s._spans").alias(max(columns, key=len) + "_"))  # no column has this name
    fields = [f"`{f.name}` {'binary' if as_bytes and k == text else f.dataType.simpleString()}" for k, f in enumerate(docs.schema)]
    return joined.mapInArrow(_without(text, len(columns), as_bytes), ", ".join([*fields, *(f"{c} long" for c in COUNTS)]))
