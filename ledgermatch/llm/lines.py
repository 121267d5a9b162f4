"""Line rules: drop lines that many documents of a host share, and reject documents that little is left of.

Lines are compared by their words, in lower case, whatever stands between them.
A line counts once for each distinct text of its host, so that copies of one
document don't make its lines look like boilerplate.  One pass over the texts
gives a short row for each, with its lines as fingerprints and sizes; all
counting and joining is done on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import stored
from ledgermatch.llm.textbatch import LOWER, Fingerprints, binary_array, mixed, slices, word_bounds, word_windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8


@dataclass(frozen=True)
class LineLimits:
    """When a line is common, and when a document goes.

    A line is common in a host if more than ``documents`` distinct texts and
    more than the share ``share`` of the host's texts have it.  A document is
    depleted if more than ``lost`` of its words stand in common lines.  Before
    that it must have ``words`` words, and at most ``repeated`` of them in
    runs of eight that it has twice.
    """

    documents: int = 10
    share: float = 0.01
    lost: float = 0.5
    words: int = 20
    repeated: float = 0.3


def _line_marks(data: np.ndarray, offsets: np.ndarray):
    """Lines with a word, as (row, fingerprint by words, number of words, start, end), and the words."""
    start, end, row = word_bounds(data, offsets)
    breaks = np.flatnonzero(data == 0x0A)
    borders = np.union1d(np.concatenate(([0], breaks + 1)), offsets)
    line = np.searchsorted(borders, start, "right") - 1
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else line
    last = np.append(first[1:], len(line)).astype(np.int64)
    lower = mixed(Fingerprints(LOWER[data]).of(start, end) + (end - start).astype(np.uint64))
    marks = mixed(Fingerprints(lower).of(first, last) + (last - first).astype(np.uint64))
    own = line[first]
    stop = np.append(borders[1:], len(data))[own]
    stop = np.where((stop > borders[own]) & (data[stop - 1] == 0x0A), stop - 1, stop) if len(own) else stop
    return (row[first], marks, last - first, borders[own], stop), (start, end, row)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for begin, stop, data, offsets in slices(batch.column(2)):
            rows = stop - begin
            (owner, marks, size, line_start, line_end), (start, end, row) = _line_marks(data, offsets)
            prints = Fingerprints(data)
            sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
            inside = np.diff(np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[np.stack((start, end))], axis=0)[0]
            exact = mixed(prints.of(line_start, line_end) + (line_end - line_start).astype(np.uint64)) ^ mixed(owner.astype(np.uint64))
            distinct = np.unique(exact, return_index=True)[1]
            words = mixed(prints.of(start, end) + (end - start).astype(np.uint64))
            windows, at = word_windows(words, row, REPEAT_WORDS)
            _, which, copies = np.unique(windows ^ mixed(row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
            step = np.zeros(len(words) + REPEAT_WORDS + 1, np.int64)
            twice = at[copies[which] > 1]
            step[twice] += 1
            step[twice + REPEAT_WORDS] -= 1
            again = np.cumsum(step)[: len(words)] > 0
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(marks.view(np.int64)), pa.array(size)], ["line", "words"]),
            )
            texts = prints.of(offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64)
            count = lambda which, weight=None: pa.array(np.bincount(which, weight, rows).astype(np.int64))
            yield pa.record_batch(
                [
                    pa.array(number + np.arange(rows)),
                    batch.column(0).slice(begin, rows),
                    batch.column(1).slice(begin, rows),
                    pa.array(mixed(texts).view(np.int64)),
                    count(row),
                    count(row, inside),
                    pa.array(sums(SYMBOLS[data])),
                    pa.array(np.bincount(owner, minlength=rows) - np.bincount(owner[distinct], minlength=rows)),
                    count(row, again),
                    lists,
                ],
                DESCRIBED,
            )
            number += rows


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
DESCRIBED = ["row", "doc_id", "host", "text_mark", *MEASURES, "lines"]


def _common_lines(described: DataFrame, limits: LineLimits) -> DataFrame:
    """(host, line) of the lines above the limits."""
    once = described.select("host", "text_mark", F.explode("lines.line").alias("line")).distinct()
    texts = described.select("host", "text_mark").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    often = once.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > limits.documents)
    return often.join(texts, often["host"].eqNullSafe(texts["host"])).where(F.col("n") > limits.share * F.col("texts")).select(
        often["host"], "line"
    )


def line_verdicts(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Measures and verdict for each row of ``docs``, which has ``doc_id``, ``host`` and ``text``.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in runs of eight that the text has twice),
    ``base_failed``, ``kept`` and ``n_common_words`` (in lines above the
    limits).  Null and empty texts have no words and fail.  Rows without a host
    share one.  Repeated rows are judged alike and count as one text.
    """
    return _judged(_describe(docs), limits).select(
        "doc_id", *MEASURES, "base_failed", "kept", F.col("common_words").alias("n_common_words")
    )


def _describe(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", F.col("host").cast("string"), F.col("text").cast("string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"row long, doc_id {kind}, host string, text_mark long, {' long, '.join(MEASURES)} long"
    return stored(docs.mapInArrow(_described, f"{fields}, lines array<struct<line: long, words: long>>"), "document-lines")


def _judged(described: DataFrame, limits: LineLimits) -> DataFrame:
    common = _common_lines(described, limits)
    lines = described.select("row", "host", F.inline("lines"))
    lost = (
        lines.join(common, lines["host"].eqNullSafe(common["host"]) & (lines["line"] == common["line"]))
        .groupBy("row").agg(F.sum("words").alias("common_words"), F.collect_set(lines["line"]).alias("common_lines"))
    )
    failed = (F.col("n_words") < limits.words) | (F.col("n_repeat_words") > limits.repeated * F.col("n_words"))
    enough = F.col("common_words") <= limits.lost * F.col("n_words")
    return (
        described.drop("lines").join(lost, "row", "left").withColumn("common_words", F.coalesce("common_words", F.lit(0)))
        .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough)
    )


def without_common_lines(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """``doc_id``, ``host`` and ``text`` of the documents that pass, without the lines above the limits."""
    judged = _judged(_describe(docs), limits).where("kept").select(
        F.col("doc_id").alias("_doc"), F.col("host").alias("_host"), "text_mark", "common_lines"
    ).dropDuplicates(["_doc", "_host", "text_mark"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, data, offsets in slices(batch.column(2)):
                texts = Fingerprints(data).of(offsets[:-1], offsets[1:]) + np.diff(offsets).astype(np.uint64)
                columns = [x.slice(begin, stop - begin) for x in batch.columns]
                yield pa.record_batch([*columns, pa.array(mixed(texts).view(np.int64))], [*batch.schema.names, "mark"])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, data, offsets in slices(batch.column(2)):
                (owner, marks, _, start, end), _ = _line_marks(data, offsets)
                lists = batch.column(3).slice(begin, stop - begin)
                sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
                drop = lists.flatten().to_numpy().view(np.uint64) ^ mixed(np.repeat(np.arange(stop - begin), sizes).astype(np.uint64))
                gone = np.isin(marks ^ mixed(owner.astype(np.uint64)), drop)
                step = np.zeros(len(data) + 2, np.int64)
                np.add.at(step, start[gone], 1)
                # The line break goes with its line.
                np.add.at(step, np.minimum(end[gone] + 1, offsets[1:][owner[gone]]), -1)
                left = np.cumsum(step)[: len(data)] == 0
                bounds = np.concatenate(([0], np.cumsum(left)))[offsets]
                columns = [batch.column(k).slice(begin, stop - begin) for k in (0, 1)]
                yield pa.record_batch([*columns, binary_array(data[left], bounds).cast(pa.string())], ["doc_id", "host", "text"])

    docs = docs.select("doc_id", F.col("host").cast("string"), F.col("text").cast("string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.mapInArrow(marked, f"doc_id {kind}, host string, text string, mark long")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("host").eqNullSafe(F.col("_host")) & (F.col("mark") == F.col("text_mark"))
    return texts.join(judged, same).select("doc_id", "host", "text", "common_lines").mapInArrow(
        cleaned, f"doc_id {kind}, host string, text string"
    )
