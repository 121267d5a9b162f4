"""Documents whose word shingles overlap by 80 % or more, joined exactly and grouped.

An exact set similarity join: two sets link when ``|A & B| >= 0.8 |A | B|``.
It avoids comparing most pairs in three ways.

* Two linked sets share one of the first fifth of their shingles, in an order
  that puts rare ones first (prefix filter).  Those that stand in two sets'
  prefixes cut the corpus into small blocks of sets that may link.
* Within a block, index lists are kept in order of set size and hold positions.
  Sets of the wrong size are skipped as one stretch of a list, entries too far
  back in either set by their position.
* A set that links to another one takes over what is known of it: everything in
  its group is answered already, and sets found too far from it are too far
  from its neighbour as well (Jaccard distance obeys the triangle inequality).

Equal sets are one set with several documents.  A block with very many
shingles is dealt out in parts, and each pair of parts is joined by a task of
its own, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.components import components, lean, stored
from ledgermatch.llm.sieve import passes, sieve
from ledgermatch.llm.textbatch import LOWER, Fingerprints, mixed, slices, word_bounds, word_windows

WORDS = 5
#: Shingles in a part of a block: 4 million, 32 MB.
PART_SHINGLES = 4_000_000
COUNT_BITS = 23  # a table of 32 MB
#: Shingles with fingerprints below this are counted for all sets, so that those of one set only can be ordered first.
#: A fifth of a set is its prefix: it has no shared shingle unless nearly half of the set is shared.
COUNTED = int(0.37 * 2**64)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (row, fingerprint), sorted by both.

    Letters A-Z count as lower case.  A row with fewer words is one shingle.
    """
    data = LOWER[data]
    start, end, row = word_bounds(data, offsets)
    words = mixed(Fingerprints(data).of(start, end) + (end - start).astype(np.uint64))
    rank, first = word_windows(words, row, size)
    ranks, rows = [rank], [row[first]]
    count = np.bincount(row, minlength=len(offsets) - 1)
    before = np.cumsum(count) - count
    for few in range(1, size):
        short = np.flatnonzero(count == few)
        total = np.full(len(short), few, np.uint64)
        for k in range(few):
            total = mixed(total + words[before[short] + k])
        ranks.append(total)
        rows.append(short)
    rank, row = np.concatenate(ranks), np.concatenate(rows)
    order = np.argsort(rank)
    order = order[np.argsort(row[order].astype(np.uint16 if len(offsets) < 65_000 else np.int64), kind="stable")]
    rank, row = rank[order], row[order]
    new = np.ones(len(rank), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (row[1:] != row[:-1])
    return row[new], rank[new]


def _prefix_size(size: np.ndarray) -> np.ndarray:
    """How many shingles of a set two linked sets must have one in common of."""
    return size - (8 * size + 9) // 10 + (size > 0)


def _counted(shared=None):
    """Shingles to be counted, each with a short mark of its set.

    At first those below ``COUNTED``.  Once it is known which of them are
    ``shared``, the others of those sets that have too few of their own.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, data, offsets in slices(batch.column(0)):
                row, rank = shingles(data, offsets)
                mark = np.bincount(row, (rank >> np.uint64(40)).astype(float), stop - begin).astype(np.int64) % 251
                use = rank < COUNTED
                if shared:
                    own = np.bincount(row[use][~passes(shared.value, rank[use])], minlength=stop - begin)
                    use = ~use & (own < _prefix_size(np.bincount(row, minlength=stop - begin)))[row]
                columns = [pa.array(rank[use].view(np.int64)), pa.array(mark[row[use]].astype(np.int16))]
                yield pa.record_batch(columns, ["shingle", "mark"])

    return task


def _prefixes(shared, later):
    """Size, fingerprint and first shingles of each document's set.

    Shingles that only one set has come first, ``shared`` and ``later`` ones last.  Any order that is the same for all sets gives the same links;
    this one makes few sets meet that don't link.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, data, offsets in slices(batch.column(1)):
                row, rank = shingles(data, offsets)
                size = np.bincount(row, minlength=stop - begin)
                bounds = np.concatenate(([0], np.cumsum(size)))
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64))) for x in (rank, mixed(rank))]
                marks = [pa.array((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64)) for x in sums]
                late = np.where(rank < COUNTED, 2 * passes(shared.value, rank), 1 + passes(later.value, rank))
                rank = rank[np.argsort(row * 3 + late, kind="stable")]
                length = _prefix_size(size)
                kept = np.arange(len(rank)) - bounds[:-1][row] < length[row]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(length))).astype(np.int32)), pa.array(rank[kept].view(np.int64))
                )
                yield pa.record_batch(
                    [batch.column(0).slice(begin, stop - begin), pa.array(size), *marks, lists],
                    ["doc_id", "n_shingles", "mark", "mark2", "prefix"],
                )

    return task


def _shared(seen):
    """Sets with the shingles of their prefix that another document's prefix may hold; others go."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            rank = lists.flatten().to_numpy()
            bounds = lists.offsets.to_numpy() - (lists.offsets[0].as_py() if len(lists) else 0)
            keep = passes(seen.value, rank)
            after = np.concatenate(([0], np.cumsum(keep)))[bounds]
            left = pa.ListArray.from_arrays(pa.array(after.astype(np.int32)), pa.array(rank[keep]))
            out = pa.record_batch([*batch.columns[:4], left], batch.schema.names)
            yield out.filter(pa.array(np.diff(after) > 0))

    return task


def _whole_sets(wanted):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column(1).to_numpy())))
            for begin, stop, data, offsets in slices(batch.column(2)):
                row, rank = shingles(data, offsets)
                bounds = np.searchsorted(row, np.arange(stop - begin + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(rank.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(begin, stop - begin), lists], ["node", "shingles"])

    return task


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set of sorted distinct numbers, the index of one set that stands for all it is linked with."""
    group = np.arange(len(sets))
    size = np.array([len(x) for x in sets])
    # Shingles are counted by their first bits: the table stays small however many there are, and any order serves.
    count = np.zeros(1 << COUNT_BITS, np.int32)
    place = lambda x: x >> np.uint64(64 - COUNT_BITS)
    for own in sets:
        np.add.at(count, place(own), 1)
    lists: dict[int, tuple[list[int], list[int]]] = {}
    far: list[dict[int, float]] = [{} for _ in sets]
    for x in np.argsort(size, kind="stable"):
        often = count[place(sets[x])]
        first = np.argsort(often, kind="stable")[: size[x] - (8 * size[x] + 9) // 10 + 1]
        own = sets[x][first]
        others, theirs, mine = [], [], []
        for position in np.flatnonzero(often[first] > 1):
            entry = lists.setdefault(int(own[position]), ([], []))
            if entry[0]:
                ids = np.array(entry[0])
                skip = int(np.searchsorted(10 * size[ids], 8 * size[x]))
                others.append(ids[skip:])
                theirs.append(np.array(entry[1][skip:]))
                mine.append(np.full(len(ids) - skip, position))
            entry[0].append(int(x))
            entry[1].append(int(position))
        if not others:
            continue
        others, theirs, mine = (np.concatenate(v) for v in (others, theirs, mine))
        # At its first common shingle a pair can still reach the overlap that a link needs.
        most = np.minimum(size[x] - mine, size[others] - theirs)
        others, often = np.unique(others[9 * most >= 4 * (size[x] + size[others])], return_counts=True)
        others = others[np.argsort(-often, kind="stable")]
        while len(others := others[group[others] != group[x]]):
            y, others = int(others[0]), others[1:]
            at = np.minimum(np.searchsorted(sets[y], sets[x]), size[y] - 1)
            both = int(np.count_nonzero(sets[y][at] == sets[x]))
            either = int(size[x] + size[y]) - both
            apart = 1 - both / either
            if 10 * both >= 8 * either:
                group[group == group[x]] = group[y]
                out = [z for z, d in far[y].items() if d - apart > 0.2 + 1e-9]
                if out:
                    others = others[~np.isin(others, out)]
            else:
                far[x][y] = far[y][int(x)] = apart
    return group


def _links(rows: pa.Table) -> pa.Table:
    sets = []
    for lists in rows["shingles"].chunks:
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        sets += [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    group = linked_groups(sets)
    moved = np.flatnonzero(group != np.arange(len(group)))
    node = rows["node"].to_numpy()
    return pa.table({"a": node[moved], "b": node[group[moved]]})


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``, which has ``doc_id`` and ``text``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document included.  Texts that are null or have no word have no shingles
    and link with nothing.  Repeated rows give equal rows; a row without
    ``doc_id`` takes the id of its group, or null if it has none.
    """
    with lean(docs.sparkSession):
        return _groups(docs)


def _groups(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def in_two_sets(seen=None):
        counted = docs.select("text").mapInArrow(_counted(seen), "shingle long, mark short").groupBy("shingle")
        return sieve(counted.agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high").select("shingle"))

    shared = in_two_sets()
    later = in_two_sets(shared)
    sets = stored(
        docs.mapInArrow(_prefixes(shared, later), "doc_id long, n_shingles long, mark long, mark2 long, prefix array<long>"), "shingle-sets"
    )
    twice = sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    seen = sieve(twice.select("shingle"))
    same = ["n_shingles", "mark", "mark2"]
    maybe = stored(
        sets.where("doc_id is not null").mapInArrow(_shared(seen), sets.schema)
        .groupBy(*same).agg(F.min(F.struct("doc_id", "prefix")).alias("first"))
        .select(F.col("first.doc_id").alias("node"), "n_shingles", F.explode("first.prefix").alias("shingle")),
        "shared-shingles",
    )
    low = maybe.groupBy("shingle").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    blocks = components(maybe.join(low, "shingle").select("node", "low"))
    sizes = maybe.select("node", "n_shingles").distinct()
    blocks = blocks.join(sizes, "node").select("node", F.col("component").alias("block"), "n_shingles")
    parts = blocks.groupBy("block").agg((F.sum("n_shingles") / PART_SHINGLES + 1).cast("int").alias("parts"))
    blocks = stored(blocks.join(parts, "block").select("node", "block", "parts"), "blocks")
    wanted = sieve(blocks.select(F.xxhash64("node").alias("key")))
    part = F.pmod(F.xxhash64("node", "block"), F.col("parts")).cast("int")
    dealt = (
        docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text").where("doc_id is not null")
        .mapInArrow(_whole_sets(wanted), "node long, shingles array<long>")
        .join(blocks, "node")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "shingles", "block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    links = dealt.groupBy("block", "i", "j").applyInArrow(_links, "a long, b long")
    grouped = components(links)
    first = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")).join(grouped, "node", "left")
    return (
        sets.select("doc_id", *same)
        .join(first, same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents: the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts under one
    ``doc_id``, or without any, are documents of their own.  Of repeated rows
    one stays, except that texts without a word stay if they have no ``doc_id``.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = similar_groups(docs.select(row.alias("doc_id"), "text")).distinct()
    counted = docs.select(F.col("doc_id").cast("long"), row.alias("row")).groupBy("row").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    stays = (
        counted.join(groups, F.col("row") == F.col("doc_id"))
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "n", "n_shingles")).alias("first"))
        .select(F.col("first.row").alias("row"), F.expr("first.n > 1 and not (first.unnamed and first.n_shingles = 0)").alias("repeated"))
    )
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    found = docs.select(whole.alias("whole"), row.alias("row")).join(stays, "row")
    repeated = found.where("repeated").groupBy("row").agg(F.min_by("whole", F.xxhash64(F.to_json("whole"))).alias("whole"))
    return found.where("not repeated").select("whole.*").unionAll(repeated.select("whole.*"))
