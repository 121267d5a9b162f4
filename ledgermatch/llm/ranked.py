"""Ranked lexical search: the documents that hold the rarest terms of each query most densely.

Most of a document's terms stand in no query, and what is left of near copies
and short texts is often the same bag of counts.  So each text is read once and
restricted to the terms of the queries; documents with the same counts and the
same length factor form a class, found by a hash and verified by comparing the
counts themselves; each class is scored once, and only the best classes of a
query are expanded into their documents.

Queries are taken in blocks of bounded size, so that what each task needs to
know of them fits in its memory however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.components import stored
from ledgermatch.llm.textbatch import LOWER, Fingerprints, binary_array, gathered, mixed, slices

#: Terms of the queries that are looked up together, about.
BLOCK_TERMS = 1_000_000
#: Scores that a task holds at a time.
HELD_SCORES = 1 << 21

#: The bytes of terms: ASCII digits and letters, and all of other characters.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def term_marks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, 64-bit mark of each term, its row) for runs of rows; null counts as an empty text."""
    for first, end, data, offsets in slices(column):
        data = LOWER[data]
        inside = IN_TERM[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before, here = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
        start, stop = np.flatnonzero(here & (~before | cut)), np.flatnonzero(before & (~here | cut))
        # The length tells apart terms whose fingerprints could only agree by a shift.
        marks = mixed(Fingerprints(data).of(start, stop) + (stop - start).astype(np.uint64))
        yield first, end, marks, np.searchsorted(offsets, start, "right") - 1


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct (item_id, mark) of the queries' terms."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, marks, row in term_marks(batch.column("text")):
                ids = batch.column("item_id").take(pa.array(row + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(marks.view(np.int64))], ["item_id", "mark"])

    queries = queries.select("item_id", "text")
    return queries.mapInArrow(task, f"item_id {queries.schema['item_id'].dataType.simpleString()}, mark long").distinct()


class _Block:
    """The terms of some queries and, for each term, the queries that hold it."""

    def __init__(self, table: pa.Table):
        codes = table["item_id"].combine_chunks().dictionary_encode("encode")
        self.items = codes.dictionary
        self.terms, term = np.unique(table["mark"].to_numpy().view(np.uint64), return_inverse=True)
        self.item_of = codes.indices.to_numpy()[np.argsort(term, kind="stable")].astype(np.int64)
        self.bounds = np.concatenate(([0], np.cumsum(np.bincount(term, minlength=len(self.terms)))))


def _bags(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, bag): all terms of each text, and (term number, count) pairs of those among ``terms``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            for first, end, marks, row in term_marks(batch.column("text")):
                place = np.minimum(np.searchsorted(terms, marks), len(terms) - 1)
                hit = terms[place] == marks
                keys, counts = np.unique(row[hit] * len(terms) + place[hit], return_counts=True)
                pairs = np.stack((keys % len(terms), counts), 1).astype("<i4")
                sizes = np.bincount(keys // len(terms), minlength=end - first)
                bags = binary_array(pairs.view(np.uint8).ravel(), np.concatenate(([0], np.cumsum(sizes))) * 8)
                total = pa.array(np.bincount(row, minlength=end - first).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), total, bags], ["doc_id", "n_terms", "bag"]
                )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(task, "doc_id long, n_terms long, bag binary")


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of everything in a column of bags."""
    sizes = np.array([len(b) for b in bags.to_pylist()], np.int64) // 8
    pairs = np.frombuffer(b"".join(bags.to_pylist()), "<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), pairs[:, 0], pairs[:, 1]


def _document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(_pairs(batch.column(0))[1], minlength=n_terms)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])

    table = bags.select("bag").mapInArrow(task, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, np.int64)
    counts[table["term"].to_numpy()] = table["n"].to_numpy()
    return counts


class _Best:
    """The ``limit`` highest scores of each item so far; of equal ones those with the smallest id."""

    def __init__(self, n_items: int, limit: int):
        self.limit = limit
        self.least = np.ones(n_items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # item, score, first_id, class

    def add(self, scores: np.ndarray, first_id: np.ndarray, classes: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        rows = np.stack((item, scores[row, item], first_id[row], classes[row]))
        rows = np.concatenate((self.rows, rows), 1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        begin = np.searchsorted(rows[0], np.arange(len(self.least) + 1))
        rank = np.arange(rows.shape[1]) - begin[rows[0]]
        last = rank == self.limit - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, rank < self.limit]


def _scored(classes: DataFrame, block: _Block, weights: np.ndarray, limit: int) -> DataFrame:
    """(item, score, first_id, class): for each item the best classes of each task."""
    shared = classes.sparkSession.sparkContext.broadcast((block.item_of, block.bounds, weights, len(block.items)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_of, bounds, weights, n_items = shared.value
        best = _Best(n_items, limit)
        for batch in batches:
            m, first_id, name = (batch.column(c).to_numpy() for c in ("m", "first_id", "class"))
            row, term, count = _pairs(batch.column("bag"))
            value = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * m[row]))
            fan = bounds[term + 1] - bounds[term]
            work = np.cumsum(np.bincount(row, fan, len(m)) + n_items)
            begin = 0
            while begin < len(m):
                done = work[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(work, done + HELD_SCORES, "right")))
                a, b = np.searchsorted(row, (begin, end))
                scores = np.zeros((end - begin) * n_items, np.int64)
                items, _ = gathered(item_of, bounds[term[a:b]], fan[a:b])
                np.add.at(scores, np.repeat((row[a:b] - begin) * n_items, fan[a:b]) + items, np.repeat(value[a:b], fan[a:b]))
                best.add(scores.reshape(-1, n_items), first_id[begin:end], name[begin:end])
                begin = end
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows], ["item", "score", "first_id", "class"])

    return classes.mapInArrow(task, "item long, score long, first_id long, class long")


def _search_block(docs: DataFrame, block: _Block, limit: int) -> DataFrame:
    spark = docs.sparkSession
    bags = stored(_bags(docs, block.terms).withColumn("row", F.monotonically_increasing_id()), "term-bags")
    total = bags.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
    df = _document_counts(bags, len(block.terms))
    weights = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * df + 1))).astype(np.int64)

    m = F.expr(f"50 + (50 * n_terms * {total.docs}L) div {max(total.terms or 0, 1)}L")
    marked = bags.where(F.length("bag") > 0).withColumn("m", m).withColumn("mark", F.xxhash64("m", "bag"))
    first_id = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("first_id")
    # Rows of one class meet by their hash; the counts behind it make sure that they belong together.
    same = Window.partitionBy("mark", "m", "bag").orderBy(F.asc_nulls_last("doc_id"), "row")
    members = marked.withColumn("place", F.row_number().over(same)).where(F.col("place") <= limit)
    members = members.withColumn("class", F.first("row").over(same))
    bag = F.when(F.col("place") == 1, F.col("bag")).alias("bag")
    members = stored(members.select("class", "doc_id", first_id, "row", "place", "m", bag), "term-classes")

    scored = _scored(members.where("place = 1").select("class", "first_id", "m", "bag"), block, weights, limit)
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "class")
    best = scored.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= limit).drop("first_id", "rank")
    found = best.join(members.select("class", "doc_id", "row"), "class")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(block.items))), "item_id": block.items}))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, queries: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents for each query: (item_id, rank, doc_id, score).

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text``
    of the queries, other columns are ignored.  Terms are runs of ASCII letters
    and digits and of all other characters beyond ASCII, with A-Z lower-cased.
    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with
    any term and df with this one; a document that holds it tf times scores
    that weight times 10**9 tf div (1000 tf + 20 m), where m grows from 50 with
    the document's length relative to the mean.

    Documents without a common term, or whose terms all weigh nothing, are not
    listed.  Equal scores go by ascending ``doc_id``, null last.  Repeated rows
    are documents of their own.  Queries with the same ``item_id`` are one
    query with the terms of all; one without terms finds nothing.
    """
    spark = docs.sparkSession
    terms = stored(_query_terms(queries), "query-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    results = []
    for k in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        if part.num_rows:
            results.append(_search_block(docs, _Block(part), limit))
    if not results:
        item_type = queries.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)
