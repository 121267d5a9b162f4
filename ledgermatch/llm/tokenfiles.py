"""Token files: ids ranked by frequency in byte-aligned codes, with the code lengths kept apart.

A dataset of token files is a folder with two tables.  ``ranks`` lists the ids
by how often the corpus has them.  ``blocks`` holds runs of documents in
ascending ``doc_id`` order: a block stores each id as its rank in one to four
bytes, in ``data``, and two bits for each code's length, four to a byte, in
``control``.  As lengths do not stand among the data, numpy decodes a block by
looking control bytes up in a table, without a loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.llm.components import stored
from ledgermatch.llm.textbatch import binary_array
from ledgermatch.llm.tokens import text_tokens

END = 2
#: Ids in a block, unless one document alone has more.
BLOCK_IDS = 1 << 19

#: Code lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encoded(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    padded = np.concatenate((size - 1, np.zeros(-len(size) % 4, np.int64))).reshape(-1, 4)
    control = (padded << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, data[np.arange(4) < size[:, None]]


def decoded(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encoded`` turned into these bytes."""
    size = LENGTHS[control].ravel()[:count]
    wide = np.zeros((count, 4), np.uint8)
    wide[np.arange(4) < size[:, None]] = data
    return wide.view("<u4").ravel()


def _tokenised(tokenizer: str, end: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop, ids, offsets in text_tokens(tokenizer).encode(batch.column(1)):
                ids = np.insert(ids, offsets[1:], end).astype("<u4")
                bounds = offsets + np.arange(len(offsets))
                short = np.ascontiguousarray(ids.astype("<u2") if ids.max() < 1 << 16 else ids)
                width = pa.array(np.full(stop - begin, short.itemsize))
                column = binary_array(short.view(np.uint8), bounds * short.itemsize)
                yield pa.record_batch([batch.column(0).slice(begin, stop - begin), width, column], ["doc_id", "width", "ids"])

    return task


def _rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, f"<u{w}") for w, x in zip(batch["width"].to_pylist(), batch["ids"].to_pylist())]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            # All rows at once: a count takes as long as the vocabulary even for a short text.
            count = np.bincount(np.concatenate(_rows(batch)))
            if len(count) > len(total):
                total = np.concatenate((total, np.zeros(len(count) - len(total), np.int64)))
            total[: len(count)] += count
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])


def _blocks(order):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        docs, texts, held = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            control, data = encoded(rank[ids])
            sizes = [len(x) for x in texts]
            columns = [[part], [block], [start], [len(ids)], [docs], [sizes], [control.tobytes()], [data.tobytes()]]
            kinds = [pa.int64()] * 4 + [pa.list_(kind), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["part", "block", "start", "n_ids", "doc_ids", "sizes", "control", "data"]
            return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], names)

        rank = np.zeros(int(order.value.max(initial=0)) + 1, np.int64)
        rank[order.value] = np.arange(len(order.value))
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, ids in zip(batch["doc_id"].to_pylist(), _rows(batch)):
                if held and held + len(ids) > BLOCK_IDS:
                    yield closed()
                    block, start = block + 1, start + held
                    docs, texts, held = [], [], 0
                docs.append(doc)
                texts.append(ids)
                held += len(ids)
        if docs:
            yield closed()

    return task


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``) as token files to the new folder ``path``.

    Each row is a document and ends with the id ``end``; null texts count as
    empty.  Rows with equal ``doc_id`` stand next to each other, null ids first.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = stored(docs.mapInArrow(_tokenised(tokenizer, end), f"doc_id {kind}, width long, ids binary"), "token-ids")
    counts = ids.mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = counts.toArrow()  # as many rows as the vocabulary has at most
    place = np.lexsort((ranked["id"].to_numpy(), -ranked["n"].to_numpy()))
    order = ranked["id"].to_numpy()[place]
    spark = docs.sparkSession
    ranks = pa.table({"rank": np.arange(len(order)), "id": order, "n": ranked["n"].to_numpy()[place]})
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    blocks = "part long, block long, start long, n_ids long, doc_ids array<{0}>, sizes array<long>, control binary, data binary"
    (
        ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_blocks(spark.sparkContext.broadcast(order)), blocks.format(kind))
        .write.option("compression", "zstd").parquet(f"{path}/blocks")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers.
    """
    order = spark.sparkContext.broadcast(spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()["id"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                control, data = (np.frombuffer(row[c][0].as_buffer(), np.uint8) for c in ("control", "data"))
                ids = order.value[decoded(control, data, row["n_ids"][0].as_py())].astype("<u4")
                size = row["sizes"].flatten().to_numpy()
                bounds = np.concatenate(([0], np.cumsum(size)))
                start = bounds[:-1] + row["start"][0].as_py() + row["before"][0].as_py()
                columns = [row["doc_ids"].flatten(), pa.array(start), pa.array(size), binary_array(ids.view(np.uint8), bounds * 4)]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    joined = blocks.join(parts, "part").select("n_ids", "doc_ids", "sizes", "control", "data", "start", "before")
    return joined.mapInArrow(task, f"doc_id {kind}, start long, n_tokens long, ids binary")
