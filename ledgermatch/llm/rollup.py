"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change says what a document counted before and what it counts after: an
insert has no before, a delete no after, a revision both.  A batch of changes is
summed by group where it is read and appended as a handful of signed rows; the
totals are the sums of all batches.  So a batch costs what it changes, however
large the corpus is.

Batches have names.  One that is committed already is not added again, and if
two attempts at a batch both got written, readers take one of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.tokens import text_tokens
from ledgermatch.session import read_or_none

GROUP = ["source", "lang", "version"]
MEASURES = ["n_documents", "n_tokens"]


def count_tokens(docs: DataFrame, tokenizer: str, **counts: str) -> DataFrame:
    """``docs`` with token counts as last columns, in place of the texts they count.

    ``counts`` names the text column of each new column, ``n_tokens="text"`` if
    nothing is given.  All are counted in one step.  Null texts have no tokens.
    """
    counts = counts or {"n_tokens": "text"}
    gone = {c.lower() for c in (*counts, *counts.values())}
    others = [c for c in docs.columns if c.lower() not in gone]
    texts = [F.col(text).cast("string").alias(f"_text{k}") for k, text in enumerate(counts.values())]
    rows = docs.select(*texts, *(F.col(f"`{c}`") for c in others))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_tokens(tokenizer)
        for batch in batches:
            if batch.num_rows:
                sizes = [
                    pa.array(np.concatenate([np.diff(offsets) for _, _, _, offsets in encoder.encode(batch.column(k))]))
                    for k in range(len(counts))
                ]
                yield pa.record_batch([*batch.columns[len(counts) :], *sizes], [*others, *counts])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[len(counts) :]]
    return rows.mapInArrow(task, ", ".join([*fields, *(f"`{name}` long" for name in counts)]))


def commit_changes(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes to the totals at ``path``; False if a batch of this name was committed before.

    ``changes`` has ``source``, ``lang``, ``version``, ``tokens_before`` and
    ``tokens_after``.  A row without either changes nothing.  Null groups are
    groups of their own, and repeated rows are changes of their own.
    """
    known = read_or_none(changes.sparkSession, path)
    if known is not None and known.where(F.col("batch") == batch).limit(1).count():
        return False
    after, before = (F.col(c).isNotNull().cast("long") for c in ("tokens_after", "tokens_before"))
    tokens = F.coalesce("tokens_after", F.lit(0)) - F.coalesce("tokens_before", F.lit(0))
    sums = changes.groupBy(*GROUP).agg(F.sum(after - before).alias("n_documents"), F.sum(tokens).alias("n_tokens"))
    # One row for each group in one file, which appears whole or not at all.
    named = sums.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
    named.coalesce(1).write.mode("append").parquet(path)
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens of each group now; groups that have neither left out."""
    rows = spark.read.parquet(path)
    first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    totals = rows.join(first, ["batch", "attempt"]).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in MEASURES))
    return totals.where("n_documents <> 0 or n_tokens <> 0")
