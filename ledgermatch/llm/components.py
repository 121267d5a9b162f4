"""Connected components of an edge table, by alternating large-star and small-star rounds.

Each round points nodes at smaller neighbours until every node points at the
smallest of its component.  Rounds read and write tables in the session's
shared folder, so no plan grows with their number and a lost executor costs
one round's tasks at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import work_path

BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's checkpoint folder and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def lean(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> Iterator[None]:
    """Send columns to Python in small batches, and delete the shuffle files of each job when it ends.

    A batch takes its size in the executor and in its worker.  Every job here
    writes a table that the next one reads, so nothing reads its shuffle files
    again; left to the garbage collector they would pile up on disk.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": batch_bytes,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node (all, or only the smaller ones) at the smallest of them and the node."""
    if larger_only:
        both = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).unionAll(edges.select(F.col("b"), F.col("a")))
    else:
        both = edges.select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("m"))
    least = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
    moved = both.join(least, "n")
    if larger_only:
        return moved.where(F.col("m") > F.col("n")).select(F.col("m").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("m").alias("a"), F.col("low").alias("b")).unionAll(least.select("n", "low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the two-column edge table; a component is named by its smallest node.

    Loops and repeated edges do no harm.  No edges give no rows.
    """
    a, b = edges.columns
    now = stored(edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        now = stored(_star(_star(now, True), False).where("a <> b").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select("b", "b").distinct()
    )
