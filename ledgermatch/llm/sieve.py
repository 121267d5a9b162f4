"""A fixed-size bit table that tells tasks which 64-bit keys are worth shuffling.

A key that the table lacks is surely not among the given ones.  One that it has
may be there by chance, so whoever uses it must still give right results when
every key passes: the table saves shuffling and decides nothing.  Its size does
not depend on the data, which makes it safe to broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2**27 bits: 16 MB


def sieve(keys: DataFrame, bits: int = BITS) -> Broadcast:
    """Broadcast bit table of the well-mixed 64-bit keys in the only column of ``keys``."""
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits)
    words = (
        keys.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
        .select("word", F.expr("shiftleft(one, bit)").alias("mask"))
        .groupBy("word")
        .agg(F.expr("bit_or(mask)").alias("mask"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be among those the table was built from."""
    slot = keys.view(np.uint64) >> np.uint64(64 - 6 - int(np.log2(len(table))))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
