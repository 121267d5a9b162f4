"""Exact nearest neighbours of binary codes by multi-index hashing with growing search radii.

Codes are cut into segments of 16 bits.  Within a block of codes each segment
has an index of its own.  A query looks up its segments with 0, 1, 2, ... bits
changed.  Once ``r`` changes are done in all segments and ``r + 1`` in the first
``a``, every code within distance ``segments * (r + 1) + a - 1`` has been seen,
so the search ends when the k-th best distance found is no larger than that.

Queries meet all blocks; each block gives its best ``k`` and the best of those
are the answer.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Codes in a block: an index of a few megabytes.
BLOCK = 1 << 14
SEGMENT_BITS = 16


@lru_cache(maxsize=SEGMENT_BITS + 1)
def _changes(bits: int) -> np.ndarray:
    """All 16-bit numbers with this many bits set."""
    every = np.arange(1 << SEGMENT_BITS, dtype=np.uint32)
    return every[np.bitwise_count(every) == bits]


class BlockIndex:
    """Segment indexes over the codes of one block, given as an array of 16-bit segments by row."""

    def __init__(self, segments: np.ndarray):
        self._codes = segments
        self._order = [np.argsort(x, kind="stable") for x in segments.T]
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self._start = [np.searchsorted(x[o], values) for x, o in zip(segments.T, self._order)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes that are no farther than the k-th nearest, by distance."""
        width = len(query)
        seen = np.zeros(len(self._codes), bool)
        found = np.zeros(width * SEGMENT_BITS + 1, np.int64)
        rows, distances = [], []
        for radius in range(SEGMENT_BITS + 1):
            for a in range(width):
                at = _changes(radius) ^ query[a]
                start, end = self._start[a][at], self._start[a][at + 1]
                full = end > start
                start, size = start[full], (end - start)[full]
                before = np.cumsum(size) - size
                new = self._order[a][np.arange(size.sum()) + np.repeat(start - before, size)]
                new = new[~seen[new]]
                seen[new] = True
                distance = np.bitwise_count(self._codes[new] ^ query).sum(axis=1, dtype=np.int64)
                found += np.bincount(distance, minlength=len(found))
                rows.append(new)
                distances.append(distance)
                covered = min(width * radius + a, len(found) - 1)
                if found[: covered + 1].sum() >= min(k, len(self._codes)):
                    rows, distances = np.concatenate(rows), np.concatenate(distances)
                    limit = int(np.searchsorted(np.cumsum(found), min(k, len(self._codes))))
                    near = distances <= limit
                    return rows[near], distances[near]
        return np.concatenate(rows), np.concatenate(distances)


def _segments(codes: pa.ChunkedArray) -> np.ndarray:
    raw = codes.to_pylist()
    width = max(map(len, raw), default=0)
    return np.frombuffer(b"".join(x.ljust(width + width % 2, b"\0") for x in raw), ">u2").reshape(len(raw), -1).astype(np.uint32)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, the query's own id left out.

    Both frames have ``id`` and ``code`` (binary, equally long; shorter ones
    count as padded with zeros).  Returns ``query_id``, ``rank`` from 1, ``id``
    and ``distance``; ties go to the smaller id.  Rows with a null id or code
    take no part.  Repeated rows count once.
    """
    codes, queries = (x.select(F.col("id").cast("long"), "code").dropna().distinct() for x in (codes, queries))
    blocks = max(1, ceil(codes.count() / BLOCK))

    def search(rows: pa.Table) -> pa.Table:
        asked = rows["asked"].to_numpy()
        segments = _segments(rows["code"])
        ids = rows["id"].to_numpy()
        own, index = ids[~asked], BlockIndex(segments[~asked])
        out = [[np.zeros(0, np.int64)] * 3]
        if len(own):
            for query, code in zip(ids[asked], segments[asked]):
                row, distance = index.nearest(code, k + 1)
                row, distance = row[own[row] != query], distance[own[row] != query]
                best = np.lexsort((own[row], distance))[:k]
                out.append([np.full(len(best), query), own[row][best], distance[best]])
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "id", "distance"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    dealt = codes.select("id", "code", F.lit(False).alias("asked"), block.alias("block")).unionAll(
        queries.select("id", "code", F.lit(True), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    found = dealt.groupBy("block").applyInArrow(search, "query_id long, id long, distance long")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``code``: one bit for each number of the vector, set if it is above zero; null for a null vector."""
    digits = F.array_join(F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0")), "")
    width = (F.ceil(F.length(digits) / 8) * 8).cast("int")
    bits = F.rpad(digits, width, "0")
    octets = F.transform(
        F.sequence(F.lit(1), F.greatest(width, F.lit(8)), F.lit(8)),
        lambda at: F.lpad(F.conv(F.substring(bits, at, F.lit(8)), 2, 16), 2, "0"),
    )
    return vectors.select(F.col(key).alias("id"), F.unhex(F.array_join(octets, "")).alias("code"))
