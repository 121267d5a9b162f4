"""The unmatched pool and the status view over the store and the match table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import EXTERNAL, INTERNAL, UNMATCHED


def referenced_ids(matches: DataFrame) -> DataFrame:
    """Ids a match refers to: every internal_id and every non-null external_id.

    Written as a union of two projections so that the pool is a plain hash
    anti-join on one column; an OR condition inside the anti-join would plan as
    a nested loop.
    """
    return (
        matches.select(F.col("internal_id").alias("transaction_id"))
        .union(matches.where(F.col("external_id").isNotNull()).select(F.col("external_id").alias("transaction_id")))
        .distinct()
    )


def unmatched_pool(store: DataFrame, matches: DataFrame | None) -> DataFrame:
    """Active store rows that no match refers to; they roll forward to the next run."""
    active = store.where(F.col("is_active"))
    if matches is None:
        return active
    return active.join(referenced_ids(matches), "transaction_id", "left_anti")


def match_sides(matches: DataFrame) -> DataFrame:
    """Each match seen from each of its rows: (transaction_id, match_status, counterparty_id, partial_reason)."""
    internal = matches.select(
        F.col("internal_id").alias("transaction_id"),
        F.col("status").alias("match_status"),
        F.col("external_id").alias("counterparty_id"),
        "partial_reason",
    )
    external = matches.where(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("transaction_id"),
        F.col("status").alias("match_status"),
        F.col("internal_id").alias("counterparty_id"),
        "partial_reason",
    )
    return internal.unionByName(external)


STATUS_COLUMNS = [
    "transaction_id",
    "source",
    "side",
    "isin",
    "institution_key",
    "transaction_type",
    "quantity",
    "trade_date",
    "settlement_date",
    "is_active",
    "match_status",
    "counterparty_id",
    "partial_reason",
]


def with_status(store: DataFrame, matches: DataFrame | None) -> DataFrame:
    """Every store row with each match naming it; 'unmatched' when none does.

    A row named by two matches appears twice.  Inactive rows are included.
    """
    if matches is None:
        joined = store.withColumn("match_status", F.lit(UNMATCHED)).withColumn(
            "counterparty_id", F.lit(None).cast("string")
        ).withColumn("partial_reason", F.lit(None).cast("string"))
        return joined.select(*STATUS_COLUMNS)
    joined = store.join(match_sides(matches), "transaction_id", "left")
    return joined.withColumn("match_status", F.coalesce(F.col("match_status"), F.lit(UNMATCHED))).select(
        *STATUS_COLUMNS
    )


def pool_counts(pool: DataFrame) -> DataFrame:
    """Pool size per side; both sides always present, 0 when empty."""
    totals = pool.agg(
        F.count_if(F.col("side") == INTERNAL).alias("_internal"),
        F.count_if(F.col("side") == EXTERNAL).alias("_external"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(INTERNAL).alias("side"), F.col("_internal").cast("long").alias("n")),
                F.struct(F.lit(EXTERNAL).alias("side"), F.col("_external").cast("long").alias("n")),
            )
        )
    )
