"""Matching views: the full run, each pass on its own, counters, pool and status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.assignment import maximum_pairs
from ledgermatch.operators.matching import (
    PAIRING_PASSES,
    SPLIT_PASS,
    matching_view,
    pass_cells,
    run_passes,
)
from ledgermatch.operators.pool import pool_counts, unmatched_pool
from ledgermatch.plans.context import Reconciliation
from ledgermatch.schema import AUTO_MATCHED, DATE_DIFF, EXTERNAL, INSTITUTION_DIFF, INTERNAL, SPLIT_CANDIDATE

# Passes each pass depends on: it sees the pool left by these.
PASS_PREREQUISITES = {1: (1,), 2: (1, 2), 6: (1, 2, 6), 7: (1, 2, 6, 7), 3: (3,), 4: (3, 4), 5: (3, 4, 5)}


def _pass_pairs(spark: SparkSession, folder: str, number: int) -> DataFrame:
    rec = Reconciliation(spark, folder, payloads=False)
    pool = matching_view(unmatched_pool(rec.store, None))
    run = run_passes(pool, passes=PASS_PREREQUISITES[number])
    rows = run.results[number].match_rows(run.run_ts)
    cols = ["internal_id", "external_id", "status", "partial_reason"]
    if number == SPLIT_PASS:
        cols.append("reason")
    return rows.select(*cols)


def auto_trade_sheet_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 1: trades paired one to one with sheet confirmations on exact keys and trade date."""
    return _pass_pairs(spark, folder, 1)


def auto_trade_feed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 2: eligible trades paired one to one with text-feed confirmations."""
    return _pass_pairs(spark, folder, 2)


def auto_transfer_sheet_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 3: transfers paired with sheet confirmations within the settlement window."""
    return _pass_pairs(spark, folder, 3)


def auto_transfer_feed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 4: eligible transfers paired with text-feed confirmations within the window."""
    return _pass_pairs(spark, folder, 4)


def split_candidate_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 5: transfers with two or more same-sign external candidates, flagged for review."""
    return _pass_pairs(spark, folder, 5)


def partial_institution_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 6: trades agreeing on all but institution, paired as partial matches."""
    return _pass_pairs(spark, folder, 6)


def partial_date_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pass 7: trades agreeing on all but trade date, paired as partial matches."""
    return _pass_pairs(spark, folder, 7)


def full_matching_run(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """All new match rows of the seven passes over the pool, for one atomic append."""
    return Reconciliation(spark, folder, run_ts=run_ts, payloads=False).matches


def match_run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Matches by kind and the pool left per side after one full run."""
    rec = Reconciliation(spark, folder, payloads=False)
    matches = rec.matches
    by_kind = matches.agg(
        F.count_if(F.col("status") == AUTO_MATCHED).alias("auto_matched"),
        F.count_if(F.col("partial_reason") == INSTITUTION_DIFF).alias("partial_institution_diff"),
        F.count_if(F.col("partial_reason") == DATE_DIFF).alias("partial_date_diff"),
        F.count_if(F.col("partial_reason") == SPLIT_CANDIDATE).alias("transfer_split_candidate"),
    )
    pool = rec.pool().agg(
        F.count_if(F.col("side") == INTERNAL).alias("pool_internal"),
        F.count_if(F.col("side") == EXTERNAL).alias("pool_external"),
    )
    names = ["auto_matched", "partial_institution_diff", "partial_date_diff", "transfer_split_candidate"]

    def stack(df: DataFrame, cols: list[str]) -> DataFrame:
        counters = [F.struct(F.lit(c).alias("counter"), F.col(c).cast("long").alias("value")) for c in cols]
        return df.select(F.inline(F.array(*counters)))

    return stack(by_kind, names).unionByName(stack(pool, ["pool_internal", "pool_external"]))


def candidate_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate and chosen pairs per pass, to expose ambiguous and exploding blocks."""
    return Reconciliation(spark, folder, payloads=False).run.counts()


def unmatched_pool_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Active rows no match refers to after the full run; they roll forward."""
    return Reconciliation(spark, folder).pool()


def transactions_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with each match naming it, its counterparty and partial reason."""
    return Reconciliation(spark, folder, payloads=False).status()


def pool_counts_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Pool size per side after the full run."""
    return pool_counts(Reconciliation(spark, folder, payloads=False).pool())


def optimal_assignment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """A largest one-to-one pairing under the exact trade rule against sheet confirmations."""
    rec = Reconciliation(spark, folder, payloads=False)
    pool = matching_view(unmatched_pool(rec.store, None))
    cells, cell, _ = pass_cells(pool, PAIRING_PASSES[1])
    return maximum_pairs(cells, cell)
