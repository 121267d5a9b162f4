"""Report and search views over one reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import decisions as D
from ledgermatch.plans import reports as R
from ledgermatch.plans import search as S
from ledgermatch.plans.context import Reconciliation
from ledgermatch.plans.decision_queries import DEFAULT_TODAY
from ledgermatch.operators.pool import with_status
from ledgermatch.schema import AUTO_MATCHED, PARTIAL
from ledgermatch.session import work_path
from ledgermatch.sources.store import all_rejects

# Default month of the registered monthly views.
DEFAULT_YEAR = 2026
DEFAULT_MONTH = 3


def monthly_status_summary(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Active rows settling in the month, counted by match status and source."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.status_summary(rec.store, rec.matches, year, month)


def monthly_top_deviations(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """The five ISINs with the largest summed quantity deviation in the month."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.top_deviations(rec.store, rec.matches, year, month)


def monthly_auto_pairs(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Automatic matches whose internal row settles in the month, with both sides."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.pair_detail(rec.store, rec.matches, AUTO_MATCHED, year, month)


def monthly_partial_pairs(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Partial matches and split flags whose internal row settles in the month."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.pair_detail(rec.store, rec.matches, PARTIAL, year, month)


def monthly_unmatched(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Pool rows settling in the month, for follow-up."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.unmatched_detail(rec.store, rec.matches, year, month)


def monthly_report_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five reports for every settlement month; return rows per (year, month, report)."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.write_month_reports(rec.store, rec.matches, target or work_path(spark, "monthly-reports"))


def monthly_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status-by-source counts for every settlement month."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.status_history(rec.store, rec.matches)


def isin_deviation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Deviation per ISIN and settlement month over all matches."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.deviation_history(rec.store, rec.matches)


def net_position_by_isin(spark: SparkSession, folder: str) -> DataFrame:
    """Net signed quantity per ISIN and side over active rows."""
    return R.net_positions(Reconciliation(spark, folder, payloads=False).store)


def transaction_search(spark: SparkSession, folder: str, limit: int | None = None, **filters) -> DataFrame:
    """Filtered search over active rows with their status, newest trade date first.

    ``limit`` keeps only the first rows of the ordered result (a page of a
    screen); by default every matching row is returned.
    """
    status = Reconciliation(spark, folder, payloads=False).status().where(F.col("is_active"))
    rows = S.newest_first(S.filter_status(status, **filters))
    return rows.limit(limit) if limit else rows


def review_queue(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Active rows still unmatched or only partially matched; ``limit`` keeps the first page."""
    rows = S.review_queue(Reconciliation(spark, folder, payloads=False).status())
    return rows.limit(limit) if limit else rows


def archived_search(spark: SparkSession, folder: str, today: date = DEFAULT_TODAY, **filters) -> DataFrame:
    """The filtered search over active and archived rows after archiving on ``today``."""
    rec = Reconciliation(spark, folder, payloads=False)
    version = D.archived_store(rec.store, rec.matches, today)
    status = with_status(version, rec.matches)
    rows = S.newest_first(S.filter_status(status, **filters))
    return rows.select(
        "transaction_id", "source", "side", "isin", "transaction_type", "trade_date", "is_active", "match_status"
    )


def reference_search(spark: SparkSession, folder: str, text: str = "0001") -> DataFrame:
    """Rows, archived ones included, whose native reference contains ``text`` literally."""
    rec = Reconciliation(spark, folder, payloads=False)
    return S.reference_search(rec.store, rec.status(), text)


def status_lookup_by_id(spark: SparkSession, folder: str, ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Status rows for a batch of ids; by default every id a manual decision refers to."""
    rec = Reconciliation(spark, folder, payloads=False)
    if ids is None:
        resolved = D.resolve_decisions(rec.tables.match_decisions, rec.store)
        ids = resolved.select(F.col("internal_id").alias("transaction_id")).union(
            resolved.select(F.col("external_id").alias("transaction_id"))
        ).where(F.col("transaction_id").isNotNull())
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "transaction_id string")
    rows = S.lookup_ids(rec.status(), ids)
    return rows.select(
        "transaction_id", "source", "side", "match_status", "counterparty_id", "partial_reason", "is_active"
    )


def reject_log_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Feed and unknown-type rejects with the arrival time of their source row, newest first."""
    rejects = all_rejects(Reconciliation(spark, folder, payloads=False).tables)
    return rejects.select("source", "source_file", "line_number", "reason", "received_at").orderBy(
        F.col("received_at").desc(), F.col("source_file").asc(), F.col("line_number").asc()
    )


def pool_ageing(spark: SparkSession, folder: str, today: date = DEFAULT_TODAY) -> DataFrame:
    """Unmatched pool rows per side and age bucket (days from trade date to ``today``).

    Buckets: '0-30', '31-90', '91-180', '181+' and 'no trade date'; rows in
    '181+' are the ones archiving would take.
    """
    return R.pool_age_buckets(Reconciliation(spark, folder, payloads=False).pool(), today)


def institution_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per institution key and side: active rows, rows some match names, and the matched share."""
    rec = Reconciliation(spark, folder, payloads=False)
    return R.match_rates(rec.store, rec.matches)
