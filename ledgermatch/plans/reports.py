"""Monthly reports and position views over the store and the match table.

Every report is a DataFrame; the monthly job computes all months at once
(grouping by year and month, never looping over months on the driver) and
writes each report partitioned by year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.pool import match_sides, referenced_ids, unmatched_pool
from ledgermatch.schema import AUTO_MATCHED, PARTIAL, TOTAL, UNMATCHED
from ledgermatch.session import cut_lineage

PAIR_COLUMNS = [
    "internal_id",
    "external_id",
    "partial_reason",
    "internal_source",
    "transaction_type",
    "isin",
    "institution",
    "internal_qty",
    "external_qty",
    "internal_trade_date",
    "external_trade_date",
    "internal_settlement_date",
    "external_source",
    "deviation_qty",
    "matched_by",
    "reason",
]
UNMATCHED_COLUMNS = [
    "transaction_id",
    "source",
    "side",
    "transaction_type",
    "isin",
    "institution",
    "quantity",
    "trade_date",
    "settlement_date",
    "native_reference",
    "ingested_at",
]


def month_window(col, year: int, month: int):
    """``col`` within the calendar month, both ends inclusive."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return col.between(first, F.last_day(first))


def with_month(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("year", F.year(col).cast("int")).withColumn("month", F.month(col).cast("int"))


def status_rows(store: DataFrame, matches: DataFrame) -> DataFrame:
    """Active store rows with a settlement date, each joined to every match naming it."""
    active = store.where(F.col("is_active") & F.col("settlement_date").isNotNull())
    joined = active.join(match_sides(matches), "transaction_id", "left")
    return joined.withColumn("status", F.coalesce(F.col("match_status"), F.lit(UNMATCHED)))


def status_history(store: DataFrame, matches: DataFrame) -> DataFrame:
    """Counts by (year, month of settlement, status, source)."""
    rows = with_month(status_rows(store, matches), "settlement_date")
    return rows.groupBy("year", "month", "status", "source").agg(F.count(F.lit(1)).alias("n"))


def status_summary(store: DataFrame, matches: DataFrame, year: int, month: int) -> DataFrame:
    """Counts by (status, source) of active rows settling in the month."""
    rows = status_rows(store, matches).where(month_window(F.col("settlement_date"), year, month))
    return rows.groupBy("status", "source").agg(F.count(F.lit(1)).alias("n"))


def match_pairs(store: DataFrame, matches: DataFrame) -> DataFrame:
    """Every match with its internal row (inner) and external row (left), in report columns."""
    internal = store.select(
        F.col("transaction_id").alias("internal_id"),
        F.col("source").alias("internal_source"),
        "transaction_type",
        "isin",
        "institution",
        F.col("quantity").alias("internal_qty"),
        F.col("trade_date").alias("internal_trade_date"),
        F.col("settlement_date").alias("internal_settlement_date"),
    )
    external = store.select(
        F.col("transaction_id").alias("external_id"),
        F.col("quantity").alias("external_qty"),
        F.col("trade_date").alias("external_trade_date"),
        F.col("source").alias("external_source"),
    )
    pairs = matches.join(internal, "internal_id").join(external, "external_id", "left")
    deviation = F.abs(
        F.coalesce(F.col("internal_qty"), F.lit(0).cast("decimal(20,6)"))
        - F.coalesce(F.col("external_qty"), F.lit(0).cast("decimal(20,6)"))
    )
    return pairs.withColumn("deviation_qty", deviation.cast("decimal(21,6)"))


def pair_detail(store: DataFrame, matches: DataFrame, status: str, year: int, month: int) -> DataFrame:
    """Matches of one status whose internal row settles in the month, ordered by isin then settlement."""
    pairs = match_pairs(store, matches.where(F.col("status") == status))
    pairs = pairs.where(month_window(F.col("internal_settlement_date"), year, month))
    return pairs.select(*PAIR_COLUMNS).orderBy(
        F.col("isin").asc_nulls_first(), F.col("internal_settlement_date").asc_nulls_first(), "internal_id"
    )


def deviation_history(store: DataFrame, matches: DataFrame) -> DataFrame:
    """Quantity deviation per (year, month of internal settlement, isin) over every match."""
    pairs = match_pairs(store, matches).where(F.col("internal_settlement_date").isNotNull())
    pairs = with_month(pairs, "internal_settlement_date")
    return pairs.groupBy("year", "month", "isin").agg(
        F.sum("deviation_qty").cast(TOTAL).alias("total_deviation"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("status") == PARTIAL).alias("partial_pairs"),
    )


def top_deviations(store: DataFrame, matches: DataFrame, year: int, month: int, k: int = 5) -> DataFrame:
    """The k ISINs with the largest summed deviation in the month; ties by isin ascending."""
    pairs = match_pairs(store, matches).where(month_window(F.col("internal_settlement_date"), year, month))
    totals = pairs.groupBy("isin").agg(
        F.sum("deviation_qty").cast(TOTAL).alias("total_deviation"), F.count(F.lit(1)).alias("n_pairs")
    )
    return totals.orderBy(F.col("total_deviation").desc(), F.col("isin").asc()).limit(k)


def unmatched_detail(store: DataFrame, matches: DataFrame, year: int, month: int) -> DataFrame:
    """Pool rows settling in the month, ordered by settlement date then isin."""
    pool = unmatched_pool(store, matches).where(month_window(F.col("settlement_date"), year, month))
    return pool.select(*UNMATCHED_COLUMNS).orderBy("settlement_date", "isin", "transaction_id")


def net_positions(store: DataFrame) -> DataFrame:
    """Net signed quantity and row count per (isin, side) over active rows."""
    return (
        store.where(F.col("is_active"))
        .groupBy("isin", "side")
        .agg(F.sum("quantity").cast(TOTAL).alias("net_quantity"), F.count(F.lit(1)).alias("rows"))
    )


REPORT_NAMES = (
    "monthly_status_summary",
    "monthly_top_deviations",
    "monthly_auto_pairs",
    "monthly_partial_pairs",
    "monthly_unmatched",
)


def all_month_reports(store: DataFrame, matches: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The five monthly reports for every month at once, each with year and month columns."""
    summary = status_history(store, matches)
    # Three reports read the match pairs; join them once.
    all_pairs = cut_lineage(match_pairs(store, matches))
    dev = all_pairs.where(F.col("internal_settlement_date").isNotNull())
    dev = with_month(dev, "internal_settlement_date")
    totals = dev.groupBy("year", "month", "isin").agg(
        F.sum("deviation_qty").cast(TOTAL).alias("total_deviation"), F.count(F.lit(1)).alias("n_pairs")
    )
    rank = Window.partitionBy("year", "month").orderBy(F.col("total_deviation").desc(), F.col("isin").asc())
    top = totals.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k).drop("_rank")
    pairs = with_month(all_pairs, "internal_settlement_date").where(F.col("year").isNotNull())
    auto = pairs.where(F.col("status") == AUTO_MATCHED).select("year", "month", *PAIR_COLUMNS)
    partial = pairs.where(F.col("status") == PARTIAL).select("year", "month", *PAIR_COLUMNS)
    pool = unmatched_pool(store, matches).where(F.col("settlement_date").isNotNull())
    unmatched = with_month(pool, "settlement_date").select("year", "month", *UNMATCHED_COLUMNS)
    return dict(zip(REPORT_NAMES, (summary, top, auto, partial, unmatched)))


def report_months(store: DataFrame) -> DataFrame:
    """(year, month) of every settlement date of an active store row."""
    active = store.where(F.col("is_active") & F.col("settlement_date").isNotNull())
    return with_month(active, "settlement_date").select("year", "month").distinct()


def write_month_reports(store: DataFrame, matches: DataFrame, path: str) -> DataFrame:
    """Write the five reports partitioned by year and month; return row counts per (year, month, report).

    A run covers all months, so each report is replaced as a whole: a month that
    no longer has rows leaves none behind.  The counts are read back from what
    was written, and months without rows count 0.
    """
    months = report_months(store)
    counts = None
    for name, df in all_month_reports(store, matches).items():
        target = f"{path.rstrip('/')}/{name}"
        # Rows of a month meet in few tasks, or each task would write a file of its own for every month.
        df.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month").parquet(
            target
        )
        written = df.sparkSession.read.schema(df.schema).parquet(target).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
        per = months.join(written, ["year", "month"], "left").select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            F.lit(name).alias("report"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
        counts = per if counts is None else counts.unionByName(per)
    return counts


AGE_BUCKETS = ((30, "0-30"), (90, "31-90"), (180, "91-180"))


def pool_age_buckets(pool: DataFrame, today) -> DataFrame:
    """Pool rows counted per side and age bucket of their trade date at ``today``."""
    age = F.datediff(F.lit(today).cast("date"), F.col("trade_date"))
    bucket = F.when(F.col("trade_date").isNull(), F.lit("no trade date"))
    for limit, name in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("181+"))
    return pool.groupBy("side", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.abs("quantity")).cast(TOTAL).alias("gross_quantity")
    )


def match_rates(store: DataFrame, matches: DataFrame) -> DataFrame:
    """Active rows per (institution_key, side), how many some match names, and the share."""
    named = referenced_ids(matches).withColumn("_named", F.lit(True))
    rows = store.where(F.col("is_active")).join(named, "transaction_id", "left")
    out = rows.groupBy("institution_key", "side").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_named").alias("matched")
    )
    return out.withColumn("matched_share", F.round(F.col("matched") / F.col("rows"), 4))
