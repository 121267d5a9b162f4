"""Search and lookup views over the status view."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import PARTIAL, UNMATCHED


def _given(value) -> bool:
    return value is not None and value != ""


def filter_status(
    status: DataFrame,
    from_date: date | str | None = None,
    to_date: date | str | None = None,
    isin: str | None = None,
    institution_key: str | None = None,
    transaction_type: str | None = None,
    source: str | None = None,
    side: str | None = None,
    match_status: str | None = None,
) -> DataFrame:
    """Apply the optional search filters; an absent or empty filter is ignored.

    The ISIN filter is a literal prefix of the upper-cased parameter, so '%'
    and '_' are ordinary characters.  Null trade dates fail either date bound.
    """
    out = status
    if _given(from_date):
        out = out.where(F.col("trade_date") >= F.lit(from_date).cast("date"))
    if _given(to_date):
        out = out.where(F.col("trade_date") <= F.lit(to_date).cast("date"))
    if _given(isin):
        out = out.where(F.col("isin").startswith(isin.upper()))
    for name, value in (
        ("institution_key", institution_key),
        ("transaction_type", transaction_type),
        ("source", source),
        ("side", side),
        ("match_status", match_status),
    ):
        if _given(value):
            out = out.where(F.col(name) == F.lit(value))
    return out


def newest_first(df: DataFrame) -> DataFrame:
    """Order by trade date descending with nulls last, then transaction id."""
    return df.orderBy(F.col("trade_date").desc_nulls_last(), F.col("transaction_id").asc())


def review_queue(status: DataFrame) -> DataFrame:
    """Active rows still unmatched or only partially matched."""
    rows = status.where(F.col("is_active") & F.col("match_status").isin(UNMATCHED, PARTIAL))
    return newest_first(rows)


def reference_search(store: DataFrame, status: DataFrame, text: str) -> DataFrame:
    """Rows whose native reference contains ``text`` literally (case-sensitive, no pattern characters)."""
    if not text:
        raise ValueError("search text must not be empty")
    hits = store.where(F.col("native_reference").contains(F.lit(text))).select("transaction_id", "native_reference")
    return status.join(hits, "transaction_id").select(
        "transaction_id", "source", "side", "native_reference", "trade_date", "match_status"
    )


def lookup_ids(status: DataFrame, ids: DataFrame) -> DataFrame:
    """Status rows whose id is in ``ids`` (a one-column frame of transaction_id; repeats allowed)."""
    return status.join(ids.select("transaction_id").distinct(), "transaction_id", "left_semi")
