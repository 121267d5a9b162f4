"""Manual decisions, undo, archive, reports and searches on rows built in the test.

References, users and reasons are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from test_matching import row
from ledgermatch.operators.pool import unmatched_pool, with_status
from ledgermatch.plans import reports as R
from ledgermatch.plans import search as S
from ledgermatch.schema import CANONICAL_SCHEMA, MATCH_SCHEMA

T0 = dt.datetime(2026, 5, 1, 9, 0)
DECISION_SCHEMA = (
    "decision_id bigint, action string, internal_ref string, external_source string, external_ref string, "
    "user_id string, reason string, acted_at timestamp"
)


def store_of(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def test_monthly_reports_and_searches(spark):
    march = dt.date(2026, 3, 10)
    store = store_of(
        spark,
        [
            row("g1", trade=march, isin="NO1", qty="100"),
            row("o1", side="external", trade=march, isin="NO1", qty="100.0001", source="agentfeed"),
            row("g2", trade=march, isin="NO2", qty="5"), row("x9", trade=march, isin="NO%", active=False),
        ],
    )
    matches = spark.createDataFrame(
        [("m1", "g1", "o1", "auto_matched", None, None, None, None),
         ("m2", "g2", None, "partial", "transfer_split_candidate", None, None, "2 candidate external row(s); review for split")],
        MATCH_SCHEMA,
    )
    summary = {(r["status"], r["source"]): r["n"] for r in R.status_summary(store, matches, 2026, 3).collect()}
    assert summary == {("auto_matched", "fundledger"): 1, ("auto_matched", "agentfeed"): 1, ("partial", "fundledger"): 1}
    top = [(r["isin"], r["total_deviation"]) for r in R.top_deviations(store, matches, 2026, 3).collect()]
    assert top == [("NO2", Decimal("5.000000")), ("NO1", Decimal("0.000100"))]
    partial = R.pair_detail(store, matches, "partial", 2026, 3).collect()
    assert partial[0]["deviation_qty"] == Decimal("5.000000") and partial[0]["external_source"] is None
    status = with_status(store, matches)
    assert S.filter_status(status, isin="no%").count() == 1
    assert S.filter_status(status, isin="NO_").count() == 0
    found = S.reference_search(store, status, "g")
    assert {r["transaction_id"] for r in found.collect()} == {"g1", "g2"}
    queue = [r["transaction_id"] for r in S.review_queue(status).collect()]
    assert queue == ["g2"]


def test_pool_ageing_and_match_rates(spark):
    today = dt.date(2026, 6, 30)
    store = store_of(
        spark,
        [
            row("g1", key="k1", trade=dt.date(2026, 6, 20)), row("o1", side="external", key="k1", trade=dt.date(2026, 6, 20)),
            row("g2", key="k1", isin="NO2", trade=dt.date(2026, 5, 1)), row("g3", key="k1", isin="NO3", trade=dt.date(2025, 1, 1)),
            row("g4", key="k1", isin="NO4", trade=None),
        ],
    )
    matches = spark.createDataFrame([("m1", "g1", "o1", "auto_matched", None, None, None, None)], MATCH_SCHEMA)
    ages = {(r["side"], r["age_bucket"]): r["rows"] for r in R.pool_age_buckets(unmatched_pool(store, matches), today).collect()}
    assert ages == {("internal", "31-90"): 1, ("internal", "181+"): 1, ("internal", "no trade date"): 1}
    rates = {(r["institution_key"], r["side"]): (r["rows"], r["matched"]) for r in R.match_rates(store, matches).collect()}
    assert rates == {("k1", "internal"): (4, 1), ("k1", "external"): (1, 1)}
