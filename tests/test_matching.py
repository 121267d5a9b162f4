"""Matching passes: literal rule checks on small built rows and on the landed tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import brute_force
import pytest
from pyspark.sql import functions as F

from ledgermatch.operators.matching import matching_view, run_passes
from ledgermatch.operators.pool import pool_counts, unmatched_pool, with_status
from ledgermatch.schema import CANONICAL_SCHEMA

D0 = dt.date(2025, 9, 10)

#: What a plain trade looks like in the store; a case names only what it is about.  All values are made up.
PLAIN = {
    "source": "brokersheet", "side": "external", "isin": "XS7700000013", "institution": "HARBOUR", "institution_key": "harbour",
    "transaction_type": "Subscription", "quantity": "100", "amount": "12.50", "trade_date": D0,
    "currency": "NOK", "raw_payload": "{}", "ingested_at": dt.datetime(2025, 9, 12, 7, 30), "is_active": True,
}
SHORT = {"key": "institution_key", "ttype": "transaction_type", "qty": "quantity", "trade": "trade_date", "settle": "settlement_date",
         "active": "is_active", "ingested": "ingested_at"}


def row(tid, side="internal", domain="External", **given):
    """A stored row as a tuple in schema order."""
    values = PLAIN | {"side": side} | {SHORT.get(name, name): value for name, value in given.items()}
    if side == "internal":
        values["source"] = given.get("source", "fundledger")
        values["raw_payload"] = json.dumps({"TradeDomain": domain, "TransactionType": values["transaction_type"]})
    values.setdefault("settlement_date", values["trade_date"])
    for name in ("quantity", "amount"):
        values[name] = Decimal(values[name])
    return tuple(values.get(name, tid) for name in CANONICAL_SCHEMA.fieldNames())


def run(spark, rows, passes=(1, 2, 3, 4, 5, 6, 7)):
    store = spark.createDataFrame(rows, CANONICAL_SCHEMA)
    result = run_passes(matching_view(unmatched_pool(store, None)), passes=passes)
    got = {r["internal_id"]: (r["external_id"], r["status"], r["partial_reason"]) for r in result.matches().collect()}
    return store, result, got


@pytest.mark.parametrize(
    "ext_qty, matched",
    [("100.00005", True), ("100.0001", True), ("99.9999", True), ("100.0002", False), ("100.00011", False)],
)
def test_tolerance_is_inclusive_and_exact(spark, ext_qty, matched):
    _, _, got = run(spark, [row("g1"), row("o1", side="external", qty=ext_qty)])
    if matched:
        assert got["g1"] == ("o1", "auto_matched", None)
    else:
        assert "g1" not in got or got["g1"][1] != "auto_matched"


def test_quantity_difference_is_never_partial(spark):
    _, _, got = run(spark, [row("g1"), row("o1", side="external", qty="101")])
    assert got == {}


def test_type_mismatch_never_matches(spark):
    _, _, got = run(spark, [row("g1"), row("o1", side="external", ttype="Redemption")])
    assert got == {}


def test_institution_and_date_partials(spark):
    rows = [
        row("g1"), row("o1", side="external", key="k2"),
        row("g2", isin="NO2"), row("o2", side="external", isin="NO2", trade=D0 + dt.timedelta(days=3)),
        row("g3", isin="NO3", key=None), row("o3", side="external", isin="NO3"),
    ]
    _, _, got = run(spark, rows)
    assert got["g1"] == ("o1", "partial", "institution_diff")
    assert got["g2"] == ("o2", "partial", "date_diff")
    assert got["g3"] == ("o3", "partial", "institution_diff")


@pytest.mark.parametrize("days, matched", [(0, True), (30, True), (31, False), (-30, True)])
def test_transfer_settlement_window(spark, days, matched):
    ttype = "Transfer (Subscription)"
    rows = [
        row("g1", ttype=ttype),
        row("o1", side="external", ttype=ttype, settle=D0 + dt.timedelta(days=days)),
    ]
    _, _, got = run(spark, rows)
    assert (got.get("g1", (None, None))[1] == "auto_matched") == matched


def test_feed_needs_eligible_internal(spark):
    rows = [
        row("g1", domain="Internal"), row("a1", side="external", source="agentfeed"),
        row("g2", isin="NO2", domain="Between Alliance Banks"), row("a2", side="external", source="agentfeed", isin="NO2"),
    ]
    _, _, got = run(spark, rows)
    assert got["g2"] == ("a2", "auto_matched", None)
    # Same keys and date: no partial pass applies either, so g1 stays unmatched.
    assert "g1" not in got


def test_one_to_one_by_smallest_ids(spark):
    rows = [row("g2"), row("g1"), row("g3"), row("o2", side="external"), row("o1", side="external")]
    _, _, got = run(spark, rows)
    assert got["g1"][0] == "o1" and got["g2"][0] == "o2" and "g3" not in got


def test_split_flags_count_same_sign_externals(spark):
    ttype = "Transfer (Redemption)"
    rows = [
        row("g1", ttype=ttype, qty="-100"),
        row("o1", side="external", ttype=ttype, qty="-40"),
        row("o2", side="external", ttype=ttype, qty="-60", source="agentfeed"),
        row("o3", side="external", ttype=ttype, qty="60"),
    ]
    _, _, got = run(spark, rows)
    assert got["g1"] == (None, "partial", "transfer_split_candidate")


def test_rerun_adds_nothing_and_pool_rolls_forward(spark):
    rows = [row("g1"), row("o1", side="external"), row("g2", isin="NO9")]
    store, result, got = run(spark, rows)
    matches = result.matches()
    again = run_passes(matching_view(unmatched_pool(store, matches)))
    assert again.matches().count() == 0
    later = spark.createDataFrame([row("o9", side="external", isin="NO9")], CANONICAL_SCHEMA)
    grown = store.unionByName(later)
    rolled = run_passes(matching_view(unmatched_pool(grown, matches))).matches().collect()
    assert [(r["internal_id"], r["external_id"]) for r in rolled] == [("g2", "o9")]


def test_pool_and_status_views(spark):
    rows = [row("g1"), row("o1", side="external"), row("g2", isin="NO9"), row("x1", isin="NO8", active=False)]
    store, result, _ = run(spark, rows)
    pool = {r["transaction_id"] for r in unmatched_pool(store, result.matches()).collect()}
    assert pool == {"g2"}
    counts = {r["side"]: r["n"] for r in pool_counts(unmatched_pool(store, result.matches())).collect()}
    assert counts == {"internal": 1, "external": 0}
    status = {r["transaction_id"]: r["match_status"] for r in with_status(store, result.matches()).collect()}
    assert status == {"g1": "auto_matched", "o1": "auto_matched", "g2": "unmatched", "x1": "unmatched"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_passes_equal_literal_rules_on_landed_tables(reconciliation, request, which):
    rec = reconciliation(request.getfixturevalue(which))
    expected = brute_force.full_run([r.asDict() for r in rec.store.collect()])
    for number, result in rec.run.results.items():
        got = sorted((r["internal_id"], r["external_id"]) for r in result.pairs().collect())
        assert got == expected[number], number


def test_candidate_counts_equal_literal_rules(reconciliation, small):
    rec = reconciliation(small)
    expected = brute_force.candidate_counts([r.asDict() for r in rec.store.collect()])
    counts = {r["pass"]: (r["candidates"], r["pairs"]) for r in rec.run.counts().collect()}
    assert counts == expected


def test_matches_have_one_row_per_internal(reconciliation, small):
    matches = reconciliation(small).matches
    assert matches.count() == matches.select("internal_id").distinct().count()
    pairs = matches.where(F.col("external_id").isNotNull())
    assert pairs.count() == pairs.select("external_id").distinct().count()


def test_distributed_zip_equals_literal_rules(reconciliation, small):
    """Complete cells zipped by distributed ranks, and others resolved in slices of one row, give the same pairs."""
    rec = reconciliation(small)
    expected = brute_force.full_run([r.asDict() for r in rec.store.collect()])
    result = run_passes(matching_view(unmatched_pool(rec.store, None)), large_cell_rows=0)
    for number, outcome in result.results.items():
        got = sorted((r["internal_id"], r["external_id"]) for r in outcome.pairs().collect())
        assert got == expected[number], number
