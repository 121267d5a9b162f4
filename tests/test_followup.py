"""Follow-up views on small rows written by hand; all ids, names and codes are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from test_feed import line
from ledgermatch.sources.landing import typed_export
from ledgermatch.sources.replay import bookable_rows, replay_outcomes

NOON = dt.datetime(2026, 2, 3, 12)


class Dictionaries:
    def __init__(self, spark):
        self.type_mappings = spark.createDataFrame(
            [("agentfeed", "10", "Subscription", 1)], "source string, native_type string, canonical_type string, sign int"
        )
        self.institution_aliases = spark.createDataFrame([], "alias_kind string, alias_value string, institution_key string")
        self.institutions = spark.createDataFrame([], "institution_key string, display_name string")
        self.institution_overrides = spark.createDataFrame(
            [(1, "code", "7X01", "bank", "", "ann", NOON, False)],
            "override_id long, lookup_kind string, lookup_value string, canonical_key string, display_name string,"
            " added_by string, added_at timestamp_ntz, is_delete boolean",
        )


def test_rejected_line_is_booked_once_its_code_resolves(spark):
    lines = [line(portfolio_code="7X01"), line(portfolio_code="7X02"), line(portfolio_code="7X01", isin="?")]
    rejects = spark.createDataFrame(
        [("agentfeed", "f", n, text, f"reason {n}", NOON) for n, text in enumerate(lines)] * 2
        + [("fundledger", "f", 9, None, "unknown type", NOON)],
        "source string, source_file string, line_number int, raw_line string, reason string, received_at timestamp_ntz",
    )
    booked = bookable_rows(rejects, Dictionaries(spark))
    got = sorted((r["line_number"], r["outcome"], r["institution_key"], r["reason"]) for r in replay_outcomes(rejects, booked).collect())
    assert got == [(0, "booked", "bank", None), (1, "rejected", None, "reason 1"), (2, "rejected", None, "reason 2")]


def test_text_exports_are_typed(spark):
    rows = spark.createDataFrame(
        [(" 2026-02-03 00:00:00 ", "1.5", "true"), ("2026-02-30", "", "maybe"), (None, None, None)],
        "nav_date string, units string, cancelled string",
    )
    assert [tuple(r) for r in typed_export(rows).collect()] == [
        (dt.date(2026, 2, 3), 1.5, True), (None, None, None), (None, None, None)
    ]
