"""Fixed-width feed parsing on lines built in the test.

All codes, ISINs, references and names below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgermatch.sources.feed import LAYOUT, extract_fields, feed_rejects, normalise_feed

RECEIVED = dt.datetime(2026, 4, 24, 12, 0)


def line(length=800, record="40", **fields) -> str:
    """An 800-character trade line with the given raw field texts at their offsets."""
    values = {
        "type_code": "10",
        "isin": "XS7700000021",
        "tx_ref": "00000000000000001234",
        "alt_ref": "REF-77",
        "portfolio_code": "9001",
        "trade_date": "2025-09-10",
        "settlement_date": "2025-09-12",
        "gross_amount": "00000000005000000",
        "net_amount": "00000000004000000",
        "quantity": "00000000100000000",
        "settlement_amount": "00000000005000000",
    }
    values.update(fields)
    chars = [" "] * max(length, 800)
    chars[11:13] = record
    for name, (offset, size) in LAYOUT.items():
        text = values[name].ljust(size)[:size]
        chars[offset : offset + size] = text
    return "".join(chars)[:length]


@pytest.fixture(scope="module")
def dims(spark):
    types = spark.createDataFrame(
        [("agentfeed", "10", "Subscription", 1), ("agentfeed", "20", "Redemption", -1)],
        "source string, native_type string, canonical_type string, sign int",
    )
    aliases = spark.createDataFrame(
        [("code", "9001", "test_key"), ("name", "TEST BANK", "test_key")],
        "alias_kind string, alias_value string, institution_key string",
    )
    institutions = spark.createDataFrame([("test_key", "Test Bank")], "institution_key string, display_name string")
    return types, aliases, institutions


def feed(spark, lines):
    rows = [("feed_test.txt", n + 1, text, RECEIVED) for n, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


def parse(spark, dims, lines):
    types, aliases, institutions = dims
    return {r["native_reference"]: r for r in normalise_feed(feed(spark, lines), types, aliases, institutions).collect()}


def test_plain_line(spark, dims):
    got = parse(spark, dims, [line()])
    r = got["1234"]
    assert r["quantity"] == Decimal("100.000000") and r["amount"] == Decimal("50000.00")
    assert r["institution"] == "Test Bank" and r["institution_key"] == "test_key"
    assert r["transaction_type"] == "Subscription" and r["currency"] == "NOK"
    assert r["trade_date"] == dt.date(2025, 9, 10) and r["settlement_date"] == dt.date(2025, 9, 12)
    assert r["transaction_id"].startswith("agentfeed_") and len(r["transaction_id"]) == len("agentfeed_") + 24


def test_skipped_lines_give_nothing(spark, dims):
    lines = [line(length=580), line(record="10"), line(type_code="99"), line(type_code="00")]
    assert parse(spark, dims, lines) == {}
    types, aliases, _ = dims
    assert feed_rejects(feed(spark, lines), types, aliases).count() == 0


def test_carriage_return_and_character_offsets(spark, dims):
    text = line(alt_ref="ÆØÅ�") + "\r"
    fields = extract_fields(feed(spark, [text])).collect()[0]
    assert fields["alt_ref"] == "ÆØÅ�".ljust(13) and fields["type_code"] == "10"
    assert "1234" in parse(spark, dims, [text])


def test_rejects_check_isin_first(spark, dims):
    types, aliases, _ = dims
    lines = [line(isin="1X0010662836", portfolio_code="0000"), line(portfolio_code=" 777"), line(isin="   ")]
    reasons = sorted(r["reason"] for r in feed_rejects(feed(spark, lines), types, aliases).collect())
    assert reasons == ["invalid ISIN: '            '", "invalid ISIN: '1X0010662836'", "unknown portfolio code: '777'"]
    assert parse(spark, dims, lines) == {}


def test_numbers_and_dates(spark, dims):
    lines = [
        line(tx_ref="0000000000000000000A", settlement_amount="00000000000000000", net_amount="00000000000012345"),
        line(tx_ref="00000000000000000000", quantity="-0000000001500000", type_code="20"),
        line(tx_ref="B2", quantity="0000000012.500000", trade_date="2026-02-30", settlement_date="  2026-05-01"),
        line(tx_ref="C3", quantity="                 ", trade_date="26-04-24"),
    ]
    got = parse(spark, dims, lines)
    assert got["0000000000000000000A"]["amount"] == Decimal("123.45")
    assert got["0"]["quantity"] == Decimal("1.500000")
    assert got["B2"]["quantity"] == Decimal("0") and got["B2"]["trade_date"] is None
    assert got["B2"]["settlement_date"] is None
    assert got["C3"]["quantity"] == Decimal("0") and got["C3"]["trade_date"] is None


def test_overrides_take_precedence_when_asked(spark, dims):
    types, aliases, institutions = dims
    overrides = spark.createDataFrame(
        [
            (1, "code", "7777", "test_key", "Override Name", "u1", RECEIVED, None),
            (2, "code", "9001", "other_key", "", "u1", RECEIVED, None),
        ],
        "override_id bigint, lookup_kind string, lookup_value string, canonical_key string, display_name string, "
        "added_by string, added_at timestamp, is_delete boolean",
    )
    lines = [line(tx_ref="A1", portfolio_code="7777"), line(tx_ref="B2")]
    plain = {r["native_reference"]: r for r in normalise_feed(feed(spark, lines), types, aliases, institutions).collect()}
    assert set(plain) == {"B2"} and plain["B2"]["institution_key"] == "test_key"
    layered = {
        r["native_reference"]: r
        for r in normalise_feed(feed(spark, lines), types, aliases, institutions, overrides).collect()
    }
    assert layered["A1"]["institution_key"] == "test_key" and layered["A1"]["institution"] == "Override Name"
    assert layered["B2"]["institution_key"] == "other_key" and layered["B2"]["institution"] == "other_key"
