"""Column expressions against plain-Python statements of the same rules (made-up inputs)."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.functions.ids import stable_transaction_id
from ledgermatch.functions.numbers import decimal_text, iso_date, scaled_integer, signed_quantity
from ledgermatch.functions.text import clean_reference, detect_source, is_blank, normalise_name


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_name_normalisation(spark):
    names = ["\ufeff fjordkasse\u00a0 \tkvitmo ", None, "sørvåg  asa", "A\u00a0\u00a0B"]
    assert one_column(spark, names, normalise_name) == ["FJORDKASSE KVITMO", "", "SØRVÅG ASA", "A B"]


def test_blank_and_reference_cleanup(spark):
    assert one_column(spark, [None, "", " \t", " ", "x"], is_blank) == [True, True, True, True, False]
    assert one_column(spark, ["000123", "0000", " 0A1 ", "7"], clean_reference) == ["123", "0", "0A1", "7"]


def test_scaled_integers_and_dates(spark):
    texts = ["00000000100000000", "-0000000001500000", "   ", "0012.5", "+0000000000000042", "1 2"]
    got = one_column(spark, texts, lambda c: scaled_integer(c, 1_000_000, 6))
    assert got == [Decimal("100"), Decimal("-1.5"), Decimal("0"), Decimal("0"), Decimal("0.000042"), Decimal("0")]
    dates = ["2026-04-24", " 2026-04-24xyz", "2026-02-30", "2026-4-24 ", None]
    assert one_column(spark, dates, iso_date) == [dt.date(2026, 4, 24), dt.date(2026, 4, 24), None, None, None]


def test_quantities_and_decimal_text(spark):
    df = spark.createDataFrame([(27.902, -1), (-29.1749, -1), (None, 1), (1.0000005, 1)], "u double, s int")
    got = [r[0] for r in df.select(signed_quantity(F.col("u"), F.col("s"))).collect()]
    assert got == [Decimal("-27.902000"), Decimal("-29.174900"), Decimal("0"), Decimal("1.000001")]
    texts = one_column(spark, [3886.61, 1550.0, 0.0, 17.6533], decimal_text, "double")
    assert texts == ["3886.61", "1550", "0", "17.6533"]


def test_stable_id_is_sha1_of_the_parts(spark):
    row = ("fundledger", "FT1", "NO1", Decimal("-27.902"), dt.date(2025, 1, 1), "Redemption")
    df = spark.createDataFrame([row], "s string, r string, i string, q decimal(20,6), d date, t string")
    got = df.select(
        stable_transaction_id(F.col("s"), F.col("r"), F.col("i"), F.col("q"), F.col("d"), F.col("t"))
    ).first()[0]
    text = "\u001f".join(["fundledger", "FT1", "NO1", "-27.902000", "2025-01-01", "Redemption"])
    assert got == "fundledger_" + hashlib.sha1(text.encode()).hexdigest()[:24]
    nulls = spark.createDataFrame([("agentfeed", None, "NO1", Decimal("0"), None, "10")], df.schema)
    got = nulls.select(
        stable_transaction_id(F.col("s"), F.col("r"), F.col("i"), F.col("q"), F.col("d"), F.col("t"))
    ).first()[0]
    text = "\u001f".join(["agentfeed", "", "NO1", "0.000000", "", "10"])
    assert got == "agentfeed_" + hashlib.sha1(text.encode()).hexdigest()[:24]


def test_source_detection(spark):
    names = ["AgentFeed_daily_1.TXT", "x_FundTransaction_2.xlsx", "Confirmations_3.Xlsx", "agentfeed_4.xlsx.bak", "notes.pdf"]
    assert one_column(spark, names, detect_source) == ["agentfeed", "fundledger", "brokersheet", None, None]


def test_schema_check_names_sorted_missing_columns(spark):
    import pytest

    from ledgermatch.schema import REQUIRED_COLUMNS
    from ledgermatch.sources.tables import assert_columns, schema_check

    df = spark.createDataFrame([("a",)], "file_name string")
    rows = {r["table_name"]: (list(r["missing"]), r["ok"]) for r in schema_check(spark, {"feed_lines": df}).collect()}
    assert rows == {"feed_lines": (["line", "line_no"], False)}
    with pytest.raises(ValueError, match=r"\['line', 'line_no'\]"):
        assert_columns(df, REQUIRED_COLUMNS["feed_lines"], "feed_lines")
