"""Fixed-width text feed -> canonical external rows and reject rows.

A feed line is parsed with column expressions only: the layout below is a set
of ``substring`` calls in one projection, so the scan stays splittable and the
whole parse runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.ids import stable_transaction_id
from ledgermatch.functions.numbers import iso_date, scaled_integer
from ledgermatch.functions.text import clean_reference
from ledgermatch.operators.dims import aliases, display_names, type_map
from ledgermatch.schema import AMOUNT, EXTERNAL, FEED, QUANTITY, REQUIRED_COLUMNS
from ledgermatch.sources.tables import assert_columns

# Record type of a trade line and the shortest line that carries all fields.
TRADE_RECORD = "40"
MIN_LINE_LENGTH = 581
RECORD_TYPE_OFFSET = 11

# Field layout of a trade line: name -> (0-based character offset, length).
LAYOUT = {
    "type_code": (56, 2),
    "isin": (60, 12),
    "tx_ref": (119, 20),
    "alt_ref": (139, 13),
    "portfolio_code": (152, 4),
    "trade_date": (323, 10),
    "settlement_date": (363, 10),
    "gross_amount": (373, 17),
    "net_amount": (390, 17),
    "quantity": (407, 17),
    "settlement_amount": (563, 17),
}
FIELD_NAMES = list(LAYOUT)


def _field(line, name: str):
    offset, length = LAYOUT[name]
    return F.substring(line, offset + 1, length)


def trade_lines(feed_lines: DataFrame) -> DataFrame:
    """Trade record lines with one trailing carriage return removed.

    Keeps lines of at least 581 characters with '40' at offset 11; header,
    trailer and short lines drop out.  Adds ``clean_line``.
    """
    rows = assert_columns(feed_lines, REQUIRED_COLUMNS["feed_lines"], "feed_lines")
    clean = F.regexp_replace(F.col("line"), r"\r\z", "")
    rows = rows.withColumn("clean_line", clean)
    return rows.where(
        (F.length("clean_line") >= MIN_LINE_LENGTH)
        & (F.substring("clean_line", RECORD_TYPE_OFFSET + 1, 2) == TRADE_RECORD)
    )


def extract_fields(feed_lines: DataFrame) -> DataFrame:
    """Every trade line with its fields sliced as raw, untrimmed text."""
    lines = trade_lines(feed_lines)
    extra = [c for c in ("received_at",) if c in lines.columns]
    return lines.select(
        "file_name",
        "line_no",
        *extra,
        "clean_line",
        *[_field(F.col("clean_line"), n).alias(n) for n in FIELD_NAMES],
    )


def checked_lines(
    feed_lines: DataFrame,
    type_mappings: DataFrame,
    institution_aliases: DataFrame,
    institution_overrides: DataFrame | None = None,
) -> DataFrame:
    """Known-code trade lines with parsed fields and an error column (null when bookable)."""
    fields = extract_fields(feed_lines)
    types = type_map(type_mappings, FEED)
    known = fields.join(types, fields["type_code"] == types["native_type"], "inner")
    codes = aliases(institution_aliases, "code", institution_overrides)
    known = known.withColumn("_code", F.trim(F.col("portfolio_code")))
    known = known.join(codes, known["_code"] == codes["alias_value"], "left")
    isin = F.trim(F.col("isin"))
    isin_ok = F.coalesce(isin.rlike(r"(?s)\A\p{L}{2}.{10}\z"), F.lit(False))
    error = (
        F.when(~isin_ok, F.concat(F.lit("invalid ISIN: '"), F.col("isin"), F.lit("'")))
        .when(F.col("institution_key").isNull(), F.concat(F.lit("unknown portfolio code: '"), F.col("_code"), F.lit("'")))
    )
    return known.withColumn("error", error)


def feed_rejects(feed_lines: DataFrame, type_mappings: DataFrame, institution_aliases: DataFrame) -> DataFrame:
    """Trade lines of a known code that cannot be booked, with line number and reason."""
    checked = checked_lines(feed_lines, type_mappings, institution_aliases)
    return checked.where(F.col("error").isNotNull()).select(
        F.lit(FEED).alias("source"),
        F.col("file_name").alias("source_file"),
        F.col("line_no").cast("int").alias("line_number"),
        F.col("clean_line").alias("raw_line"),
        F.col("error").alias("reason"),
        *[c for c in ("received_at",) if c in checked.columns],
    )


def feed_payload():
    return F.to_json(
        F.struct(
            F.col("file_name").alias("SourceFile"),
            F.col("line_no").alias("Line"),
            *[F.col(n).alias(n) for n in FIELD_NAMES],
        ),
        {"ignoreNullFields": "false"},
    )


def normalise_feed(
    feed_lines: DataFrame,
    type_mappings: DataFrame,
    institution_aliases: DataFrame,
    institutions: DataFrame,
    institution_overrides: DataFrame | None = None,
) -> DataFrame:
    """Canonical rows of the bookable feed lines, with provenance columns.

    With ``institution_overrides`` the user overrides take precedence over the
    built-in code dictionary, and an override's display name over the
    institution's.
    """
    checked = checked_lines(feed_lines, type_mappings, institution_aliases, institution_overrides)
    checked = checked.where(F.col("error").isNull())
    checked = checked.join(display_names(institutions), "institution_key", "left")
    value = scaled_integer(F.col("quantity"), 1_000_000, 6)
    settlement = scaled_integer(F.col("settlement_amount"), 100, 2)
    net = scaled_integer(F.col("net_amount"), 100, 2)
    amount = F.when(settlement == 0, net).otherwise(settlement)
    out = checked.select(
        F.lit(FEED).alias("source"),
        F.lit(EXTERNAL).alias("side"),
        F.trim(F.col("isin")).alias("isin"),
        F.coalesce(F.col("override_display"), F.col("display_name"), F.col("institution_key"), F.lit("")).alias(
            "institution"
        ),
        F.col("institution_key"),
        F.col("canonical_type").alias("transaction_type"),
        (value * F.col("sign")).cast(QUANTITY).alias("quantity"),
        amount.cast(AMOUNT).alias("amount"),
        iso_date(F.col("trade_date")).alias("trade_date"),
        iso_date(F.col("settlement_date")).alias("settlement_date"),
        F.lit("NOK").alias("currency"),
        clean_reference(F.col("tx_ref")).alias("native_reference"),
        feed_payload().alias("raw_payload"),
        F.col("received_at").alias("ingested_at"),
        F.lit(True).alias("is_active"),
        F.col("type_code").alias("native_type"),
        F.col("file_name").alias("source_file"),
        F.col("line_no").alias("row_no"),
        F.col("received_at"),
    )
    return out.withColumn(
        "transaction_id",
        stable_transaction_id(
            F.col("source"),
            F.col("native_reference"),
            F.col("isin"),
            F.col("quantity"),
            F.col("trade_date"),
            F.col("native_type"),
        ),
    )
