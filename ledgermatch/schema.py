"""Canonical row shape, match table shape and matching constants."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

# Source names as they appear in the store and in the type dictionary.
LEDGER = "fundledger"
SHEET = "brokersheet"
FEED = "agentfeed"
INTERNAL = "internal"
EXTERNAL = "external"

# Canonical transaction types.
SUBSCRIPTION = "Subscription"
REDEMPTION = "Redemption"
TRANSFER_SUBSCRIPTION = "Transfer (Subscription)"
TRANSFER_REDEMPTION = "Transfer (Redemption)"
TRADE_TYPES = (SUBSCRIPTION, REDEMPTION)
TRANSFER_TYPES = (TRANSFER_SUBSCRIPTION, TRANSFER_REDEMPTION)

# Match statuses and partial reasons.
AUTO_MATCHED = "auto_matched"
MANUAL_MATCHED = "manual_matched"
PARTIAL = "partial"
KNOWN_UNMATCHABLE = "known_unmatchable"
UNMATCHED = "unmatched"
INSTITUTION_DIFF = "institution_diff"
DATE_DIFF = "date_diff"
SPLIT_CANDIDATE = "transfer_split_candidate"

QUANTITY = T.DecimalType(20, 6)
AMOUNT = T.DecimalType(20, 2)
TOTAL = T.DecimalType(38, 6)

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("side", T.StringType(), False),
        T.StructField("isin", T.StringType(), False),
        T.StructField("institution", T.StringType(), True),
        T.StructField("institution_key", T.StringType(), True),
        T.StructField("transaction_type", T.StringType(), False),
        T.StructField("quantity", QUANTITY, False),
        T.StructField("amount", AMOUNT, True),
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("settlement_date", T.DateType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("native_reference", T.StringType(), True),
        T.StructField("raw_payload", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("is_active", T.BooleanType(), False),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType(), False),
        T.StructField("internal_id", T.StringType(), False),
        T.StructField("external_id", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("partial_reason", T.StringType(), True),
        T.StructField("matched_at", T.TimestampType(), True),
        T.StructField("matched_by", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)
MATCH_COLUMNS = [f.name for f in MATCH_SCHEMA.fields]

# Required columns per landed source, checked before any row is read.
REQUIRED_COLUMNS = {
    "ledger_rows": (
        "isin",
        "institution_name",
        "nav_date",
        "settlement_date",
        "settlement_amount",
        "settlement_currency",
        "transaction_type",
        "trade_domain",
        "units",
        "cancelled",
        "cross_transaction_reference",
    ),
    "sheet_confirmations": ("type", "customer", "isin", "units", "amount", "price_date"),
    "feed_lines": ("file_name", "line_no", "line"),
}


@dataclass(frozen=True)
class Rules:
    """Matching constants read by every pass.

    quantity_tolerance is a Decimal so that the band test stays exact:
    |100.0 - 100.0001| <= 0.0001 holds in decimals and fails in doubles.
    """

    quantity_tolerance: Decimal = Decimal("0.0001")
    settlement_window_days: int = 30
    archive_after_days: int = 180
    # Trade domains (and one native type) that may match the text feed.
    feed_trade_domains: tuple[str, ...] = ("External", "Between Alliance Banks")
    feed_native_types: tuple[str, ...] = ("Distribution Cost",)

    @property
    def tolerance_micros(self) -> int:
        """The tolerance in millionths, the unit of the scale-6 quantity."""
        return int(self.quantity_tolerance * 1_000_000)


DEFAULT_RULES = Rules()
