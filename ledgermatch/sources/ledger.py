"""Internal ledger export -> canonical internal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.ids import stable_transaction_id
from ledgermatch.functions.numbers import decimal_text, rounded_amount, signed_quantity
from ledgermatch.functions.text import default_currency, normalise_name
from ledgermatch.operators.dims import aliases, type_map
from ledgermatch.schema import INTERNAL, LEDGER, REQUIRED_COLUMNS
from ledgermatch.sources.canonical import with_canonical_types
from ledgermatch.sources.tables import assert_columns


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def ledger_payload(df: DataFrame):
    """The export row as a JSON object; dates as yyyy-MM-dd text, numbers as decimal text."""
    return F.to_json(
        F.struct(
            F.col("source_file").alias("SourceFile"),
            F.col("row_no").alias("Row"),
            F.col("isin").alias("ISIN"),
            F.col("institution_name").alias("InstitutionName"),
            F.date_format("nav_date", "yyyy-MM-dd").alias("NAV Date"),
            F.date_format("settlement_date", "yyyy-MM-dd").alias("Settlement Date"),
            decimal_text(F.col("settlement_amount")).alias("Settlement Amount"),
            F.col("settlement_currency").alias("SettlementCurrency"),
            F.col("transaction_type").alias("TransactionType"),
            F.col("trade_domain").alias("TradeDomain"),
            decimal_text(F.col("units")).alias("Units"),
            F.col("cancelled").alias("Cancelled"),
            F.col("cross_transaction_reference").alias("Cross Transaction Reference"),
            _optional(df, "transaction_reference").alias("Transaction Reference"),
        ),
        {"ignoreNullFields": "false"},
    )


def normalise_ledger(
    ledger_rows: DataFrame,
    type_mappings: DataFrame,
    institution_aliases: DataFrame,
    institution_overrides: DataFrame | None = None,
) -> DataFrame:
    """Canonical rows of the ledger export, with provenance columns.

    Cancelled rows are dropped (null counts as not cancelled); every other row
    gives one canonical row, repeats included.  Besides the canonical columns
    the result carries native_type, source_file, row_no and received_at, which
    the store uses to keep the earliest delivery of an id.  With
    ``institution_overrides`` the user overrides take precedence over the
    built-in name dictionary.
    """
    rows = assert_columns(ledger_rows, REQUIRED_COLUMNS["ledger_rows"], "ledger_rows")
    rows = rows.where(~F.coalesce(F.col("cancelled"), F.lit(False)))
    rows = rows.withColumn("_payload", ledger_payload(rows)).withColumn(
        "_reference",
        F.coalesce(F.col("cross_transaction_reference"), _optional(rows, "transaction_reference"), F.lit("")),
    )
    typed = with_canonical_types(rows, "transaction_type", type_map(type_mappings, LEDGER))
    names = aliases(institution_aliases, "name", institution_overrides).drop("override_display")
    typed = typed.withColumn("_institution", normalise_name(F.col("institution_name")))
    joined = typed.join(names, typed["_institution"] == names["alias_value"], "left")
    quantity = signed_quantity(F.col("units"), F.col("_sign"))
    isin = F.coalesce(F.trim(F.col("isin")), F.lit(""))
    out = joined.select(
        F.lit(LEDGER).alias("source"),
        F.lit(INTERNAL).alias("side"),
        isin.alias("isin"),
        F.col("_institution").alias("institution"),
        F.col("institution_key"),
        F.col("_canonical_type").alias("transaction_type"),
        quantity.alias("quantity"),
        rounded_amount(F.col("settlement_amount")).alias("amount"),
        F.col("nav_date").alias("trade_date"),
        F.col("settlement_date"),
        default_currency(F.col("settlement_currency")).alias("currency"),
        F.col("_reference").alias("native_reference"),
        F.col("_payload").alias("raw_payload"),
        F.col("received_at").alias("ingested_at"),
        F.lit(True).alias("is_active"),
        F.col("transaction_type").alias("native_type"),
        F.col("source_file"),
        F.col("row_no"),
        F.col("received_at"),
        F.col("trade_domain"),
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
