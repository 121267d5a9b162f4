"""External sheet confirmations -> canonical external rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.ids import stable_transaction_id
from ledgermatch.functions.numbers import decimal_text, rounded_amount, signed_quantity
from ledgermatch.functions.text import default_currency, normalise_name
from ledgermatch.operators.dims import aliases, type_map
from ledgermatch.schema import EXTERNAL, REQUIRED_COLUMNS, SHEET
from ledgermatch.sources.canonical import with_canonical_types
from ledgermatch.sources.tables import assert_columns


def _optional(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def sheet_payload(df: DataFrame):
    """The confirmation row as a JSON object; dates as text, numbers as decimal text."""
    return F.to_json(
        F.struct(
            F.col("source_file").alias("SourceFile"),
            F.col("row_no").alias("Row"),
            F.col("type").alias("Type"),
            F.col("customer").alias("Customer"),
            F.col("isin").alias("ISIN"),
            decimal_text(F.col("units")).alias("Units"),
            decimal_text(F.col("amount")).alias("Amount"),
            _optional(df, "currency").alias("Currency"),
            F.date_format("price_date", "yyyy-MM-dd").alias("PriceDate"),
            _optional(df, "transaction_ref").alias("TransactionRef"),
        ),
        {"ignoreNullFields": "false"},
    )


def normalise_sheet(
    sheet_confirmations: DataFrame,
    type_mappings: DataFrame,
    institution_aliases: DataFrame,
    institution_overrides: DataFrame | None = None,
) -> DataFrame:
    """Canonical rows of the sheet confirmations, with provenance columns.

    One canonical row per sheet row, repeats included.  The sheet has no
    settlement date, so settlement_date is null.  With
    ``institution_overrides`` the user overrides take precedence over the
    built-in name dictionary.
    """
    rows = assert_columns(sheet_confirmations, REQUIRED_COLUMNS["sheet_confirmations"], "sheet_confirmations")
    rows = rows.withColumn("_payload", sheet_payload(rows)).withColumn(
        "_reference", F.coalesce(_optional(rows, "transaction_ref"), F.lit(""))
    )
    rows = rows.withColumn("_currency", default_currency(_optional(rows, "currency")))
    typed = with_canonical_types(rows, "type", type_map(type_mappings, SHEET))
    names = aliases(institution_aliases, "name", institution_overrides).drop("override_display")
    typed = typed.withColumn("_institution", normalise_name(F.col("customer")))
    joined = typed.join(names, typed["_institution"] == names["alias_value"], "left")
    out = joined.select(
        F.lit(SHEET).alias("source"),
        F.lit(EXTERNAL).alias("side"),
        F.coalesce(F.trim(F.col("isin")), F.lit("")).alias("isin"),
        F.col("_institution").alias("institution"),
        F.col("institution_key"),
        F.col("_canonical_type").alias("transaction_type"),
        signed_quantity(F.col("units"), F.col("_sign")).alias("quantity"),
        rounded_amount(F.col("amount")).alias("amount"),
        F.col("price_date").alias("trade_date"),
        F.lit(None).cast("date").alias("settlement_date"),
        F.col("_currency").alias("currency"),
        F.col("_reference").alias("native_reference"),
        F.col("_payload").alias("raw_payload"),
        F.col("received_at").alias("ingested_at"),
        F.lit(True).alias("is_active"),
        F.col("type").alias("native_type"),
        F.col("source_file"),
        F.col("row_no"),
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
