"""Column expressions for names, references and blank tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
BOM = "\ufeff"


def normalise_name(col: Column) -> Column:
    """Institution name as the dictionaries key it.

    No-break spaces become spaces and byte-order marks are removed first, then
    the text is upper-cased by Unicode rules, white-space runs become one space
    and the ends are trimmed.  Null gives ''.
    """
    s = F.regexp_replace(col, BOM, "")
    s = F.regexp_replace(s, NBSP, " ")
    s = F.upper(s)
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.trim(s)
    return F.coalesce(s, F.lit(""))


def strip_ws(col: Column) -> Column:
    """Remove white space (any Unicode white space) at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True for null or text that is empty after trimming white space."""
    return col.isNull() | col.rlike(r"(?U)\A\s*\z")


def default_currency(col: Column) -> Column:
    """Null or empty currency means NOK; anything else is trimmed."""
    return F.when(col.isNull() | (col == F.lit("")), F.lit("NOK")).otherwise(F.trim(col))


def clean_reference(col: Column) -> Column:
    """Trimmed reference; an all-digit reference loses its leading zeros ('0' if only zeros)."""
    s = F.trim(col)
    return F.when(s.rlike(r"\A[0-9]+\z"), F.regexp_replace(s, r"^0+(?=.)", "")).otherwise(s)


def detect_source(file_name: Column) -> Column:
    """Source of a delivered file from its name, case-insensitive; null when unknown."""
    n = F.lower(file_name)
    return (
        F.when(n.endswith(".txt") & n.contains("agentfeed"), F.lit("agentfeed"))
        .when(n.endswith(".xlsx") & (n.contains("fundledger") | n.contains("fundtransaction")), F.lit("fundledger"))
        .when(n.endswith(".xlsx") & (n.contains("brokersheet") | n.contains("confirmations")), F.lit("brokersheet"))
        .otherwise(F.lit(None).cast("string"))
    )
