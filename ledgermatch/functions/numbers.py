"""Column expressions for decimals, scaled integers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schema import AMOUNT, QUANTITY


def signed_quantity(value: Column, sign: Column) -> Column:
    """|value| * sign as decimal(20,6), half-up; null or unrepresentable gives 0."""
    q = F.abs(value.try_cast(QUANTITY)) * sign
    return F.coalesce(q.try_cast(QUANTITY), F.lit(0).cast(QUANTITY))


def rounded_amount(value: Column) -> Column:
    """Amount rounded half-up to 2 decimals, sign kept; null gives 0."""
    return F.coalesce(value.try_cast(AMOUNT), F.lit(0).cast(AMOUNT))


def scaled_integer(text: Column, divisor: int, scale: int) -> Column:
    """A fixed-width number field as a decimal.

    Leading zeros are dropped, then surrounding blanks; an optional sign
    followed by digits is read and divided by ``divisor``; anything else
    (blank, non-integer, spaces inside) is 0.
    """
    s = F.regexp_replace(text, r"^0+", "")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    whole = F.when(s.rlike(r"\A[+-]?[0-9]+\z"), s.try_cast("decimal(38,0)")).otherwise(F.lit(0).cast("decimal(38,0)"))
    whole = F.coalesce(whole, F.lit(0).cast("decimal(38,0)"))
    return (whole / F.lit(divisor).cast("decimal(38,0)")).try_cast(f"decimal(38,{scale})")


def iso_date(text: Column) -> Column:
    """Trimmed text whose first 10 characters are a valid yyyy-MM-dd date, else null."""
    s = F.substring(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), 1, 10)
    return F.when(s.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))


def decimal_text(value: Column) -> Column:
    """A numeric value rounded to 6 decimals and written as plain decimal text, never in float notation."""
    s = value.try_cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def micros(quantity: Column) -> Column:
    """A scale-6 quantity as a whole number of millionths."""
    return (quantity.cast(QUANTITY) * F.lit(1_000_000)).cast("long")
