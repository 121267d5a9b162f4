"""Content-derived identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schema import QUANTITY

UNIT_SEPARATOR = "\u001f"


def _part(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def stable_transaction_id(
    source: Column,
    native_reference: Column,
    isin: Column,
    quantity: Column,
    trade_date: Column,
    native_type: Column,
) -> Column:
    """source + '_' + first 24 hex digits of SHA-1 over the identifying parts.

    Parts are joined with U+001F; quantity is written with exactly six decimals,
    the date as yyyy-MM-dd and a null part as empty text.  Institution and
    settlement date are deliberately not part of the id, so a re-delivered row
    collapses onto the transaction it repeats.
    """
    text = F.concat_ws(
        UNIT_SEPARATOR,
        _part(source),
        _part(native_reference),
        _part(isin),
        _part(quantity.cast(QUANTITY)),
        _part(F.date_format(trade_date, "yyyy-MM-dd")),
        _part(native_type),
    )
    return F.concat(source, F.lit("_"), F.substring(F.sha1(text), 1, 24))


def match_id(internal_id: Column, external_id: Column, status: Column, partial_reason: Column) -> Column:
    """Deterministic id of a match row, so a re-run writes the same ids."""
    text = F.concat_ws(UNIT_SEPARATOR, _part(internal_id), _part(external_id), _part(status), _part(partial_reason))
    return F.concat(F.lit("m_"), F.substring(F.sha1(text), 1, 24))
