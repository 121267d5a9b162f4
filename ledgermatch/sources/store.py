"""The append-only transaction store and the unknown-type reject rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.dims import type_map
from ledgermatch.operators.matching import without_payload
from ledgermatch.schema import CANONICAL_COLUMNS, DEFAULT_RULES, LEDGER, SHEET, Rules
from ledgermatch.session import read_or_none
from ledgermatch.sources.canonical import PROVENANCE_COLUMNS, with_provenance
from ledgermatch.sources.feed import feed_rejects, normalise_feed
from ledgermatch.sources.ledger import normalise_ledger
from ledgermatch.sources.sheet import normalise_sheet
from ledgermatch.sources.tables import LandedTables

# Order that decides which delivery of a transaction id the store keeps.
DELIVERY_ORDER = ["received_at", "source_file", "row_no"]


def canonical_rows(tables: LandedTables, use_overrides: bool = False) -> DataFrame:
    """All canonical rows of the three sources, repeats included, with provenance.

    ``use_overrides`` lays the user overrides over the built-in institution
    dictionary for the key lookups.
    """
    over = tables.institution_overrides if use_overrides else None
    ledger = normalise_ledger(tables.ledger_rows, tables.type_mappings, tables.institution_aliases, over)
    sheet = normalise_sheet(tables.sheet_confirmations, tables.type_mappings, tables.institution_aliases, over)
    feed = normalise_feed(tables.feed_lines, tables.type_mappings, tables.institution_aliases, tables.institutions, over)
    return with_provenance(ledger).unionByName(with_provenance(sheet)).unionByName(with_provenance(feed))


def first_delivery(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per transaction_id: the earliest delivery by ``order``.

    Done as an aggregation of ``min(struct(order..., row))`` with a partial
    aggregation before the shuffle, so copies of one id are reduced map-side;
    a hot id whose copies make up a large part of the input never lands whole
    on one task.
    """
    order = order or DELIVERY_ORDER
    rest = [c for c in rows.columns if c not in order and c != "transaction_id"]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_first")
    first = rows.groupBy("transaction_id").agg(F.min(packed).alias("_first"))
    return first.select("transaction_id", *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def store_rows(tables: LandedTables, use_overrides: bool = False) -> DataFrame:
    """The store built from all landed rows: one canonical row per transaction id."""
    return first_delivery(canonical_rows(tables, use_overrides)).select(*CANONICAL_COLUMNS)


def slim_store_rows(tables: LandedTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``store_rows`` without the source row JSON, which goes before the rows are shuffled (see ``without_payload``)."""
    return first_delivery(without_payload(canonical_rows(tables), rules)).drop(*PROVENANCE_COLUMNS)


def append_missing(rows: DataFrame, path: str) -> None:
    """Append canonical rows to the store at ``path``: each id once, and only ids that it lacks."""
    fresh = first_delivery(rows)
    stored = read_or_none(rows.sparkSession, path)
    if stored is not None:
        fresh = fresh.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    fresh.select(*CANONICAL_COLUMNS).write.mode("append").parquet(path)


def unknown_type_rejects(tables: LandedTables) -> DataFrame:
    """Ledger and sheet rows whose native type has no mapping; the rows themselves stay in the store."""
    ledger = tables.ledger_rows.where(~F.coalesce(F.col("cancelled"), F.lit(False)))
    sheet = tables.sheet_confirmations

    def misses(df: DataFrame, source: str, native: str) -> DataFrame:
        known = type_map(tables.type_mappings, source).select(F.col("native_type").alias("_known"))
        joined = df.join(known, df[native] == known["_known"], "left_anti")
        return joined.select(
            F.lit(source).alias("source"),
            F.col("source_file"),
            F.col("row_no").cast("int").alias("line_number"),
            F.concat(F.lit("unknown transaction type: "), F.coalesce(F.col(native), F.lit(""))).alias("reason"),
            F.col("received_at"),
        )

    return misses(ledger, LEDGER, "transaction_type").unionByName(misses(sheet, SHEET, "type"))


def all_rejects(tables: LandedTables) -> DataFrame:
    """Feed rejects and unknown-type rejects in one shape, with received_at."""
    feed = feed_rejects(tables.feed_lines, tables.type_mappings, tables.institution_aliases).select(
        "source", "source_file", "line_number", "reason", "received_at", "raw_line"
    )
    other = unknown_type_rejects(tables).withColumn("raw_line", F.lit(None).cast("string"))
    return feed.unionByName(other)
