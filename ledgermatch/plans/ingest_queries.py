"""Ingest views: normalised sources, rejects, file registry, ids and dictionaries.

Each function takes a session and the folder of landed tables and returns a
DataFrame in the documented columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.ids import stable_transaction_id as transaction_id_of
from ledgermatch.functions.text import detect_source
from ledgermatch.operators import dims
from ledgermatch.operators.matching import eligible_for_feed
from ledgermatch.schema import CANONICAL_COLUMNS, FEED, INTERNAL, LEDGER, SHEET
from ledgermatch.sources import feed as feed_source
from ledgermatch.sources.canonical import canonical, with_provenance
from ledgermatch.sources.files import first_arrivals
from ledgermatch.sources.landing import typed_export
from ledgermatch.sources.ledger import normalise_ledger
from ledgermatch.sources.sheet import normalise_sheet
from ledgermatch.sources.store import canonical_rows, store_rows, unknown_type_rejects
from ledgermatch.sources.tables import LandedTables, schema_check


def ledger_export_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Internal ledger export rows as canonical rows with signed decimal quantities."""
    t = LandedTables(spark, folder)
    return canonical(normalise_ledger(t.ledger_rows, t.type_mappings, t.institution_aliases))


def sheet_confirmation_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """External sheet confirmations as canonical rows."""
    t = LandedTables(spark, folder)
    return canonical(normalise_sheet(t.sheet_confirmations, t.type_mappings, t.institution_aliases))


EXPORT_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in ("raw_payload", "ingested_at")]


def normalised_exports(
    ledger: DataFrame, sheet: DataFrame, type_mappings: DataFrame, institution_aliases: DataFrame
) -> DataFrame:
    """Canonical rows of both sheets, whether their exports came typed or as plain text."""
    internal = normalise_ledger(typed_export(ledger), type_mappings, institution_aliases)
    external = normalise_sheet(typed_export(sheet), type_mappings, institution_aliases)
    return internal.select(*EXPORT_COLUMNS).unionByName(external.select(*EXPORT_COLUMNS))


def feed_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Bookable fixed-width feed lines as canonical external rows."""
    t = LandedTables(spark, folder)
    return canonical(feed_source.normalise_feed(t.feed_lines, t.type_mappings, t.institution_aliases, t.institutions))


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Trade lines of a known code with an invalid ISIN or unknown portfolio code."""
    t = LandedTables(spark, folder)
    return feed_source.feed_rejects(t.feed_lines, t.type_mappings, t.institution_aliases).select(
        "source", "source_file", "line_number", "raw_line", "reason"
    )


def unknown_type_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and sheet rows whose native type has no mapping (the rows stay in the store)."""
    return unknown_type_rejects(LandedTables(spark, folder)).select("source", "source_file", "line_number", "reason")


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns missing per landed source, read from the table schemas only."""
    t = LandedTables(spark, folder)
    return schema_check(spark, {name: t.read(name) for name in ("ledger_rows", "sheet_confirmations", "feed_lines")})


def source_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The source of each delivered file, told from its name."""
    arrivals = LandedTables(spark, folder).file_arrivals
    return arrivals.select("arrival_id", "file_name", detect_source(F.col("file_name")).alias("source"))


def file_registry_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each arrival brings content not delivered before, and the first arrival of that content."""
    arrivals = LandedTables(spark, folder).file_arrivals
    return first_arrivals(arrivals).select("arrival_id", "content_digest", "is_new", "first_arrival_id")


def canonical_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction store: every canonical row of the three sources, each id once."""
    return store_rows(LandedTables(spark, folder))


def stable_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    """The id of every distinct identifying combination of canonical rows."""
    rows = canonical_rows(LandedTables(spark, folder))
    parts = ["source", "native_reference", "isin", "quantity", "trade_date", "native_type"]
    distinct = rows.select(*parts).distinct()
    return distinct.withColumn("transaction_id", stable_transaction_id_expr())


def stable_transaction_id_expr():
    return transaction_id_of(
        F.col("source"),
        F.col("native_reference"),
        F.col("isin"),
        F.col("quantity"),
        F.col("trade_date"),
        F.col("native_type"),
    )


def institution_name_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw institution name of the two sheets, normalised and resolved to a key."""
    t = LandedTables(spark, folder)
    return dims.name_lookups(t.read("ledger_rows"), t.read("sheet_confirmations"), t.institution_aliases)


def feed_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The raw fixed-width fields of every trade line, before validation."""
    fields = feed_source.extract_fields(LandedTables(spark, folder).feed_lines)
    return fields.select("file_name", F.col("line_no").cast("int").alias("line_no"), *feed_source.FIELD_NAMES)


def raw_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Routing fields read back from the JSON payload of each stored internal row."""
    store = store_rows(LandedTables(spark, folder))
    internal = store.where(F.col("side") == INTERNAL)
    return internal.select(
        "transaction_id",
        F.get_json_object("raw_payload", "$.TradeDomain").alias("trade_domain"),
        F.get_json_object("raw_payload", "$.TransactionType").alias("native_type"),
    )


def eligibility_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored internal row may match text-feed confirmations."""
    store = store_rows(LandedTables(spark, folder))
    internal = store.where(F.col("side") == INTERNAL)
    return internal.select("transaction_id", eligible_for_feed(F.col("raw_payload")).alias("eligible"))


def type_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Each native type seen per source with its canonical type, sign and row count."""
    t = LandedTables(spark, folder)
    ledger = t.ledger_rows.select(F.lit(LEDGER).alias("source"), F.col("transaction_type").alias("native_type"))
    sheet = t.sheet_confirmations.select(F.lit(SHEET).alias("source"), F.col("type").alias("native_type"))
    lines = feed_source.trade_lines(t.feed_lines)
    feed = lines.select(F.lit(FEED).alias("source"), F.substring("clean_line", 57, 2).alias("native_type"))
    seen = ledger.unionByName(sheet).unionByName(feed).groupBy("source", "native_type").agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapping = t.type_mappings.select(
        F.col("source").alias("_source"),
        F.col("native_type").alias("_native"),
        "canonical_type",
        F.col("sign").cast("int").alias("sign"),
    ).dropDuplicates(["_source", "_native"])
    joined = seen.join(
        mapping, (seen["source"] == mapping["_source"]) & (seen["native_type"] == mapping["_native"]), "left"
    )
    known = F.col("_native").isNotNull()
    is_feed = F.col("source") == FEED
    return joined.select(
        "source",
        "native_type",
        F.when(known, F.col("canonical_type"))
        .when(is_feed, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("native_type"), F.lit("")))
        .alias("canonical_type"),
        F.when(known, F.col("sign")).when(is_feed, F.lit(None).cast("int")).otherwise(F.lit(1)).alias("sign"),
        known.alias("known"),
        F.col("rows").cast("long"),
    )


def transaction_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids shared by source rows that disagree on institution or settlement date."""
    rows = canonical_rows(LandedTables(spark, folder))
    # Nulls count as a value: map each to a marker that no real value takes.
    inst = F.coalesce(F.col("institution"), F.lit("\u0000null"))
    settle = F.coalesce(F.col("settlement_date").cast("string"), F.lit("\u0000null"))
    grouped = rows.groupBy("transaction_id").agg(
        F.first("source").alias("source"),
        F.count(F.lit(1)).alias("source_rows"),
        F.count_distinct(inst).alias("institutions"),
        F.count_distinct(settle).alias("settlement_dates"),
    )
    return grouped.where((F.col("institutions") > 1) | (F.col("settlement_dates") > 1))


def institution_overrides_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The user overrides in force after upserts and deletes in time order."""
    return dims.overrides_latest(LandedTables(spark, folder).institution_overrides)


def institution_key_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Names and portfolio codes seen in the sources, resolved with overrides first."""
    t = LandedTables(spark, folder)
    names = dims.name_lookups(t.read("ledger_rows"), t.read("sheet_confirmations"), t.institution_aliases).select(
        F.lit("name").alias("lookup_kind"), F.col("normalised").alias("lookup_value")
    )
    codes = feed_source.trade_lines(t.feed_lines).select(
        F.lit("code").alias("lookup_kind"), F.trim(F.substring("clean_line", 153, 4)).alias("lookup_value")
    )
    lookups = names.union(codes).distinct()
    return dims.resolve_keys(lookups, t.institution_aliases, t.institution_overrides, t.institutions)


def institution_key_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Known institution keys with display names and alias counts."""
    t = LandedTables(spark, folder)
    return dims.key_catalogue(t.institutions, t.institution_aliases)


def effective_alias_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in aliases with current user overrides laid over them."""
    t = LandedTables(spark, folder)
    return dims.effective_dictionary(t.institution_aliases, t.institution_overrides)


def provenance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All canonical rows with their delivery provenance (file, row, arrival time)."""
    return with_provenance(canonical_rows(LandedTables(spark, folder)))
