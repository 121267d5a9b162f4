"""Dictionaries: type mapping, institution aliases, display names and user overrides.

The dictionaries are small, fixed-size tables.  Joins against them are left to
the planner, which broadcasts them because their file statistics are far below
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join if a
dictionary ever grows past it.  Copies of a dictionary row are dropped first so
that a lookup never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.text import normalise_name


def type_map(type_mappings: DataFrame, source: str) -> DataFrame:
    """native_type -> (canonical_type, sign) for one source, one row per native type."""
    return (
        type_mappings.where(F.col("source") == source)
        .select("native_type", "canonical_type", F.col("sign").cast("int").alias("sign"))
        .dropDuplicates(["native_type"])
    )


def aliases(institution_aliases: DataFrame, kind: str, institution_overrides: DataFrame | None = None) -> DataFrame:
    """alias_value -> (institution_key, override_display) for one alias kind ('name' or 'code').

    Without overrides this is the built-in dictionary and override_display is
    null.  With ``institution_overrides`` the overrides in force are laid over
    it: an overridden value takes the override's key (and its display name
    when that is not empty), and values only the overrides know are added.
    """
    base = (
        institution_aliases.where(F.col("alias_kind") == kind)
        .select("alias_value", "institution_key")
        .dropDuplicates(["alias_value"])
    )
    if institution_overrides is None:
        return base.withColumn("override_display", F.lit(None).cast("string"))
    over = overrides_latest(institution_overrides).where(F.col("lookup_kind") == kind).select(
        F.col("lookup_value").alias("alias_value"),
        F.col("canonical_key").alias("_override_key"),
        F.when(F.col("display_name") != "", F.col("display_name")).alias("override_display"),
    )
    both = base.join(over, "alias_value", "full_outer")
    return both.select(
        "alias_value",
        F.coalesce("_override_key", "institution_key").alias("institution_key"),
        "override_display",
    )


def display_names(institutions: DataFrame) -> DataFrame:
    return institutions.select("institution_key", "display_name").dropDuplicates(["institution_key"])


def overrides_latest(institution_overrides: DataFrame) -> DataFrame:
    """The override in force per (lookup_kind, lookup_value).

    Only the kinds 'name' and 'code' (exact spelling) count.  The latest row by
    added_at, then override_id, decides; a delete leaves the pair without
    override.  Aggregating with max over a struct keeps the work map-side
    combined however many edits one pair receives.
    """
    valid = institution_overrides.where(F.col("lookup_kind").isin("name", "code"))
    latest = valid.groupBy("lookup_kind", "lookup_value").agg(
        F.max(
            F.struct(
                F.col("added_at"),
                F.col("override_id"),
                F.col("is_delete"),
                F.col("canonical_key"),
                F.col("display_name"),
                F.col("added_by"),
            )
        ).alias("o")
    )
    return latest.where(~F.coalesce(F.col("o.is_delete"), F.lit(False))).select(
        "lookup_kind",
        "lookup_value",
        F.col("o.canonical_key").alias("canonical_key"),
        F.col("o.display_name").alias("display_name"),
        F.col("o.added_by").alias("added_by"),
        F.col("o.added_at").alias("added_at"),
    )


def rejected_overrides(institution_overrides: DataFrame) -> DataFrame:
    """Override rows whose kind is neither 'name' nor 'code'."""
    return institution_overrides.where(~F.coalesce(F.col("lookup_kind").isin("name", "code"), F.lit(False)))


def name_lookups(ledger_rows: DataFrame, sheet_confirmations: DataFrame, institution_aliases: DataFrame) -> DataFrame:
    """Every distinct raw institution name of both sheets, normalised and resolved."""
    raw = (
        ledger_rows.select(F.col("institution_name").alias("raw_name"))
        .union(sheet_confirmations.select(F.col("customer").alias("raw_name")))
        .distinct()
    )
    names = aliases(institution_aliases, "name")
    with_norm = raw.withColumn("normalised", normalise_name(F.col("raw_name")))
    return with_norm.join(names, with_norm["normalised"] == names["alias_value"], "left").select(
        "raw_name", "normalised", "institution_key"
    )


def resolve_keys(
    lookups: DataFrame,
    institution_aliases: DataFrame,
    institution_overrides: DataFrame,
    institutions: DataFrame,
) -> DataFrame:
    """Resolve (lookup_kind, lookup_value) pairs with user overrides over the built-in aliases.

    institution_key = override key if set, else the alias key.  display_name =
    the override's display name when non-empty, else the dictionary name of the
    resolved key, else the key, else ''.
    """
    static = institution_aliases.select(
        F.col("alias_kind").alias("lookup_kind"),
        F.col("alias_value").alias("lookup_value"),
        F.col("institution_key").alias("static_key"),
    ).dropDuplicates(["lookup_kind", "lookup_value"])
    over = overrides_latest(institution_overrides).select(
        "lookup_kind",
        "lookup_value",
        F.col("canonical_key").alias("override_key"),
        F.col("display_name").alias("override_name"),
    )
    names = display_names(institutions)
    resolved = (
        lookups.join(static, ["lookup_kind", "lookup_value"], "left")
        .join(over, ["lookup_kind", "lookup_value"], "left")
        .withColumn("institution_key", F.coalesce("override_key", "static_key"))
    )
    resolved = resolved.join(names, "institution_key", "left")
    display = F.coalesce(
        F.when(F.col("override_name") != "", F.col("override_name")),
        F.col("display_name"),
        F.col("institution_key"),
        F.lit(""),
    )
    return resolved.select(
        "lookup_kind",
        "lookup_value",
        "static_key",
        "institution_key",
        display.alias("display_name"),
    )


def key_catalogue(institutions: DataFrame, institution_aliases: DataFrame) -> DataFrame:
    """Known institution keys, display names and alias counts, ordered by key."""
    alias_counts = (
        institution_aliases.dropDuplicates(["alias_kind", "alias_value"])
        .groupBy("institution_key")
        .agg(
            F.count_if(F.col("alias_kind") == "name").alias("name_aliases"),
            F.count_if(F.col("alias_kind") == "code").alias("code_aliases"),
        )
    )
    return (
        display_names(institutions)
        .join(alias_counts, "institution_key", "left")
        .select(
            "institution_key",
            "display_name",
            F.coalesce("name_aliases", F.lit(0)).cast("long").alias("name_aliases"),
            F.coalesce("code_aliases", F.lit(0)).cast("long").alias("code_aliases"),
        )
        .orderBy("institution_key")
    )


def effective_dictionary(institution_aliases: DataFrame, institution_overrides: DataFrame) -> DataFrame:
    """Built-in aliases with the current overrides laid over them, by kind and value."""
    builtin = institution_aliases.select(
        F.col("alias_kind").alias("lookup_kind"),
        F.col("alias_value").alias("lookup_value"),
        F.col("institution_key").alias("builtin_key"),
    ).dropDuplicates(["lookup_kind", "lookup_value"])
    over = overrides_latest(institution_overrides).select(
        "lookup_kind", "lookup_value", F.col("canonical_key").alias("override_key")
    )
    both = builtin.join(over, ["lookup_kind", "lookup_value"], "full_outer")
    return both.select(
        "lookup_kind",
        "lookup_value",
        F.coalesce("override_key", "builtin_key").alias("institution_key"),
        F.when(F.col("override_key").isNotNull(), F.lit("override")).otherwise(F.lit("builtin")).alias("origin"),
    ).orderBy("lookup_kind", "lookup_value")

