"""Second try for rejected feed lines, after people corrected the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import FEED
from ledgermatch.sources.canonical import with_provenance
from ledgermatch.sources.feed import normalise_feed
from ledgermatch.sources.tables import LandedTables


def rejected_lines(rejects: DataFrame) -> DataFrame:
    """The feed lines of a reject store, each (file, line) once."""
    return rejects.where((F.col("source") == FEED) & F.col("raw_line").isNotNull()).dropDuplicates(
        ["source_file", "line_number"]
    )


def bookable_rows(rejects: DataFrame, tables: LandedTables) -> DataFrame:
    """Canonical rows, with provenance, of the rejected lines that parse with the overrides in force."""
    lines = rejected_lines(rejects).select(
        F.col("source_file").alias("file_name"),
        F.col("line_number").alias("line_no"),
        F.col("raw_line").alias("line"),
        "received_at",
    )
    return with_provenance(
        normalise_feed(
            lines, tables.type_mappings, tables.institution_aliases, tables.institutions, tables.institution_overrides
        )
    )


def replay_outcomes(rejects: DataFrame, booked: DataFrame) -> DataFrame:
    """Each rejected line with what became of it: 'booked' with key and id, or 'rejected' with its reason."""
    found = booked.select(
        "source_file", F.col("row_no").alias("line_number"), "institution_key", "transaction_id"
    )
    is_booked = F.col("transaction_id").isNotNull()
    return rejected_lines(rejects).join(found, ["source_file", "line_number"], "left").select(
        "source_file",
        "line_number",
        F.when(is_booked, F.lit("booked")).otherwise(F.lit("rejected")).alias("outcome"),
        "institution_key",
        "transaction_id",
        F.when(~is_booked, F.col("reason")).alias("reason"),
    )
