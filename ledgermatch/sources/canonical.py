"""Shared steps of the three source normalisers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schema import CANONICAL_COLUMNS

# Provenance carried next to the canonical columns until the store is built.
PROVENANCE_COLUMNS = ["native_type", "source_file", "row_no", "received_at"]


def with_canonical_types(df: DataFrame, native_col: str, types: DataFrame) -> DataFrame:
    """Add _canonical_type and _sign from a one-source type dictionary.

    A native type without a dictionary row keeps its own text ('' for null)
    with sign +1, so the row stays in the canonical output.
    """
    t = types.select(
        F.col("native_type").alias("_tm_native"),
        F.col("canonical_type").alias("_tm_canonical"),
        F.col("sign").alias("_tm_sign"),
    )
    joined = df.join(t, df[native_col] == t["_tm_native"], "left")
    return joined.withColumn(
        "_canonical_type", F.coalesce(F.col("_tm_canonical"), F.col(native_col), F.lit(""))
    ).withColumn("_sign", F.coalesce(F.col("_tm_sign"), F.lit(1))).drop("_tm_native", "_tm_canonical", "_tm_sign")


def canonical(df: DataFrame) -> DataFrame:
    """Only the canonical columns, in canonical order."""
    return df.select(*CANONICAL_COLUMNS)


def with_provenance(df: DataFrame) -> DataFrame:
    """Canonical columns plus the provenance the store dedupe needs."""
    return df.select(*CANONICAL_COLUMNS, *PROVENANCE_COLUMNS)
