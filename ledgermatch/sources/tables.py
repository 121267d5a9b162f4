"""Reading the landed tables and checking their columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.schema import REQUIRED_COLUMNS


def missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    """Required columns absent from ``df``, sorted ascending."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def assert_columns(df: DataFrame, required: tuple[str, ...], table: str) -> DataFrame:
    """Raise before any row is read when a required column is missing."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    Parsing a source row is CPU work (regular expressions, hashing, JSON), and
    a landed file written as one row group scans as a single task.  Spreading
    it costs one shuffle of the raw rows and lets every core parse; a scan
    that is already split finely enough is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class LandedTables:
    """The landed tables of one folder, each read as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def source(self, name: str) -> DataFrame:
        """A source table whose required columns are checked on read, spread over the cores."""
        return spread(assert_columns(self.read(name), REQUIRED_COLUMNS[name], name))

    @property
    def ledger_rows(self) -> DataFrame:
        return self.source("ledger_rows")

    @property
    def sheet_confirmations(self) -> DataFrame:
        return self.source("sheet_confirmations")

    @property
    def feed_lines(self) -> DataFrame:
        return self.source("feed_lines")

    @property
    def type_mappings(self) -> DataFrame:
        return self.read("type_mappings")

    @property
    def institution_aliases(self) -> DataFrame:
        return self.read("institution_aliases")

    @property
    def institutions(self) -> DataFrame:
        return self.read("institutions")

    @property
    def institution_overrides(self) -> DataFrame:
        return self.read("institution_overrides")

    @property
    def file_arrivals(self) -> DataFrame:
        return self.read("file_arrivals")

    @property
    def match_decisions(self) -> DataFrame:
        return self.read("match_decisions")


def schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source table: the required columns it lacks and whether it passes.

    Only the schemas are inspected; no row is read.
    """
    rows = []
    for name in sorted(tables):
        missing = missing_columns(tables[name], REQUIRED_COLUMNS[name])
        rows.append((name, missing, not missing))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("missing", T.ArrayType(T.StringType(), False), False),
            T.StructField("ok", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema).orderBy(F.col("table_name"))
