"""Reading a landing folder of delivered files into the landed-table shapes.

A daily delivery is a set of files: fixed-width text feeds, tabular exports of
the two sheets, and anything else.  These readers turn a folder of such files
into the tables the jobs take: ``file_arrivals`` from the bytes (content
digest, size, time), ``feed_lines`` from the text files with a 1-based line
number per file, and the sheet tables from CSV or Parquet exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.numbers import iso_date


def file_arrivals(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """One row per delivered file: arrival_id, file_name, arrived_at, content_digest, byte_count.

    The digest is SHA-256 of the bytes, computed by the executors that read
    them; only the digest and metadata leave the task.  arrival_id is derived
    from the digest and the path, so a re-read of the same folder gives the
    same ids.
    """
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.select(
        F.xxhash64(F.col("path"), F.col("modificationTime")).alias("arrival_id"),
        name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.sha2(F.col("content"), 256).alias("content_digest"),
        F.col("length").alias("byte_count"),
    )


def feed_lines(spark: SparkSession, path: str, pattern: str = "*.txt") -> DataFrame:
    """Every physical line of the text files below ``path`` with its 1-based number in its file.

    Invalid UTF-8 is replaced by U+FFFD.  Line numbers count every line of a
    file (headers and trailers included) in file order: a file's splits are
    ordered by their start offset and rows inside a split by their position,
    so numbering needs one window per file, never the whole input.
    """
    text = spark.read.option("pathGlobFilter", pattern).text(path)
    rows = text.select(
        F.make_valid_utf8(F.col("value")).alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    order = Window.partitionBy("_path").orderBy("_block", "_pos")
    return rows.withColumn("line_no", F.row_number().over(order).cast("int")).select(
        "file_name", "line_no", "line", "received_at"
    )


#: Types of the sheet columns that are not text.
EXPORT_TYPES = {
    "nav_date": "date",
    "settlement_date": "date",
    "price_date": "date",
    "settlement_amount": "double",
    "units": "double",
    "amount": "double",
    "cancelled": "boolean",
    "received_at": "timestamp_ntz",
}


def typed_export(rows: DataFrame) -> DataFrame:
    """The rows of a sheet export with text turned into dates, numbers and flags.

    A date is the first ten characters of the trimmed text.  What can't be
    read becomes null and the row stays; columns that have a type keep it.
    """
    columns = []
    for name, given in rows.dtypes:
        column, wanted = F.col(name), EXPORT_TYPES.get(name)
        if wanted and given == "string":
            column = iso_date(column) if wanted == "date" else column.try_cast(wanted)
        columns.append(column.alias(name))
    return rows.select(*columns)


def sheet_export(spark: SparkSession, path: str, fmt: str = "csv", schema: str | None = None) -> DataFrame:
    """A tabular export of one of the sheets, with the file name and a 1-based row number per file.

    A CSV without ``schema`` is read as text and typed by ``typed_export``.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if schema:
        reader = reader.schema(schema)
    rows = reader.load(path).select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    order = Window.partitionBy("_path").orderBy("_pos")
    return typed_export(rows.withColumn("row_no", F.row_number().over(order).cast("int")).drop("_path", "_pos"))
