"""Structured Streaming jobs over the landed sources.

Each job reads its sources with ``readStream``, runs the same column
expressions as the batch jobs, and writes through ``foreachBatch`` (or a
stateful aggregation) into tables below one folder, with the stream's progress
kept in a checkpoint folder next to them.  A restarted job resumes from the
checkpoint; every batch write is idempotent by batch id, so a batch that is
re-run after a failure replaces its own output instead of adding to it.

The registered functions run each stream to the end of the available input
(``availableNow``) and return the resulting table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgermatch.operators.dims import type_map
from ledgermatch.operators.matching import eligible_for_feed, matching_view, run_passes, without_payload
from ledgermatch.operators.pool import unmatched_pool
from ledgermatch.schema import CANONICAL_COLUMNS, DEFAULT_RULES, FEED, INTERNAL, LEDGER, SHEET, TRANSFER_TYPES, Rules
from ledgermatch.session import read_or_none, work_path
from ledgermatch.sources.canonical import PROVENANCE_COLUMNS, with_provenance
from ledgermatch.sources.feed import checked_lines, feed_rejects, normalise_feed
from ledgermatch.sources.ledger import normalise_ledger
from ledgermatch.sources.sheet import normalise_sheet
from ledgermatch.sources.store import first_delivery
from ledgermatch.sources.tables import LandedTables


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a file stream, with the schema of the landed files.

    ``<folder>/<name>.parquet`` may be one file or a folder that receives one
    file per delivery; ``files_per_batch`` bounds how many new files one
    micro-batch takes.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()



def canonical_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Canonical rows of the three source streams, with provenance, as one stream."""
    t = LandedTables(spark, folder)
    ledger = normalise_ledger(
        read_stream(spark, folder, "ledger_rows", files_per_batch), t.type_mappings, t.institution_aliases
    )
    sheet = normalise_sheet(
        read_stream(spark, folder, "sheet_confirmations", files_per_batch), t.type_mappings, t.institution_aliases
    )
    feed = normalise_feed(
        read_stream(spark, folder, "feed_lines", files_per_batch), t.type_mappings, t.institution_aliases, t.institutions
    )
    return with_provenance(ledger).unionByName(with_provenance(sheet)).unionByName(with_provenance(feed))


def reject_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rejects and unknown-type rejects of the source streams, as one stream."""
    t = LandedTables(spark, folder)
    feed = feed_rejects(read_stream(spark, folder, "feed_lines"), t.type_mappings, t.institution_aliases).select(
        "source", "source_file", "line_number", "reason", "received_at", "raw_line"
    )

    def misses(df: DataFrame, source: str, native: str) -> DataFrame:
        known = type_map(t.type_mappings, source).select(F.col("native_type").alias("_known"))
        joined = df.join(known, df[native] == known["_known"], "left_anti")
        return joined.select(
            F.lit(source).alias("source"),
            "source_file",
            F.col("row_no").cast("int").alias("line_number"),
            F.concat(F.lit("unknown transaction type: "), F.coalesce(F.col(native), F.lit(""))).alias("reason"),
            "received_at",
            F.lit(None).cast("string").alias("raw_line"),
        )

    ledger = read_stream(spark, folder, "ledger_rows").where(~F.coalesce(F.col("cancelled"), F.lit(False)))
    sheet = read_stream(spark, folder, "sheet_confirmations")
    return feed.unionByName(misses(ledger, LEDGER, "transaction_type")).unionByName(
        misses(sheet, SHEET, "type")
    )


def append_batch_to_store(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append a batch's first deliveries whose ids the store does not hold yet, without their provenance.

    The batch writes into its own ``batch=<id>`` folder with overwrite, and
    the store it compares against excludes that folder, so a re-run batch
    rewrites exactly what it wrote before.
    """
    spark = batch.sparkSession
    fresh = first_delivery(batch.drop("native_type"))
    existing = read_or_none(spark, f"{root}/store")
    if existing is not None:
        fresh = fresh.join(
            existing.where(F.col("batch") != batch_id).select("transaction_id"), "transaction_id", "left_anti"
        )
    fresh = fresh.drop(*PROVENANCE_COLUMNS)
    fresh.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/store/batch={batch_id}")


def stream_daily_ingest(
    spark: SparkSession, folder: str, target: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the three source streams into the store and reject store; return the store."""
    root = (target or work_path(spark, "stream-ingest")).rstrip("/")

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_to_store(batch, batch_id, root)

    def reject_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rejects/batch={batch_id}")

    _run(
        canonical_stream(spark, folder, files_per_batch).writeStream.foreachBatch(store_batch),
        f"{root}/_checkpoints/store",
    )
    _run(reject_stream(spark, folder).writeStream.foreachBatch(reject_batch), f"{root}/_checkpoints/rejects")
    return spark.read.parquet(f"{root}/store").select(*CANONICAL_COLUMNS)


def stream_file_registry(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Admit each delivered content once; the first arrival per digest is kept in a registry."""
    root = (target or work_path(spark, "stream-registry")).rstrip("/")

    def registry_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/arrivals/batch={batch_id}")
        firsts = batch.groupBy("content_digest").agg(F.min(F.struct("arrived_at", "arrival_id")).alias("first"))
        firsts.write.mode("overwrite").parquet(f"{root}/digests/batch={batch_id}")

    arrivals = read_stream(spark, folder, "file_arrivals")
    _run(arrivals.writeStream.foreachBatch(registry_batch), f"{root}/_checkpoints/registry")
    seen = spark.read.parquet(f"{root}/digests").groupBy("content_digest").agg(F.min("first").alias("first"))
    all_arrivals = spark.read.parquet(f"{root}/arrivals").drop("batch")
    out = all_arrivals.join(seen.select("content_digest", F.col("first.arrival_id").alias("first_arrival_id")), "content_digest")
    return out.select(
        "arrival_id",
        "content_digest",
        (F.col("arrival_id") == F.col("first_arrival_id")).alias("is_new"),
        "first_arrival_id",
    )


def counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """One row per received source row or line: (source, received_date, raw, canonical, reject) flags."""
    t = LandedTables(spark, folder)
    ledger = read_stream(spark, folder, "ledger_rows")
    ledger_types = type_map(t.type_mappings, LEDGER).select(F.col("native_type").alias("_known"))
    ledger = ledger.join(ledger_types, ledger["transaction_type"] == ledger_types["_known"], "left")
    kept = ~F.coalesce(F.col("cancelled"), F.lit(False))
    ledger = ledger.select(
        F.lit(LEDGER).alias("source"),
        F.to_date("received_at").alias("received_date"),
        F.lit(1).alias("raw"),
        kept.cast("int").alias("canonical"),
        (kept & F.col("_known").isNull()).cast("int").alias("reject"),
    )
    sheet = read_stream(spark, folder, "sheet_confirmations")
    sheet_types = type_map(t.type_mappings, SHEET).select(F.col("native_type").alias("_known"))
    sheet = sheet.join(sheet_types, sheet["type"] == sheet_types["_known"], "left").select(
        F.lit(SHEET).alias("source"),
        F.to_date("received_at").alias("received_date"),
        F.lit(1).alias("raw"),
        F.lit(1).alias("canonical"),
        F.col("_known").isNull().cast("int").alias("reject"),
    )
    lines = read_stream(spark, folder, "feed_lines")
    raw = lines.select(
        F.lit(FEED).alias("source"),
        F.to_date("received_at").alias("received_date"),
        F.lit(1).alias("raw"),
        F.lit(0).alias("canonical"),
        F.lit(0).alias("reject"),
    )
    checked = checked_lines(lines, t.type_mappings, t.institution_aliases).select(
        F.lit(FEED).alias("source"),
        F.to_date("received_at").alias("received_date"),
        F.lit(0).alias("raw"),
        F.col("error").isNull().cast("int").alias("canonical"),
        F.col("error").isNotNull().cast("int").alias("reject"),
    )
    return ledger.unionByName(sheet).unionByName(raw).unionByName(checked)


def stream_ingest_counters(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running counts per (source, received date): rows received, canonical rows, rejects.

    A stateful streaming aggregation without a watermark, so no row is
    dropped as late; each batch rewrites the complete result table.
    """
    root = (target or work_path(spark, "stream-counters")).rstrip("/")
    counts = counter_stream(spark, folder).groupBy("source", "received_date").agg(
        F.sum("raw").cast("long").alias("raw_rows"),
        F.sum("canonical").cast("long").alias("canonical_rows"),
        F.sum("reject").cast("long").alias("reject_rows"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counters")

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{root}/_checkpoints/counters")
    return spark.read.parquet(f"{root}/counters")


def stored_rows(spark: SparkSession, root: str, rules: Rules) -> DataFrame:
    """The store of a matching stream, with ``eligible`` for each row.

    Batches may hold the source row JSON in place of that column; for them it is read from there.
    """
    found = spark.read.parquet(f"{root}/store").drop("batch").schema
    for name, kind in (("raw_payload", "string"), ("eligible", "boolean")):
        if name not in found.names:
            found = found.add(name, kind)
    from_payload = (F.col("side") == INTERNAL) & eligible_for_feed(F.col("raw_payload"), rules)
    rows = spark.read.schema(found).parquet(f"{root}/store")
    return rows.withColumn("eligible", F.coalesce("eligible", from_payload)).drop("raw_payload")


def match_pool(spark: SparkSession, root: str, batch_id: int, rules: Rules) -> None:
    """Run the matching passes over the stored rows that no earlier batch matched; write the new matches."""
    store = stored_rows(spark, root, rules)
    matches = read_or_none(spark, f"{root}/matches")
    if matches is not None:
        matches = matches.where(F.col("batch") != batch_id)
    pool = matching_view(unmatched_pool(store.drop("batch"), matches), rules)
    run_passes(pool, rules).matches().write.mode("overwrite").parquet(f"{root}/matches/batch={batch_id}")


def stream_roll_forward_matching(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match as rows stream in: each batch joins the pool and runs the matching passes.

    Per micro-batch: new first deliveries are appended to the store, the pool
    is every active store row no stored match refers to, and the new match
    rows of the passes are appended to the match table under the batch id.
    Returns the match table.  The store leaves out the source row JSON, most of a
    row, and keeps what the passes read of it.
    """
    root = (target or work_path(spark, "stream-matching")).rstrip("/")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch_to_store(batch, batch_id, root)
        match_pool(spark, root, batch_id, rules)

    _run(
        without_payload(canonical_stream(spark, folder, files_per_batch), rules).writeStream.foreachBatch(match_batch),
        f"{root}/_checkpoints/matching",
    )
    return spark.read.parquet(f"{root}/matches")


def stream_dedupe_within_watermark(
    spark: SparkSession, folder: str, lateness: str = "30 days", target: str | None = None
) -> DataFrame:
    """Drop repeated deliveries of a transaction seen within ``lateness`` of each other.

    ``dropDuplicatesWithinWatermark`` keeps one row per transaction id while
    its state lives; rows later than the bound are dropped,
    first deliveries included.
    """
    root = (target or work_path(spark, "stream-dedupe")).rstrip("/")
    rows = canonical_stream(spark, folder).withColumn("event_time", F.col("received_at").cast("timestamp"))
    rows = rows.withWatermark("event_time", lateness)
    deduped = rows.dropDuplicatesWithinWatermark(["transaction_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rows/batch={batch_id}")

    _run(deduped.writeStream.foreachBatch(write), f"{root}/_checkpoints/dedupe")
    return spark.read.parquet(f"{root}/rows").drop("batch", "event_time")


def stream_transfer_candidates(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pairs of an internal and an external transfer that settle within the window, as rows arrive.

    Transfers settle long before or after they are delivered, so no lateness
    bound is safe.  Each micro-batch therefore adds its new rows to the store
    and joins them with all stored rows of the other side: late rows find their
    partners, and re-sent rows give no pair again.  Returns (internal_id,
    external_id, day_gap, quantity_gap).
    """
    root = (target or work_path(spark, "stream-transfers")).rstrip("/")
    window = rules.settlement_window_days

    def add_pairs(batch: DataFrame, batch_id: int) -> None:
        append_batch_to_store(batch, batch_id, root)
        rows = spark.read.parquet(f"{root}/store").where(
            F.col("transaction_type").isin(*TRANSFER_TYPES) & (F.col("batch") <= batch_id)
        )
        rows = rows.select(
            "transaction_id", "isin", "institution_key", "transaction_type", "quantity",
            F.coalesce("settlement_date", "trade_date").alias("settles"), (F.col("batch") == batch_id).alias("new"), "side",
        )
        # Neighbouring stretches of one window's length hold all partners of a row.
        stretch = F.floor(F.unix_date("settles") / window)
        i = rows.where(F.col("side") == INTERNAL).withColumn("at", F.explode(F.array(*(stretch + k for k in (-1, 0, 1)))))
        e = rows.where(F.col("side") != INTERNAL).withColumn("at", stretch)
        i, e = i.alias("i"), e.alias("e")
        same = [F.col(f"i.{c}") == F.col(f"e.{c}") for c in ("isin", "institution_key", "transaction_type", "at")]
        gap, difference = F.datediff("e.settles", "i.settles"), F.col("e.quantity") - F.col("i.quantity")
        near = (F.abs(gap) <= window) & (F.abs(difference) <= F.lit(rules.quantity_tolerance))
        pairs = i.join(e, [*same, near, F.col("i.new") | F.col("e.new")])
        pairs.select(
            F.col("i.transaction_id").alias("internal_id"),
            F.col("e.transaction_id").alias("external_id"),
            gap.alias("day_gap"),
            difference.alias("quantity_gap"),
        ).write.mode("overwrite").parquet(f"{root}/candidates/batch={batch_id}")

    rows = without_payload(canonical_stream(spark, folder, files_per_batch), rules)
    _run(rows.writeStream.foreachBatch(add_pairs), f"{root}/_checkpoints/transfers")
    return spark.read.parquet(f"{root}/candidates").drop("batch")
