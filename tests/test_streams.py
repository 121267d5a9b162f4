"""Streaming jobs end where the batch jobs end, in one micro-batch or many."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import rows_of_spark, same_multiset

from ledgermatch.plans import ingest_queries as ingest
from ledgermatch.schema import DEFAULT_RULES
from ledgermatch.sources.store import slim_store_rows, store_rows
from ledgermatch.sources.tables import LandedTables
from ledgermatch.streaming import queries as streams

SOURCES = ("ledger_rows", "sheet_confirmations", "feed_lines", "file_arrivals")
DICTIONARIES = ("type_mappings", "institution_aliases", "institutions", "institution_overrides", "match_decisions")


def landed_per_day(src: str, dst: str) -> str:
    """Copy the landed tables so that every source table is a folder with one file per arrival day.

    File times increase with the day, so a file stream takes the days in order.
    """
    os.makedirs(dst, exist_ok=True)
    for name in DICTIONARIES:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    for name in SOURCES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        column = "arrived_at" if name == "file_arrivals" else "received_at"
        days = pc.strftime(table[column], format="%Y%m%d")
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder)
        for n, day in enumerate(sorted(set(days.to_pylist()))):
            path = os.path.join(folder, f"part-{day}.parquet")
            pq.write_table(table.filter(pc.equal(days, day)), path)
            os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    return dst


def test_stream_ingest_single_batch_equals_store(spark, small, tmp_path):
    got = streams.stream_daily_ingest(spark, small, target=str(tmp_path / "out"))
    ok, a, b = same_multiset(rows_of_spark(got), rows_of_spark(ingest.canonical_store_append(spark, small)))
    assert ok, (a, b)


def test_stream_ingest_many_batches_equals_store(spark, small, tmp_path):
    folder = landed_per_day(small, str(tmp_path / "landed"))
    got = streams.stream_daily_ingest(spark, folder, target=str(tmp_path / "out"), files_per_batch=7)
    assert got.select("transaction_id").distinct().count() == got.count()
    ok, a, b = same_multiset(rows_of_spark(got), rows_of_spark(ingest.canonical_store_append(spark, small)))
    assert ok, (a, b)
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).drop("batch")
    expected = ingest.feed_line_rejects(spark, small).count() + ingest.unknown_type_reject_rows(spark, small).count()
    assert rejects.count() == expected


def test_restart_adds_nothing(spark, small, tmp_path):
    target = str(tmp_path / "out")
    first = streams.stream_daily_ingest(spark, small, target=target).count()
    again = streams.stream_daily_ingest(spark, small, target=target).count()
    assert first == again


def test_stream_registry_equals_batch(spark, small, tmp_path):
    folder = landed_per_day(small, str(tmp_path / "landed"))
    got = streams.stream_file_registry(spark, folder, target=str(tmp_path / "out"))
    ok, a, b = same_multiset(rows_of_spark(got), rows_of_spark(ingest.file_registry_dedupe(spark, small)))
    assert ok, (a, b)


def test_stream_counters_match_batch_counts(spark, small, tmp_path):
    counts = {
        (r["source"], r["received_date"]): (r["raw_rows"], r["canonical_rows"], r["reject_rows"])
        for r in streams.stream_ingest_counters(spark, small, target=str(tmp_path / "out")).collect()
    }
    totals = [sum(v[i] for v in counts.values()) for i in range(3)]
    raw = sum(spark.read.parquet(os.path.join(small, f"{n}.parquet")).count() for n in SOURCES[:3])
    canonical = sum(
        q(spark, small).count()
        for q in (ingest.ledger_export_normalise, ingest.sheet_confirmation_normalise, ingest.feed_line_parse)
    )
    rejects = ingest.feed_line_rejects(spark, small).count() + ingest.unknown_type_reject_rows(spark, small).count()
    assert totals == [raw, canonical, rejects]


def test_dedupe_and_transfer_candidates_run(spark, small, tmp_path):
    deduped = streams.stream_dedupe_within_watermark(spark, small, target=str(tmp_path / "d"))
    assert deduped.count() == deduped.select("transaction_id").distinct().count()
    pairs = streams.stream_transfer_candidates(spark, small, target=str(tmp_path / "t"))
    assert pairs.where("abs(day_gap) > 30").count() == 0


def test_stream_matching_in_one_batch_equals_batch_run(spark, small, reconciliation, tmp_path):
    got = streams.stream_roll_forward_matching(spark, small, target=str(tmp_path / "m"))
    cols = ["internal_id", "external_id", "status", "partial_reason"]
    ok, a, b = same_multiset(rows_of_spark(got.select(*cols)), rows_of_spark(reconciliation(small).matches.select(*cols)))
    assert ok, (a, b)


def test_stream_matching_over_days_is_one_to_one(spark, small, tmp_path):
    folder = landed_per_day(small, str(tmp_path / "landed"))
    got = streams.stream_roll_forward_matching(spark, folder, target=str(tmp_path / "m"), files_per_batch=30)
    assert got.select("batch").distinct().count() > 1
    assert got.count() == got.select("internal_id").distinct().count()
    pairs = got.where("external_id IS NOT NULL")
    assert pairs.count() == pairs.select("external_id").distinct().count()


class Started(Exception):
    """Raised in place of starting a stream."""


def test_batches_stored_with_their_source_json_stay_eligible(spark, small, tmp_path):
    tables = LandedTables(spark, small)
    slim = slim_store_rows(tables)
    first = "crc32(transaction_id) % 2 = 0"
    store_rows(tables).where(first).write.parquet(str(tmp_path / "store" / "batch=0"))
    slim.where(f"not {first}").write.parquet(str(tmp_path / "store" / "batch=1"))
    columns = ["transaction_id", "side", "eligible"]
    got = rows_of_spark(streams.stored_rows(spark, str(tmp_path), DEFAULT_RULES).select(*columns))
    assert any(row[2] for row in got)
    ok, a, b = same_multiset(got, rows_of_spark(slim.select(*columns)))
    assert ok, (a, b)
