"""The Spark queries return what the DuckDB reference statements state."""

from __future__ import annotations

import pytest
from compare import duck, rows_of_spark, rows_of_sql, same_multiset
from ledgermatch.plans import ingest_queries as ingest
from ledgermatch.plans import report_queries as reports
from ledgermatch.plans.reference_sql import STATEMENTS
from ledgermatch.streaming import queries as streams

QUERIES = {
    "ledger_export_normalise": ingest.ledger_export_normalise,
    "sheet_confirmation_normalise": ingest.sheet_confirmation_normalise,
    "feed_line_parse": ingest.feed_line_parse,
    "feed_line_rejects": ingest.feed_line_rejects,
    "unknown_type_rejects": ingest.unknown_type_reject_rows,
    "source_detection": ingest.source_detection,
    "file_registry_dedupe": ingest.file_registry_dedupe,
    "canonical_store_append": ingest.canonical_store_append,
    "stable_transaction_id": ingest.stable_transaction_id,
    "institution_name_normalise": ingest.institution_name_normalise,
    "feed_field_extract": ingest.feed_field_extract,
    "raw_payload_fields": ingest.raw_payload_fields,
    "eligibility_flags": ingest.eligibility_flags,
    "type_collapse": ingest.type_collapse,
    "institution_overrides_latest": ingest.institution_overrides_latest,
    "institution_key_catalogue": ingest.institution_key_catalogue,
    "effective_alias_dictionary": ingest.effective_alias_dictionary,
    "institution_key_resolve": ingest.institution_key_resolve,
    "net_position_by_isin": reports.net_position_by_isin,
    "transaction_id_collisions": ingest.transaction_id_collisions,
    "source_schema_check": ingest.source_schema_check,
    "reject_log_recent": reports.reject_log_recent,
    "stream_daily_ingest": streams.stream_daily_ingest,
    "stream_file_registry": streams.stream_file_registry,
    "stream_ingest_counters": streams.stream_ingest_counters,
}


def test_every_statement_has_a_query():
    assert set(STATEMENTS) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_small_tables(spark, small, name):
    ok, spark_only, sql_only = same_multiset(
        rows_of_spark(QUERIES[name](spark, small)), rows_of_sql(duck(small), STATEMENTS[name])
    )
    assert ok, (spark_only, sql_only)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_tables(spark, odd, name):
    ok, spark_only, sql_only = same_multiset(
        rows_of_spark(QUERIES[name](spark, odd)), rows_of_sql(duck(odd), STATEMENTS[name])
    )
    assert ok, (spark_only, sql_only)
