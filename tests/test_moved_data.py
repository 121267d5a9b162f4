"""Views move and keep no more data than they need."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgermatch.operators.matching import without_payload
from ledgermatch.plans.matching_queries import transactions_with_status
from ledgermatch.plans.reports import write_month_reports
from ledgermatch.session import cut_lineage
from ledgermatch.sources.store import slim_store_rows, store_rows
from ledgermatch.sources.tables import LandedTables


class Written(Exception):
    """Raised in place of writing the first table."""


def test_slim_store_has_the_rows_of_the_store(spark, small):
    tables = LandedTables(spark, small)
    slim, whole = slim_store_rows(tables), without_payload(store_rows(tables))
    assert sorted(slim.columns) == sorted(whole.columns)
    assert Counter(slim.select(*whole.columns).collect()) == Counter(whole.collect())


def test_intermediate_rows_are_read_by_column(spark):
    rows = cut_lineage(spark.range(5).selectExpr("id", "cast(id as string) as name"))
    assert rows.inputFiles()
    assert sorted(map(tuple, rows.collect())) == [(n, str(n)) for n in range(5)]


def test_small_month_is_one_file_of_a_report(reconciliation, small, tmp_path):
    rec = reconciliation(small)
    write_month_reports(rec.store.repartition(8), rec.matches, str(tmp_path))
    files = Counter(str(path.parent) for path in tmp_path.rglob("*.parquet") if path.is_file())
    assert files and set(files.values()) == {1}
