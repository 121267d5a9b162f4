"""How often rows are shuffled: the store once when it is built, a pool once for all pairing passes."""

from __future__ import annotations

from test_matching import row

from ledgermatch.operators.matching import matching_view, run_passes
from ledgermatch.operators.pool import unmatched_pool
from ledgermatch.plans.context import Reconciliation
from ledgermatch.schema import CANONICAL_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_on_the_id_leave_the_store_where_it_is(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = Reconciliation(spark, small).store
        matches = spark.createDataFrame([("a", "b")], "internal_id string, external_id string")
        steps = plan(unmatched_pool(store, matches))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The ids of the matches are shuffled, the rows of the store are not.
    assert "SortMergeJoin" in steps
    store_side = steps.split("SortMergeJoin")[1].split("+- Sort")[0]
    assert "Scan parquet" in store_side and "Exchange" not in store_side


def test_all_passes_share_one_shuffle(spark):
    rows = [
        row("i1"),
        row("e1", side="external", source="brokersheet"),
        row("i2", qty="7", key="north"),
        row("e2", side="external", source="brokersheet", qty="7", key="south"),
    ]
    run = run_passes(matching_view(spark.createDataFrame(rows, CANONICAL_SCHEMA)))
    assert {n: r.pairs().count() for n, r in run.results.items()} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0}
    # One job wrote the outcomes of all pairing passes.
    tables = {tuple(sorted(run.results[n].outcome.inputFiles())) for n in (1, 2, 3, 4, 6, 7)}
    assert len(tables) == 1 and tables.pop()
