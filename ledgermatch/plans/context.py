"""One reconciliation over a folder of landed tables: store, matching run and derived views.

The store is written once and the matching run is checkpointed.  Every view
built from them shares both, so a report does not re-run the normalisers or the
passes, and reads only its own columns of the store.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.matching import MatchingRun, matching_view, run_passes
from ledgermatch.operators.pool import unmatched_pool, with_status
from ledgermatch.schema import CANONICAL_COLUMNS, DEFAULT_RULES, Rules
from ledgermatch.session import written_by
from ledgermatch.sources.store import slim_store_rows, store_rows
from ledgermatch.sources.tables import LandedTables


@dataclass
class Reconciliation:
    """Store, matching run and views over one folder of landed tables.

    ``store_path`` points at a store a writing job already produced (for
    example the ``store`` folder of the ingest job); the views then read it
    instead of rebuilding the store from the landed tables.  ``payloads=False``
    leaves the source row JSON out of the store, for views that don't return it.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES
    run_ts: datetime | None = None
    store_path: str | None = None
    payloads: bool = True
    _store: DataFrame | None = field(default=None, repr=False)
    _run: MatchingRun | None = field(default=None, repr=False)
    _matches: DataFrame | None = field(default=None, repr=False)

    @property
    def tables(self) -> LandedTables:
        return LandedTables(self.spark, self.folder)

    @property
    def store(self) -> DataFrame:
        """The transaction store built from every landed row, one row per id."""
        if self._store is None:
            if self.store_path:
                self._store = self.spark.read.parquet(self.store_path).select(*CANONICAL_COLUMNS)
            else:
                rows = store_rows(self.tables) if self.payloads else slim_store_rows(self.tables, self.rules)
                self._store = written_by(rows, "store", "transaction_id")
        return self._store

    @property
    def run(self) -> MatchingRun:
        """The seven passes over the store, starting from an empty match table."""
        if self._run is None:
            pool = matching_view(unmatched_pool(self.store, None), self.rules)
            self._run = run_passes(pool, self.rules, self.run_ts or self.as_of())
        return self._run

    @property
    def matches(self) -> DataFrame:
        """Match rows of the full run."""
        if self._matches is None:
            self._matches = self.run.matches()
        return self._matches

    def as_of(self) -> datetime:
        """The time of the latest delivery in the store; a run without a given time is stamped with it.

        Stamping by the data rather than the clock makes a rerun over the same
        deliveries write identical rows.
        """
        latest = self.store.agg(F.max("ingested_at").alias("t")).collect()[0]["t"]
        return latest or datetime(1970, 1, 1)

    def pool(self) -> DataFrame:
        return unmatched_pool(self.store, self.matches)

    def status(self) -> DataFrame:
        return with_status(self.store, self.matches)
