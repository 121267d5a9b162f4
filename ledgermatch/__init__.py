"""Two-ledger fund transaction matching on Spark DataFrames.

The package normalises an internal ledger export and two external confirmation
sources (a sheet and a fixed-width text feed) into one canonical row shape with
signed decimal quantities, keeps an append-only transaction store, pairs the two
sides one to one under a sequence of matching passes, applies manual decisions,
archives stale rows and produces monthly reports.  Everything is a DataFrame
plan; the only Python inside tasks is the grouped one-to-one choice for blocks
whose candidate graph is not complete.
"""

from ledgermatch.schema import CANONICAL_COLUMNS, Rules

__all__ = ["CANONICAL_COLUMNS", "Rules"]
