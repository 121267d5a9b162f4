"""Reference SQL statements by query name (see ``reference_sql``)."""

from __future__ import annotations

from ledgermatch.plans.reference_sql import STATEMENTS


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB statement over the landed tables registered as views."""
    return dict(STATEMENTS)
