"""Cells with more rows than one task should hold: resolved in slices, with the pairs of the literal rules."""

from __future__ import annotations

import datetime as dt
import random

import brute_force
import numpy as np
import pytest
from test_matching import row
from ledgermatch.operators.matching import matching_view, run_passes
from ledgermatch.schema import CANONICAL_SCHEMA

START = dt.date(2026, 2, 2)


def crowd(seed: int, types: tuple[str, ...]) -> list[tuple]:
    """Made-up rows of one fund whose quantities, days and institutions all lie close together."""
    rng = random.Random(seed)
    rows = []
    for k in range(70):
        side = rng.choice(["internal", "external"])
        rows.append(
            row(
                f"{rng.randrange(10**6):06d}-{k}",
                side=side,
                domain=rng.choice(["External", "House"]),
                source="fundledger" if side == "internal" else rng.choice(["brokersheet", "agentfeed"]),
                ttype=rng.choice(types),
                qty=f"7.0000{rng.randrange(40):02d}",
                trade=START + dt.timedelta(days=rng.choice([0, 0, 0, 1, 40])),
                settle=rng.choice([None, START, START + dt.timedelta(days=rng.randrange(80))]),
                key=rng.choice(["north", "north", "south", None]),
            )
        )
    return rows


@pytest.mark.parametrize("types", [("Subscription",), ("Transfer (Redemption)",)])
@pytest.mark.parametrize("barring", [False, True])
def test_slices_equal_the_literal_rules(spark, types, barring):
    store = spark.createDataFrame(crowd(len(types[0]) + barring, types), CANONICAL_SCHEMA)
    rows = [r.asDict() for r in store.collect()]
    apart: set[tuple[str, str]] = set()
    if barring:  # what the rules would pair first is ruled out
        apart = {pair for pairs in brute_force.full_run(rows).values() for pair in pairs if pair[1]}
    barred = spark.createDataFrame(sorted(apart), "internal_id string, external_id string") if barring else None
    expected = brute_force.full_run(rows, apart)
    result = run_passes(matching_view(store), large_cell_rows=12, barred=barred)
    for number, found in result.results.items():
        assert sorted((r["internal_id"], r["external_id"]) for r in found.pairs().collect()) == expected[number], number
    counts = {r["pass"]: (r["candidates"], r["pairs"]) for r in result.counts().collect()}
    assert counts == brute_force.candidate_counts(rows, apart)
    assert sum(len(pairs) for pairs in expected.values()) > 5
