"""Largest one-to-one pairing under a quantity-tolerance rule: the global alternative to greedy choice.

Inside one cell of a pass (equal keys, quantities chained within the
tolerance) an internal i and an external e are candidates exactly when
|q_i - q_e| <= tol.  Every internal thus accepts an interval of the same width
around its quantity, and for intervals of equal width the sweep below is
optimal: walk the externals in quantity order, drop internals whose interval
ends before the external, and give the external to the remaining internal
with the smallest quantity if its interval reaches it.  Cells are independent,
so the whole pairing is the union of the per-cell sweeps.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgermatch.operators.choice import cell_batches, sorted_cells
from ledgermatch.schema import DEFAULT_RULES, Rules

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = T.StructType(
    [T.StructField("internal_id", T.StringType(), True), T.StructField("external_id", T.StringType(), True)]
)


def sweep(internal_q: np.ndarray, internal_id: np.ndarray, external_q: np.ndarray, external_id: np.ndarray, tol: int):
    """Maximum matching of points to equal-width intervals; inputs sorted by quantity."""
    pairs_i, pairs_e = [], []
    k = 0
    for j in range(len(external_q)):
        while k < len(internal_q) and internal_q[k] + tol < external_q[j]:
            k += 1
        if k < len(internal_q) and internal_q[k] - tol <= external_q[j]:
            pairs_i.append(internal_id[k])
            pairs_e.append(external_id[j])
            k += 1
    return pairs_i, pairs_e


def _sweep_sorted(pdf: pd.DataFrame, tol: int) -> pd.DataFrame:
    cell = pdf["cell"].to_numpy()
    side = pdf["s"].to_numpy()
    q = pdf["q"].to_numpy(dtype=np.int64)
    ids = pdf["id"].to_numpy()
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    ends = np.r_[starts[1:], len(cell)]
    out_i, out_e = [], []
    for a, b in zip(starts, ends):
        split = a + int(np.searchsorted(side[a:b], 1))
        if split == a or split == b:
            continue
        i, e = sweep(q[a:split], ids[a:split], q[split:b], ids[split:b], tol)
        out_i.extend(i)
        out_e.extend(e)
    return pd.DataFrame({"internal_id": pd.Series(out_i, dtype=object), "external_id": pd.Series(out_e, dtype=object)})


def maximum_pairs(cells: DataFrame, cell_keys: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A maximum one-to-one pairing over the cells of a tolerance-only pass.

    ``cells`` comes from ``pass_cells``: one row per pool row with ``s``,
    ``id`` and ``q`` (millionths above the cell minimum).  Rows are sorted by
    (cell, side, quantity, id) per partition and swept in one pass.
    """
    tol = rules.tolerance_micros
    prepared = sorted_cells(cells, cell_keys, ["id", "q"], ["s", "q", "id"])
    return prepared.mapInPandas(cell_batches(lambda pdf: _sweep_sorted(pdf, tol)), schema=PAIR_SCHEMA)
