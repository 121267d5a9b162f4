"""One-to-one choice among candidate pairs without materialising them.

The matching rule pairs internal and external rows greedily: repeatedly keep
every candidate pair whose two sides are each other's smallest remaining
transaction id, drop both, until none is left.  That fixpoint equals *serial
choice*: internals in id order each take their smallest free candidate.

Candidates never cross an equi-key block, and inside a block they never cross
a gap wider than the tolerance in the sorted quantities (or the date window in
the sorted effective dates).  Blocks are therefore cut into independent
*cells*:

* a cell whose quantity span is within the tolerance (and date span within the
  window) is complete - every internal is a candidate of every external - and
  serial choice is a zip: the k-th internal by id takes the k-th external by id.
  This runs as two distributed rank computations and an equi-join.
* any other cell goes through ``serial_choice`` in a grouped pandas function.
* a cell of that kind too large for one task is cut into slices by id on both
  sides, which meet in rounds (``choose_in_slices``).

Ranks are computed in two levels so that one hot cell is never sorted by a
single task: rows are bucketed by a fixed-length prefix of their id (prefix
order agrees with id order), bucket sizes are summed into offsets, and the rank
is the offset plus the row number inside the bucket.
"""

from __future__ import annotations

import heapq
import sys
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.session import written

# The grouped function is shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Length of the id prefix used as the rank bucket ("fundledger_" plus three hex digits).
RANK_BUCKET_PREFIX = 14

# Complete cells with more rows than this are zipped by distributed ranks
# instead of inside one Python call.
LARGE_CELL_ROWS = 20_000


def rank_by_id(df: DataFrame, group: list[str], id_col: str, rank_col: str = "rank") -> DataFrame:
    """1-based rank of ``id_col`` inside each ``group``, without sorting a whole group in one task."""
    bucket = F.substring(F.col(id_col), 1, RANK_BUCKET_PREFIX)
    df = df.withColumn("_bucket", bucket)
    sizes = df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    wo = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wo), F.lit(0))).drop("_size")
    wb = Window.partitionBy(*group, "_bucket").orderBy(id_col)
    ranked = df.join(offsets, [*group, "_bucket"]).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(wb)).cast("long")
    )
    return ranked.drop("_bucket", "_offset")


CHOICE_SCHEMA = T.StructType(
    [
        T.StructField("internal_id", T.StringType(), True),
        T.StructField("external_id", T.StringType(), True),
        T.StructField("n_candidates", T.LongType(), True),
    ]
)


class _MinTree:
    """Minimum over index ranges of values that can be changed (an iterative segment tree)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        size = 1
        while size < max(n, 1):
            size *= 2
        self.size = size
        self.tree = np.full(2 * size, _NONE, dtype=np.int64)
        self.tree[size : size + n] = values
        lo = size
        while lo > 1:
            hi, lo = lo, lo // 2
            self.tree[lo:hi] = np.minimum(self.tree[2 * lo : 2 * hi : 2], self.tree[2 * lo + 1 : 2 * hi : 2])

    def query(self, lo: int, hi: int) -> int:
        best = _NONE
        lo += self.size
        hi += self.size
        tree = self.tree
        while lo < hi:
            if lo & 1:
                best = min(best, tree[lo])
                lo += 1
            if hi & 1:
                hi -= 1
                best = min(best, tree[hi])
            lo //= 2
            hi //= 2
        return int(best)

    def put(self, pos: int, value: int) -> None:
        i = pos + self.size
        self.tree[i] = value
        i //= 2
        while i:
            self.tree[i] = min(self.tree[2 * i], self.tree[2 * i + 1])
            i //= 2


_NONE = np.iinfo(np.int64).max


class _InRange:
    """Externals laid out in order of a value; an internal may take those whose value is near its own.

    Externals are known by their rank in id order, here and below.
    """

    def __init__(self, ranks: np.ndarray, values: np.ndarray, free: np.ndarray, asked: np.ndarray, reach: int):
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        self.lo = np.searchsorted(sorted_values, asked - reach, side="left")
        self.hi = np.searchsorted(sorted_values, asked + reach, side="right")
        self.position = dict(zip(ranks[order].tolist(), range(len(ranks))))
        self.tree = _MinTree(np.where(free[ranks[order]], ranks[order], _NONE))

    def count(self, k: int) -> int:
        return int(self.hi[k] - self.lo[k])

    def allows(self, k: int, rank: int) -> bool:
        return rank in self.position and self.lo[k] <= self.position[rank] < self.hi[k]

    def smallest(self, k: int) -> int:
        return self.tree.query(int(self.lo[k]), int(self.hi[k]))

    def remove(self, rank: int) -> None:
        self.tree.put(self.position[rank], _NONE)

    def restore(self, rank: int) -> None:
        self.tree.put(self.position[rank], rank)


class _OtherGroup:
    """Externals in groups (trade days, institutions); an internal may take any but those of its own group.

    A missing group differs from every other.  Each group offers its free
    externals in id order through one entry of a heap.
    """

    def __init__(self, ranks: np.ndarray, groups: list, free: np.ndarray, asked: list):
        self.asked = asked
        self.group = dict(zip(ranks.tolist(), groups))
        self.free = {rank for rank in self.group if free[rank]}
        self.sizes = Counter(g for g in groups if g is not None)
        queues: dict = {}
        for rank, group in self.group.items():
            queues.setdefault(group, []).append(rank)
        self.queues = {group: iter(queue) for group, queue in queues.items()}
        self.heap: list[int] = []
        for group in queues:
            self._offer_next(group)

    def _offer_next(self, group) -> None:
        rank = next((r for r in self.queues[group] if r in self.free), None)
        if rank is not None:
            heapq.heappush(self.heap, rank)

    def count(self, k: int) -> int:
        return len(self.group) - self.sizes.get(self.asked[k], 0)

    def allows(self, k: int, rank: int) -> bool:
        return rank in self.group and (self.asked[k] is None or self.group[rank] != self.asked[k])

    def smallest(self, k: int) -> int:
        held = []
        while self.heap:
            rank = self.heap[0]
            if rank not in self.free:
                heapq.heappop(self.heap)
                self._offer_next(self.group[rank])
            elif not self.allows(k, rank):
                held.append(heapq.heappop(self.heap))
            else:
                break
        best = self.heap[0] if self.heap else _NONE
        for rank in held:
            heapq.heappush(self.heap, rank)
        return best

    def remove(self, rank: int) -> None:
        self.free.discard(rank)

    def restore(self, rank: int) -> None:
        self.free.add(rank)
        heapq.heappush(self.heap, rank)


def _groups(values: np.ndarray) -> list:
    return [None if v is None or v != v else v for v in values]


def _choose(
    internals: dict[str, np.ndarray], externals: dict[str, np.ndarray], tolerance: int, window_days: int | None, residual: str | None, counted: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """For each internal the rank of the external it takes (-1 for none) and its number of candidates.

    Without a window or a residual the candidates are a range of the externals
    in order of quantity.  Otherwise externals are kept by exact quantity,
    each with a structure over days or groups; quantities are whole millionths,
    so the number of them within the tolerance has a fixed bound.  Rows marked
    ``taken`` count as candidates but take no part in the choice.  Unless
    candidates are ``counted``, the choice ends with the last free external.
    """
    n, m = len(internals["id"]), len(externals["id"])
    iq = np.asarray(internals["q"], dtype=np.int64)
    eq = np.asarray(externals["q"], dtype=np.int64)
    free = ~np.asarray(externals.get("taken", np.zeros(m, dtype=bool)), dtype=bool)
    waiting = ~np.asarray(internals.get("taken", np.zeros(n, dtype=bool)), dtype=bool)
    both = window_days is not None and residual is not None
    if window_days is None and residual is None:
        parts, part_of = [_InRange(np.arange(m), eq, free, iq, tolerance)], np.zeros(m, dtype=np.int64)
        lo, hi = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    else:
        days = [np.asarray(side["d"], dtype=np.int64) for side in (internals, externals) if window_days is not None]
        # One part for each quantity, or for each quantity and day if days matter besides groups.
        values, part_of = np.unique(np.stack((eq, days[1] if both else 0 * eq), 1), axis=0, return_inverse=True)
        lo = np.searchsorted(values[:, 0], iq - tolerance, side="left")
        hi = np.searchsorted(values[:, 0], iq + tolerance, side="right")
        members = np.split(np.argsort(part_of, kind="stable"), np.cumsum(np.bincount(part_of))[:-1])
        if residual is None:
            parts = [_InRange(ranks, days[1][ranks], free, days[0], window_days) for ranks in members]
        else:
            asked, groups = (_groups(side["td" if residual == "date_diff" else "key"]) for side in (internals, externals))
            parts = [_OtherGroup(ranks, [groups[r] for r in ranks], free, asked) for ranks in members]
    barred = internals.get("barred", [None] * n)
    rank_of = {e: r for r, e in enumerate(externals["id"])} if any(b is not None for b in barred) else {}
    chosen = np.full(n, -1, dtype=np.int64)
    counts = np.zeros(n, dtype=np.int64)
    open_externals = int(free.sum())
    for k in range(n):
        if not open_externals and not counted:
            break
        near = range(lo[k], hi[k])
        if both:
            near = [j for j in near if abs(values[j, 1] - days[0][k]) <= window_days]
        counts[k] = sum(parts[j].count(k) for j in near)
        hidden = [rank_of[e] for e in (barred[k] if barred[k] is not None else ()) if e in rank_of]
        hidden = [r for r in hidden if part_of[r] in near and parts[part_of[r]].allows(k, r)]
        counts[k] -= len(hidden)
        if not counts[k] or not waiting[k]:
            continue
        hidden = [r for r in hidden if free[r]]
        for r in hidden:
            parts[part_of[r]].remove(r)
        best = min(parts[j].smallest(k) for j in near)
        if best != _NONE:
            chosen[k] = best
            free[best] = False
            open_externals -= 1
            parts[part_of[best]].remove(best)
        for r in hidden:
            parts[part_of[r]].restore(r)
    return chosen, counts


def choose_pairs(
    internals: dict[str, np.ndarray], externals: dict[str, np.ndarray], tolerance: int, window_days: int | None, residual: str | None
) -> np.ndarray:
    """Serial choice as positions: for each internal that of its external, or -1; both sides given sorted by id."""
    if len(internals["id"]) == len(externals["id"]) == 1:
        a, b = ({name: side[name][0] for name in ("q", "d", "key", "td")} for side in (internals, externals))
        fits = abs(a["q"] - b["q"]) <= tolerance and (window_days is None or abs(a["d"] - b["d"]) <= window_days)
        if residual is not None:
            name = "td" if residual == "date_diff" else "key"
            fits = fits and (a[name] is None or a[name] != b[name])
        return np.array([0 if fits else -1])
    return _choose(internals, externals, tolerance, window_days, residual, counted=False)[0]


def serial_choice(
    internals: dict[str, np.ndarray],
    externals: dict[str, np.ndarray],
    tolerance: int,
    window_days: int | None = None,
    residual: str | None = None,
) -> tuple[list, list, list]:
    """Serial choice inside one cell; both sides given sorted by id.

    Each side is a dict of arrays: ``id`` and ``q`` (quantity in millionths,
    relative to the cell); ``d`` (effective day) when a window applies; ``key``
    for the institution-differs residual and ``td`` (trade day) for the
    date-differs residual.  ``barred`` may list, for an internal, the externals
    it must not take.  Returns, for every internal that has a candidate, its
    id, its chosen external (None when all its candidates were taken) and its
    number of candidates.
    """
    if not len(internals["id"]) or not len(externals["id"]):
        return [], [], []
    chosen, counts = _choose(internals, externals, tolerance, window_days, residual)
    some = np.flatnonzero(counts)
    taken = [externals["id"][r] if r >= 0 else None for r in chosen[some]]
    return [internals["id"][k] for k in some], taken, counts[some].tolist()


def _choice_frame(internal_ids: list, external_ids: list, n_candidates: list) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "internal_id": pd.Series(internal_ids, dtype=object),
            "external_id": pd.Series(external_ids, dtype=object),
            "n_candidates": pd.Series(n_candidates, dtype=np.int64),
        }
    )


def _choose_sorted(pdf: pd.DataFrame, fields: list[str], tolerance: int, window_days, residual) -> pd.DataFrame:
    """Serial choice for every cell of a frame sorted by (cell, s, id).

    A complete cell (every internal a candidate of every external) is zipped
    directly: the k-th internal by id takes the k-th external by id.
    """
    cell = pdf["cell"].to_numpy()
    side = pdf["s"].to_numpy()
    complete = pdf["complete"].to_numpy()
    cols = {f: pdf[f].to_numpy() for f in fields}
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    ends = np.r_[starts[1:], len(cell)]
    out_int, out_ext, out_n = [], [], []
    for a, b in zip(starts, ends):
        split = a + int(np.searchsorted(side[a:b], 1))
        if split == a or split == b:
            continue
        if complete[a]:
            n_ext = b - split
            taken = min(split - a, n_ext)
            out_int.extend(cols["id"][a:split])
            out_ext.extend(cols["id"][split : split + taken])
            out_ext.extend([None] * (split - a - taken))
            out_n.extend([n_ext] * (split - a))
            continue
        internals = {f: cols[f][a:split] for f in fields}
        externals = {f: cols[f][split:b] for f in fields}
        i, e, n = serial_choice(internals, externals, tolerance, window_days, residual)
        out_int.extend(i)
        out_ext.extend(e)
        out_n.extend(n)
    return _choice_frame(out_int, out_ext, out_n)


def _choice_fields(cells: DataFrame, window_days: int | None, residual: str | None) -> list[str]:
    """The columns that a choice under these rules reads."""
    extra = {"d": window_days is not None, "key": residual == "institution_diff", "td": residual == "date_diff"}
    return ["id", "q", *[name for name, used in extra.items() if used], *[c for c in cells.columns if c == "barred"]]


def choose_in_cells(
    cells: DataFrame,
    cell_keys: list[str],
    tolerance: int,
    window_days: int | None,
    residual: str | None,
) -> DataFrame:
    """Run the one-to-one choice for every cell, many cells per Arrow batch.

    Rows are hash-partitioned by cell and sorted by (cell, side, id) inside
    each partition; a ``mapInPandas`` function walks the sorted batches and
    carries a cell that straddles two batches over to the next one.  Only the
    needed columns are sent to Python.
    """
    fields = _choice_fields(cells, window_days, residual)
    prepared = sorted_cells(cells, cell_keys, ["complete", *fields], ["s", "id"])
    return prepared.mapInPandas(
        cell_batches(lambda pdf: _choose_sorted(pdf, fields, tolerance, window_days, residual)), schema=CHOICE_SCHEMA
    )


def sorted_cells(cells: DataFrame, cell_keys: list[str], fields: list[str], order: list[str]) -> DataFrame:
    """Rows hash-partitioned by cell and sorted by (cell, *order) inside each partition."""
    cell = F.concat_ws("\u001f", *[F.col(c).cast("string") for c in cell_keys]).alias("cell")
    return cells.select(cell, "s", *[f for f in fields if f != "s"]).repartition("cell").sortWithinPartitions(
        "cell", *order
    )


def cell_batches(process):
    """A ``mapInPandas`` function applying ``process`` to whole cells of sorted batches.

    A cell that straddles two Arrow batches is carried over and completed with
    the next batch before ``process`` sees it.
    """

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf["cell"].iloc[-1]
            tail = (pdf["cell"] == last).to_numpy()
            carry = pdf[tail]
            done = pdf[~tail]
            if len(done):
                yield process(done)
        if carry is not None and len(carry):
            yield process(carry)

    return run


@dataclass(frozen=True)
class PassRule:
    """What one pass asks of the rows of a component: who takes part, what must be equal, and what makes a candidate."""

    number: int
    transfer: bool
    external_sources: tuple[str, ...] | None
    eligible_only: bool
    equal: tuple[str, ...]
    tolerance: int
    window_days: int | None
    residual: str | None


COMPONENT_SCHEMA = T.StructType([T.StructField("pass", T.IntegerType(), True), *CHOICE_SCHEMA.fields])


def _run_rule(pdf: pd.DataFrame, free: np.ndarray, rule: PassRule) -> pd.DataFrame:
    """The outcome of one pass over the free rows of whole components."""
    internal = (pdf["s"] == 0).to_numpy()
    external = ~internal
    if rule.eligible_only:
        internal = internal & pdf["eligible"].to_numpy(dtype=bool)
    if rule.external_sources is not None:
        external = external & pdf["source"].isin(rule.external_sources).to_numpy()
    use = free & (pdf["transfer"].to_numpy(dtype=bool) == rule.transfer) & (internal | external)
    for name in rule.equal:
        use &= pdf[name].notna().to_numpy()
    rows = pdf[use]
    cells = rows.groupby(["cell", *rule.equal], sort=False)
    rows = rows.assign(cell=cells.ngroup())
    # Cells with rows of one side only have nothing to choose.
    by_cell = rows.groupby("cell", sort=False)
    rows = rows[(by_cell["s"].transform("min") < by_cell["s"].transform("max")).to_numpy(dtype=bool)]
    by_cell = rows.groupby("cell", sort=False)
    spans = [("q", rule.tolerance)] + ([("d", rule.window_days)] if rule.window_days is not None else [])
    complete = np.full(len(rows), rule.residual is None)
    for name, reach in spans:
        complete &= (by_cell[name].transform("max") - by_cell[name].transform("min") <= reach).to_numpy(dtype=bool)
    if "barred" in rows:
        complete &= ~rows["barred"].notna().groupby(rows["cell"]).transform("max").to_numpy(dtype=bool)
    rows = rows.assign(complete=complete).sort_values("cell", kind="stable")
    fields = ["id", "q", "d", "key", "td", *[c for c in rows.columns if c == "barred"]]
    if rows.empty:
        return _choice_frame([], [], [])
    return _choose_sorted(rows, fields, rule.tolerance, rule.window_days, rule.residual)


def run_rules(pdf: pd.DataFrame, rules: list[PassRule]) -> pd.DataFrame:
    """All passes in turn over whole components sorted by (cell, s, id), each on the rows that earlier ones left free."""
    free = np.ones(len(pdf), dtype=bool)
    found = []
    for rule in rules:
        outcome = _run_rule(pdf, free, rule)
        pairs = outcome[outcome["external_id"].notna()]
        free &= ~pdf["id"].isin(pd.concat([pairs["internal_id"], pairs["external_id"]])).to_numpy()
        found.append(outcome.assign(**{"pass": np.int32(rule.number)}))
    return pd.concat(found, ignore_index=True)[COMPONENT_SCHEMA.names]


def choose_in_components(rows: DataFrame, rules: list[PassRule]) -> DataFrame:
    """Run several passes over components of rows (``cell``) that no pass pairs across, after a single shuffle.

    Returns what ``choose_in_cells`` gives for each pass, with the number of the pass.
    """
    if not rules:
        return rows.sparkSession.createDataFrame([], COMPONENT_SCHEMA)
    return rows.repartition("cell").sortWithinPartitions("cell", "s", "id").mapInPandas(
        cell_batches(lambda pdf: run_rules(pdf, rules)), schema=COMPONENT_SCHEMA
    )


def zip_complete(cells: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Serial choice in complete cells: the k-th internal by id takes the k-th external by id.

    Every internal of such a cell gets a row: its external (null when the cell
    has fewer externals) and n_candidates = the number of externals in the cell.
    """
    internals = rank_by_id(cells.where(F.col("s") == 0), cell_keys, "id").select(
        *cell_keys, F.col("id").alias("internal_id"), "rank", F.col("n_ext").alias("n_candidates")
    )
    externals = rank_by_id(cells.where(F.col("s") == 1), cell_keys, "id").select(
        *cell_keys, F.col("id").alias("external_id"), "rank"
    )
    return internals.join(externals, [*cell_keys, "rank"], "left").select(
        "internal_id", "external_id", F.col("n_candidates").cast("long")
    )


def _meet(pdf: pd.DataFrame, fields: list[str], tolerance: int, window_days, residual) -> pd.DataFrame:
    """Let the internals of each meeting choose among its externals; returns all rows with what became of them."""
    pdf = pdf.reset_index(drop=True)
    meeting, side = pdf["cell"].to_numpy(), pdf["s"].to_numpy()
    starts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
    cols = {f: pdf[f].to_numpy() for f in [*fields, "taken"]}
    taken, partner, counts = pdf["taken"].to_numpy(copy=True), pdf["partner"].to_numpy(dtype=object, copy=True), pdf["n_candidates"].to_numpy(copy=True)
    for a, b in zip(starts, np.r_[starts[1:], len(pdf)]):
        split = a + int(np.searchsorted(side[a:b], 1))
        if split in (a, b):
            continue
        sides = [{f: values[lo:hi] for f, values in cols.items()} for lo, hi in ((a, split), (split, b))]
        chosen, found = _choose(*sides, tolerance, window_days, residual)
        counts[a:split] += found
        got = np.flatnonzero(chosen >= 0)
        partner[a + got] = cols["id"][split + chosen[got]]
        taken[a + got] = taken[split + chosen[got]] = True
    return pdf.drop(columns="cell").assign(taken=taken, partner=partner, n_candidates=counts)


def choose_in_slices(
    cells: DataFrame, cell_keys: list[str], tolerance: int, window_days: int | None, residual: str | None, slice_rows: int
) -> DataFrame:
    """Serial choice in cells too large for one task, with the result of ``choose_in_cells``.

    Both sides of a cell are cut into slices of ``slice_rows`` by id.  In round
    t the a-th slice of internals meets the (t - a)-th slice of externals, all
    such meetings at once; what is still open moves on to the next slice.  So
    an internal tries externals in id order, and an external meets internals in
    id order, which is all that serial choice asks for.  No task holds more
    than two slices, and a cell with I and E of them takes I + E - 1 rounds.
    """
    spark = cells.sparkSession
    fields = _choice_fields(cells, window_days, residual)
    cell = F.concat_ws("\u001f", *[F.col(c).cast("string") for c in cell_keys]).alias("block")
    ranked = rank_by_id(cells.select(cell, "s", "n_int", "n_ext", *fields), ["block", "s"], "id")
    others = F.ceil(F.when(F.col("s") == 0, F.col("n_ext")).otherwise(F.col("n_int")) / slice_rows)
    rows = ranked.select(
        "block",
        "s",
        *fields,
        F.floor((F.col("rank") - 1) / slice_rows).cast("int").alias("slice"),
        others.cast("int").alias("others"),
        F.lit(False).alias("taken"),
        F.lit(None).cast("string").alias("partner"),
        F.lit(0).cast("long").alias("n_candidates"),
    )
    rows = written(rows, "cell-slices")
    rounds = rows.agg(F.max(F.col("slice") + F.col("others"))).first()[0] or 0
    meeting = cell_batches(lambda pdf: _meet(pdf, fields, tolerance, window_days, residual))
    current, finished = rows.limit(0), []
    for number in range(rounds):
        present = current.where(F.col("slice") + F.col("others") > number).unionByName(rows.where(F.col("slice") == number))
        other = F.when(F.col("s") == 0, number - F.col("slice")).otherwise(F.col("slice"))
        together = present.withColumn("cell", F.concat_ws("\u001f", "block", other.cast("string")))
        together = together.repartition("cell").sortWithinPartitions("cell", "s", "id")
        current = written(together.mapInPandas(meeting, rows.schema), "cell-slices")
        finished.append(current.where((F.col("s") == 0) & (F.col("slice") + F.col("others") == number + 1)))
    if not finished:
        return spark.createDataFrame([], CHOICE_SCHEMA)
    outcome = reduce(DataFrame.unionAll, finished).where(F.col("n_candidates") > 0)
    return outcome.select(F.col("id").alias("internal_id"), F.col("partner").alias("external_id"), "n_candidates")
