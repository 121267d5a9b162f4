"""The seven matching passes over the unmatched pool.

Passes 1-4 pair internal rows with external confirmations on exact keys and a
quantity tolerance (trades on equal trade date, transfers within a settlement
window), pass 5 flags transfers that may be split across several
confirmations, and passes 6-7 pair near matches that differ in institution or
in trade date.  Each pass sees only the rows no earlier pass used.

Trade passes (1, 2, 6, 7) and transfer passes (3, 4, 5) touch disjoint
transaction types, so they run as two independent chains.

No pass pairs rows of different *components*: quantity runs of one ISIN and
type, for transfers also of one institution.  Rows are shuffled by component
once, and all pairing passes run on a component where it lies.  Only components
too large for one task go through the passes one by one, each with shuffles of
its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.ids import match_id
from ledgermatch.operators.choice import (
    LARGE_CELL_ROWS,
    PassRule,
    choose_in_cells,
    choose_in_components,
    choose_in_slices,
    zip_complete,
)
from ledgermatch.schema import (
    AUTO_MATCHED,
    DATE_DIFF,
    DEFAULT_RULES,
    EXTERNAL,
    FEED,
    INSTITUTION_DIFF,
    INTERNAL,
    MATCH_COLUMNS,
    PARTIAL,
    SHEET,
    SPLIT_CANDIDATE,
    TRADE_TYPES,
    TRANSFER_TYPES,
    Rules,
)
from ledgermatch.session import cut_lineage, written

TRADE_BLOCK = ("isin", "institution_key", "transaction_type", "trade_date")
TRANSFER_BLOCK = ("isin", "institution_key", "transaction_type")


@dataclass(frozen=True)
class PassSpec:
    """One pairing pass: which rows take part and what makes a candidate pair."""

    number: int
    types: tuple[str, ...]
    external_sources: tuple[str, ...] | None
    block: tuple[str, ...]
    windowed: bool
    eligible_only: bool
    residual: str | None
    status: str
    partial_reason: str | None


PASS_1 = PassSpec(1, TRADE_TYPES, (SHEET,), TRADE_BLOCK, False, False, None, AUTO_MATCHED, None)
PASS_2 = PassSpec(2, TRADE_TYPES, (FEED,), TRADE_BLOCK, False, True, None, AUTO_MATCHED, None)
PASS_3 = PassSpec(3, TRANSFER_TYPES, (SHEET,), TRANSFER_BLOCK, True, False, None, AUTO_MATCHED, None)
PASS_4 = PassSpec(4, TRANSFER_TYPES, (FEED,), TRANSFER_BLOCK, True, True, None, AUTO_MATCHED, None)
PASS_6 = PassSpec(
    6,
    TRADE_TYPES,
    None,
    ("isin", "transaction_type", "trade_date"),
    False,
    False,
    "institution_diff",
    PARTIAL,
    INSTITUTION_DIFF,
)
PASS_7 = PassSpec(7, TRADE_TYPES, None, TRANSFER_BLOCK, False, False, "date_diff", PARTIAL, DATE_DIFF)
PAIRING_PASSES = {p.number: p for p in (PASS_1, PASS_2, PASS_3, PASS_4, PASS_6, PASS_7)}
#: Column of a pool that lists, per internal row, the externals it must not be paired with.
BARRED = "barred"
TRADE_CHAIN = (1, 2, 6, 7)
TRANSFER_CHAIN = (3, 4)
SPLIT_PASS = 5


def eligible_for_feed(raw_payload, rules: Rules = DEFAULT_RULES):
    """Whether an internal row may match the text feed, read from its source row JSON."""
    domain = F.get_json_object(raw_payload, "$.TradeDomain")
    native = F.get_json_object(raw_payload, "$.TransactionType")
    return F.coalesce(domain.isin(*rules.feed_trade_domains), F.lit(False)) | F.coalesce(
        native.isin(*rules.feed_native_types), F.lit(False)
    )


def without_payload(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Canonical rows with what views read of the source row JSON (eligible, portfolio_code) in its place.

    The JSON makes up most of a row; work that needs no more of it moves far less data this way.
    """
    columns = []
    for c in rows.columns:
        if c == "raw_payload":
            eligible = F.when(F.col("side") == INTERNAL, eligible_for_feed(F.col(c), rules)).otherwise(F.lit(False))
            columns += [eligible.alias("eligible"), portfolio_code(F.col(c)).alias("portfolio_code")]
        else:
            columns.append(F.col(c))
    return rows.select(*columns)


def portfolio_code(raw_payload):
    """The institution's code in the text feed, read from the source row JSON."""
    return F.trim(F.get_json_object(raw_payload, "$.portfolio_code"))


def matching_view(rows: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns the passes read, with eligibility and effective day precomputed once per row."""
    if "eligible" not in rows.columns:
        rows = without_payload(rows, rules)
    effective = F.coalesce(F.col("settlement_date"), F.col("trade_date"))
    return rows.select(
        *extra,
        "transaction_id",
        "source",
        "side",
        "isin",
        "institution_key",
        "transaction_type",
        "quantity",
        "trade_date",
        "settlement_date",
        "eligible",
        F.datediff(effective, F.lit("1970-01-01").cast("date")).alias("eff_day"),
    )


def _pass_rows(pool: DataFrame, spec: PassSpec) -> DataFrame:
    """Rows of both sides that can take part in ``spec``, with side flag ``s``."""
    rows = pool.where(F.col("transaction_type").isin(*spec.types))
    internal = F.col("side") == INTERNAL
    if spec.eligible_only:
        internal = internal & F.col("eligible")
    external = F.col("side") == EXTERNAL
    if spec.external_sources is not None:
        external = external & F.col("source").isin(*spec.external_sources)
    rows = rows.where(internal | external)
    for c in spec.block:
        rows = rows.where(F.col(c).isNotNull())
    if spec.windowed:
        rows = rows.where(F.col("eff_day").isNotNull())
    if spec.residual == "date_diff":
        rows = rows.where(F.col("trade_date").isNotNull())
    return rows.select(
        *spec.block,
        F.when(F.col("side") == INTERNAL, 0).otherwise(1).alias("s"),
        F.col("transaction_id").alias("id"),
        "quantity",
        F.col("eff_day").alias("d"),
        F.col("institution_key").alias("key"),
        F.datediff(F.col("trade_date"), F.lit("1970-01-01").cast("date")).alias("td"),
        *[c for c in pool.columns if c == BARRED],
    )


def without_barred(pool: DataFrame, barred: DataFrame | None) -> DataFrame:
    """The pool with a list, per internal row, of the externals it must not be paired with.

    ``barred`` holds (internal_id, external_id) of pairs that people took
    apart; both rows stay free for any other partner.
    """
    if barred is None:
        return pool
    lists = barred.where(F.col("internal_id").isNotNull() & F.col("external_id").isNotNull()).groupBy(
        F.col("internal_id").alias("transaction_id")
    ).agg(F.collect_set("external_id").alias(BARRED))
    return pool.drop(BARRED).join(lists, "transaction_id", "left")


def _label_cells(rows: DataFrame, keys: list[str], order_col: str, gap, label: str, extra_aggs: list) -> DataFrame:
    """Cut each ``keys`` group into runs of ``order_col`` separated by steps wider than ``gap``.

    Works on the distinct values of ``order_col`` per group (one small row per
    value with its side counts), never on the rows, so a hot group with many
    equal values stays small.  Returns the values with the run label and the
    run totals: n_int, n_ext and ``extra_aggs`` over the run.
    """
    values = rows.groupBy(*keys, order_col).agg(
        F.count_if(F.col("s") == 0).alias("_vi"),
        F.count_if(F.col("s") == 1).alias("_ve"),
        *[agg.alias(f"_v{name}") for name, agg in extra_aggs],
    )
    w = Window.partitionBy(*keys).orderBy(order_col)
    step = F.col(order_col) - F.lag(order_col).over(w)
    values = values.withColumn(
        label,
        F.sum(F.when(step > gap, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # Same partitioning as the window above (keys), so the run totals need no new shuffle.
    run = Window.partitionBy(*keys, label)
    values = values.withColumn("n_int", F.sum("_vi").over(run)).withColumn("n_ext", F.sum("_ve").over(run))
    for name, agg in extra_aggs:
        fn = F.min if name.endswith("min") else F.max
        values = values.withColumn(name, fn(f"_v{name}").over(run))
    return values.drop("_vi", "_ve", *[f"_v{name}" for name, _ in extra_aggs])


def pass_cells(pool: DataFrame, spec: PassSpec, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, list[str], DataFrame]:
    """Rows of one pass labelled with their cell and the cell's totals.

    Cells are the quantity runs of a block (and, for windowed passes, the
    effective-day runs inside a quantity run).  No candidate pair crosses a
    cell.  Only cells with both sides are kept.  Adds n_int, n_ext,
    ``complete`` and ``q`` (quantity in millionths above the cell minimum).
    Also returns the per-value table the labels came from (one row per
    distinct value of a block, materialised), which is small and tells which
    cells are large without touching the rows.
    """
    rows = _pass_rows(pool, spec)
    tol = F.lit(rules.quantity_tolerance)
    block = list(spec.block)
    # A pair that is ruled out makes its cell incomplete.
    barred = [("_barred", F.max(F.col(BARRED).isNotNull()))] if BARRED in rows.columns else []
    unbarred = ~F.col("_barred") if barred else F.lit(True)
    if not spec.windowed:
        values = _label_cells(
            rows, block, "quantity", tol, "_qcell", [("_qmin", F.min("quantity")), ("_qmax", F.max("quantity")), *barred]
        )
        cell = [*block, "_qcell"]
        values = values.where((F.col("n_int") > 0) & (F.col("n_ext") > 0))
        complete = ((F.col("_qmax") - F.col("_qmin")) <= tol) & unbarred
        if spec.residual is not None:
            complete = F.lit(False)
        values = cut_lineage(values.withColumn("complete", complete).drop("_qmax", "_barred"))
        cells = rows.join(values, [*block, "quantity"])
    else:
        qruns = _label_cells(rows, block, "quantity", tol, "_qcell", [])
        qruns = qruns.where((F.col("n_int") > 0) & (F.col("n_ext") > 0)).select(*block, "quantity", "_qcell")
        rows = rows.join(qruns, [*block, "quantity"])
        window = rules.settlement_window_days
        qcell = [*block, "_qcell"]
        values = _label_cells(
            rows,
            qcell,
            "d",
            F.lit(window),
            "_dcell",
            [
                ("_qmin", F.min("quantity")),
                ("_qmax", F.max("quantity")),
                ("_dmin", F.min("d")),
                ("_dmax", F.max("d")),
                *barred,
            ],
        )
        cell = [*qcell, "_dcell"]
        values = values.where((F.col("n_int") > 0) & (F.col("n_ext") > 0))
        complete = ((F.col("_qmax") - F.col("_qmin")) <= tol) & ((F.col("_dmax") - F.col("_dmin")) <= window) & unbarred
        values = cut_lineage(values.withColumn("complete", complete).drop("_qmax", "_dmin", "_dmax", "_barred"))
        cells = rows.join(values, [*qcell, "d"])
    cells = cells.withColumn("q", ((F.col("quantity") - F.col("_qmin")) * F.lit(1_000_000)).cast("long"))
    return cells, cell, values


def pair_outcome(
    pool: DataFrame, spec: PassSpec, rules: Rules = DEFAULT_RULES, large_cell_rows: int = LARGE_CELL_ROWS
) -> DataFrame:
    """Serial-choice outcome of one pass: (internal_id, external_id, n_candidates).

    One row per internal that has at least one candidate; external_id is the
    chosen partner or null when all its candidates were taken.  Cells of up to
    ``large_cell_rows`` rows are resolved many to a task; larger ones are zipped
    by distributed ranks if complete, and otherwise resolved in slices.
    """
    cells, cell, values = pass_cells(pool, spec, rules)
    large = (F.col("n_int") + F.col("n_ext")) > large_cell_rows
    window = rules.settlement_window_days if spec.windowed else None
    how = (cell, rules.tolerance_micros, window, spec.residual)
    # The small per-value table tells whether any cell is too large for one call.
    kinds = {row["complete"] for row in values.where(large).select("complete").distinct().collect()}
    if not kinds:
        return choose_in_cells(cells, *how)
    # All branches read the cells; materialise them once instead of labelling twice.
    cells = cut_lineage(cells)
    outcome = choose_in_cells(cells.where(~large), *how)
    if True in kinds:
        outcome = outcome.unionByName(zip_complete(cells.where(large & F.col("complete")), cell))
    if False in kinds:
        outcome = outcome.unionByName(choose_in_slices(cells.where(large & ~F.col("complete")), *how, max(large_cell_rows // 2, 1)))
    return outcome


def split_flags(pool: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Transfer internals with two or more same-sign external candidates in the window.

    Externals are counted per (block, sign, effective day) first; each internal
    then meets only the day counts of its own and the two neighbouring
    window-wide day buckets, so the work per internal is bounded by the window,
    not by the size of its block.  Returns (internal_id, n_candidates).
    """
    window = rules.settlement_window_days
    width = window + 1
    keys = [*TRANSFER_BLOCK, "_sign"]
    rows = pool.where(F.col("transaction_type").isin(*TRANSFER_TYPES) & F.col("eff_day").isNotNull())
    for c in TRANSFER_BLOCK:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("_sign", F.signum("quantity").cast("int"))
    internals = rows.where(F.col("side") == INTERNAL).select(
        *keys, F.col("transaction_id").alias("internal_id"), F.col("eff_day").alias("_di"),
        F.floor(F.col("eff_day") / width).alias("_bucket"),
    )
    ext_days = rows.where(F.col("side") == EXTERNAL).groupBy(*keys, F.col("eff_day").alias("_de")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    ext_days = ext_days.withColumn(
        "_bucket", F.explode(F.array(*[F.floor(F.col("_de") / width) + k for k in (-1, 0, 1)]))
    )
    near = internals.join(ext_days, [*keys, "_bucket"]).where(F.abs(F.col("_di") - F.col("_de")) <= window)
    near = near.select("internal_id", "_n")
    if BARRED in pool.columns:
        # Externals that a row must not be paired with do not count for it.
        apart = rows.where(F.col(BARRED).isNotNull()).select(
            *keys, F.col("transaction_id").alias("internal_id"), F.col("eff_day").alias("_di"), F.explode(BARRED).alias("_external")
        )
        others = rows.where(F.col("side") == EXTERNAL).select(*keys, F.col("transaction_id").alias("_external"), F.col("eff_day").alias("_de"))
        apart = apart.join(others, [*keys, "_external"]).where(F.abs(F.col("_di") - F.col("_de")) <= window)
        near = near.unionAll(apart.select("internal_id", F.lit(-1).cast("long")))
    counts = near.groupBy("internal_id").agg(F.sum("_n").cast("long").alias("n_candidates"))
    return counts.where(F.col("n_candidates") >= 2)


def _by_component(pool: DataFrame, rules: Rules, large_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows that may find a partner: those of components one task can hold, and the others (None if there are none).

    The former come as ``choose_in_components`` reads them, the latter as rows of the pool.
    """
    transfer = F.col("transaction_type").isin(*TRANSFER_TYPES)
    able = F.when(transfer, F.col("institution_key").isNotNull() & F.col("eff_day").isNotNull()).otherwise(
        F.col("transaction_type").isin(*TRADE_TYPES) & F.col("trade_date").isNotNull()
    )
    rows = pool.where(F.col("isin").isNotNull() & able).withColumns(
        {
            "_group": F.when(transfer, F.col("institution_key")).otherwise(F.lit("")),
            "s": F.when(F.col("side") == INTERNAL, 0).when(F.col("side") == EXTERNAL, 1),
        }
    )
    keys = ["isin", "transaction_type", "_group"]
    runs = _label_cells(rows, keys, "quantity", F.lit(rules.quantity_tolerance), "_run", [("_qmin", F.min("quantity"))])
    runs = written(runs.where((F.col("n_int") > 0) & (F.col("n_ext") > 0)), "quantity-runs")
    is_large = (F.col("n_int") + F.col("n_ext")) > large_rows
    some_large = not runs.where(is_large).isEmpty()
    rows = rows.join(runs, [*keys, "quantity"])
    small = rows.where(~is_large).select(
        F.concat_ws("\u001f", *keys, F.col("_run").cast("string")).alias("cell"),
        "s",
        F.col("transaction_id").alias("id"),
        ((F.col("quantity") - F.col("_qmin")) * F.lit(1_000_000)).cast("long").alias("q"),
        F.col("eff_day").alias("d"),
        F.col("institution_key").alias("key"),
        F.datediff(F.col("trade_date"), F.lit("1970-01-01").cast("date")).alias("td"),
        "source",
        "eligible",
        transfer.alias("transfer"),
        *[c for c in pool.columns if c == BARRED],
    )
    return small, cut_lineage(rows.where(is_large).select(*pool.columns)) if some_large else None


def pass_rule(spec: PassSpec, rules: Rules) -> PassRule:
    """The pass as ``choose_in_components`` reads it."""
    return PassRule(
        spec.number,
        spec.windowed,
        spec.external_sources,
        spec.eligible_only,
        tuple({"institution_key": "key", "trade_date": "td"}[c] for c in spec.block if c in ("institution_key", "trade_date")),
        rules.tolerance_micros,
        rules.settlement_window_days if spec.windowed else None,
        spec.residual,
    )


def _used_ids(outcome: DataFrame) -> DataFrame:
    pairs = outcome.where(F.col("external_id").isNotNull())
    return pairs.select(F.col("internal_id").alias("transaction_id")).union(
        pairs.select(F.col("external_id").alias("transaction_id"))
    )


@dataclass
class PassResult:
    number: int
    outcome: DataFrame  # pairing passes: internal_id, external_id, n_candidates; pass 5: internal_id, n_candidates

    def match_rows(self, run_ts: datetime) -> DataFrame:
        ts = F.lit(run_ts).cast("timestamp_ntz")
        if self.number == SPLIT_PASS:
            rows = self.outcome.select(
                "internal_id",
                F.lit(None).cast("string").alias("external_id"),
                F.lit(PARTIAL).alias("status"),
                F.lit(SPLIT_CANDIDATE).alias("partial_reason"),
                F.concat(
                    F.col("n_candidates").cast("string"), F.lit(" candidate external row(s); review for split")
                ).alias("reason"),
            )
        else:
            spec = PAIRING_PASSES[self.number]
            rows = self.outcome.where(F.col("external_id").isNotNull()).select(
                "internal_id",
                "external_id",
                F.lit(spec.status).alias("status"),
                F.lit(spec.partial_reason).cast("string").alias("partial_reason"),
                F.lit(None).cast("string").alias("reason"),
            )
        return rows.select(
            match_id(F.col("internal_id"), F.col("external_id"), F.col("status"), F.col("partial_reason")).alias(
                "match_id"
            ),
            "internal_id",
            "external_id",
            "status",
            "partial_reason",
            ts.alias("matched_at"),
            F.lit(None).cast("string").alias("matched_by"),
            "reason",
        )

    def pairs(self) -> DataFrame:
        if self.number == SPLIT_PASS:
            return self.outcome.select("internal_id", F.lit(None).cast("string").alias("external_id"))
        return self.outcome.where(F.col("external_id").isNotNull()).select("internal_id", "external_id")

    def counts(self) -> DataFrame:
        """(pass, candidates, pairs) of this pass."""
        if self.number == SPLIT_PASS:
            pairs = F.count(F.lit(1))
        else:
            pairs = F.count("external_id")
        return self.outcome.agg(
            F.coalesce(F.sum("n_candidates"), F.lit(0)).cast("long").alias("candidates"),
            pairs.cast("long").alias("pairs"),
        ).select(F.lit(self.number).cast("int").alias("pass"), "candidates", "pairs")


@dataclass
class MatchingRun:
    results: dict[int, PassResult]
    run_ts: datetime

    def matches(self) -> DataFrame:
        parts = [self.results[n].match_rows(self.run_ts) for n in sorted(self.results)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*MATCH_COLUMNS)

    def counts(self) -> DataFrame:
        parts = [self.results[n].counts() for n in sorted(self.results)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_passes(
    pool: DataFrame,
    rules: Rules = DEFAULT_RULES,
    run_ts: datetime | None = None,
    passes: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7),
    large_cell_rows: int = LARGE_CELL_ROWS,
    barred: DataFrame | None = None,
) -> MatchingRun:
    """Run the passes over ``pool`` (a ``matching_view`` of the unmatched rows).

    ``barred`` lists pairs (internal_id, external_id) that no pass may choose.

    Each pass sees the pool minus the rows that earlier passes of its chain
    used.  Components of more than ``large_cell_rows`` rows are resolved pass by
    pass, across tasks.  Nothing is written to the match table here;
    ``MatchingRun.matches()`` gives all new rows for one append.
    """
    run_ts = run_ts or datetime.now().replace(microsecond=0)
    pool = written(without_barred(pool, barred), "pool")
    pairing = tuple(n for n in (*TRADE_CHAIN, *TRANSFER_CHAIN) if n in passes)
    small, large = _by_component(pool, rules, large_cell_rows)
    found = written(choose_in_components(small, [pass_rule(PAIRING_PASSES[n], rules) for n in pairing]), "pairs")
    outcomes = {n: found.where(F.col("pass") == n).drop("pass") for n in pairing}

    def run_chain(chain: tuple[int, ...]) -> None:
        current = large
        for number in chain:
            if number in outcomes:
                outcome = cut_lineage(pair_outcome(current, PAIRING_PASSES[number], rules, large_cell_rows))
                current = current.join(_used_ids(outcome), "transaction_id", "left_anti")
                outcomes[number] = outcomes[number].unionByName(outcome)

    if large is not None:
        # The two chains share no rows; their jobs are submitted side by side.
        with ThreadPoolExecutor(max_workers=2) as chains:
            list(chains.map(run_chain, (TRADE_CHAIN, TRANSFER_CHAIN)))
    if SPLIT_PASS in passes:
        left = pool.where(F.col("transaction_type").isin(*TRANSFER_TYPES))
        used = [_used_ids(outcomes[n]) for n in TRANSFER_CHAIN if n in outcomes]
        if used:
            left = left.join(reduce(DataFrame.unionAll, used), "transaction_id", "left_anti")
        outcomes[SPLIT_PASS] = written(split_flags(left, rules), "split-flags")
    return MatchingRun({n: PassResult(n, outcome) for n, outcome in outcomes.items()}, run_ts)
