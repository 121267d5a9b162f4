"""Serial choice equals the mutual-minimum rounds, and the sweep finds a maximum pairing.

Pure Python property tests on random small bipartite cells; no Spark.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
from brute_force import mutual_min

from ledgermatch.operators.assignment import sweep
from ledgermatch.operators.choice import serial_choice

TOL = 100


def _cell(rng: random.Random, n_int: int, n_ext: int, spread: int):
    ints = sorted(f"i{rng.randrange(10**6):06d}" for _ in range(n_int))
    exts = sorted(f"e{rng.randrange(10**6):06d}" for _ in range(n_ext))
    ints, exts = sorted(set(ints)), sorted(set(exts))
    iq = np.array([rng.randrange(spread) for _ in ints], dtype=np.int64)
    eq = np.array([rng.randrange(spread) for _ in exts], dtype=np.int64)
    idays = np.array([rng.randrange(90) for _ in ints], dtype=np.int64)
    edays = np.array([rng.randrange(90) for _ in exts], dtype=np.int64)
    keys = ["a", "b", None]
    ikey = np.array([rng.choice(keys) for _ in ints], dtype=object)
    ekey = np.array([rng.choice(keys) for _ in exts], dtype=object)
    return ints, exts, iq, eq, idays, edays, ikey, ekey


def _candidates(ints, exts, iq, eq, idays, edays, ikey, ekey, window, residual):
    out = set()
    for a, b in itertools.product(range(len(ints)), range(len(exts))):
        ok = abs(int(iq[a]) - int(eq[b])) <= TOL
        if window is not None:
            ok = ok and abs(int(idays[a]) - int(edays[b])) <= window
        if residual == "institution_diff":
            ok = ok and not (ikey[a] is not None and ikey[a] == ekey[b])
        if residual == "date_diff":
            ok = ok and idays[a] != edays[b]
        if ok:
            out.add((ints[a], exts[b]))
    return out


def test_serial_choice_equals_mutual_minimum_rounds():
    rng = random.Random(7)
    for trial in range(1500):
        window = rng.choice([None, 30])
        residual = rng.choice([None, "institution_diff", "date_diff"])
        # Spreads below the tolerance give quantity-complete cells, which take the fast paths.
        cell = _cell(rng, rng.randrange(1, 12), rng.randrange(1, 12), rng.choice([60, 100, 150, 400, 1000]))
        ints, exts, iq, eq, idays, edays, ikey, ekey = cell
        cands = _candidates(*cell, window, residual)
        internals = {"id": np.array(ints, dtype=object), "q": iq, "d": idays, "key": ikey, "td": idays}
        externals = {"id": np.array(exts, dtype=object), "q": eq, "d": edays, "key": ekey, "td": edays}
        got_i, got_e, got_n = serial_choice(internals, externals, TOL, window, residual)
        pairs = sorted((a, b) for a, b in zip(got_i, got_e) if b is not None)
        assert pairs == sorted(mutual_min(cands)), trial
        per_internal = {a: sum(1 for x, _ in cands if x == a) for a in ints}
        assert dict(zip(got_i, got_n)) == {a: n for a, n in per_internal.items() if n}


def test_pairs_that_are_ruled_out_leave_both_rows_free():
    rng = random.Random(19)
    for trial in range(600):
        window, residual = rng.choice([(None, None), (30, None), (None, "institution_diff"), (None, "date_diff")])
        cell = _cell(rng, rng.randrange(1, 10), rng.randrange(1, 10), rng.choice([60, 400]))
        ints, exts, iq, eq, idays, edays, ikey, ekey = cell
        barred = [rng.sample(exts, rng.randrange(len(exts) + 1)) + ["gone"] if rng.random() < 0.5 else None for _ in ints]
        cands = _candidates(*cell, window, residual)
        cands -= {(i, e) for i, others in zip(ints, barred) for e in others or ()}
        internals = {"id": np.array(ints, dtype=object), "q": iq, "d": idays, "key": ikey, "td": idays, "barred": barred}
        externals = {"id": np.array(exts, dtype=object), "q": eq, "d": edays, "key": ekey, "td": edays}
        got_i, got_e, got_n = serial_choice(internals, externals, TOL, window, residual)
        assert sorted((a, b) for a, b in zip(got_i, got_e) if b is not None) == sorted(mutual_min(cands)), trial
        assert dict(zip(got_i, got_n)) == {a: n for a in ints if (n := sum(x == a for x, _ in cands))}


def _max_matching_size(cands: set) -> int:
    adj: dict = {}
    for a, b in cands:
        adj.setdefault(a, []).append(b)
    match: dict = {}

    def augment(a, seen):
        for b in adj.get(a, []):
            if b in seen:
                continue
            seen.add(b)
            if b not in match or augment(match[b], seen):
                match[b] = a
                return True
        return False

    return sum(augment(a, set()) for a in adj)


def test_sweep_is_maximum_and_one_to_one():
    rng = random.Random(11)
    for trial in range(400):
        ints, exts, iq, eq, *_ = _cell(rng, rng.randrange(1, 10), rng.randrange(1, 10), rng.choice([200, 600]))
        cands = _candidates(ints, exts, iq, eq, None, None, None, None, None, None)
        io = np.argsort(iq, kind="stable")
        eo = np.argsort(eq, kind="stable")
        pi, pe = sweep(iq[io], np.array(ints, dtype=object)[io], eq[eo], np.array(exts, dtype=object)[eo], TOL)
        assert len(set(pi)) == len(pi) and len(set(pe)) == len(pe)
        assert all((a, b) in cands for a, b in zip(pi, pe))
        assert len(pi) == _max_matching_size(cands), trial
        assert len(pi) >= len(mutual_min(cands))
