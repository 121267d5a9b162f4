"""Plain-Python statement of the matching rules, for checking the Spark passes.

Candidates are enumerated pair by pair and resolved by literal mutual-minimum
rounds, exactly as the rules are worded; nothing here is shared with the
library's block and cell logic.
"""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

TOL = Decimal("0.0001")
TRADE = ("Subscription", "Redemption")
TRANSFER = ("Transfer (Subscription)", "Transfer (Redemption)")


def eligible(row) -> bool:
    payload = json.loads(row["raw_payload"]) if row["raw_payload"] else {}
    return payload.get("TradeDomain") in ("External", "Between Alliance Banks") or payload.get(
        "TransactionType"
    ) == "Distribution Cost"


def eff(row):
    return row["settlement_date"] or row["trade_date"]


def mutual_min(cands: set[tuple[str, str]]) -> list[tuple[str, str]]:
    cands = set(cands)
    out = []
    while cands:
        best_e, best_i = {}, {}
        for i, e in cands:
            if i not in best_e or e < best_e[i]:
                best_e[i] = e
            if e not in best_i or i < best_i[e]:
                best_i[e] = i
        chosen = [(i, e) for i, e in best_e.items() if best_i[e] == i]
        out.extend(chosen)
        used_i = {i for i, _ in chosen}
        used_e = {e for _, e in chosen}
        cands = {(i, e) for i, e in cands if i not in used_i and e not in used_e}
    return out


def candidates(pool, number):
    ints = [r for r in pool if r["side"] == "internal"]
    exts = [r for r in pool if r["side"] == "external"]
    by_isin = defaultdict(list)
    for e in exts:
        by_isin[(e["isin"], e["transaction_type"])].append(e)
    out = set()
    for i in ints:
        for e in by_isin.get((i["isin"], i["transaction_type"]), []):
            if i["isin"] is None or i["transaction_type"] is None:
                continue
            if abs(i["quantity"] - e["quantity"]) > TOL:
                continue
            t = i["transaction_type"]
            same_key = i["institution_key"] is not None and i["institution_key"] == e["institution_key"]
            same_td = i["trade_date"] is not None and i["trade_date"] == e["trade_date"]
            if number in (1, 2):
                ok = t in TRADE and same_key and same_td
                ok = ok and e["source"] == ("brokersheet" if number == 1 else "agentfeed")
                ok = ok and (number == 1 or eligible(i))
            elif number in (3, 4):
                ok = t in TRANSFER and same_key and eff(i) is not None and eff(e) is not None
                ok = ok and abs((eff(i) - eff(e)).days) <= 30
                ok = ok and e["source"] == ("brokersheet" if number == 3 else "agentfeed")
                ok = ok and (number == 3 or eligible(i))
            elif number == 6:
                ok = t in TRADE and same_td and not same_key
            elif number == 7:
                ok = t in TRADE and same_key and i["trade_date"] is not None and e["trade_date"] is not None
                ok = ok and i["trade_date"] != e["trade_date"]
            else:
                ok = False
            if ok:
                out.add((i["transaction_id"], e["transaction_id"]))
    return out


def split_counts(pool, apart=frozenset()):
    ints = [r for r in pool if r["side"] == "internal" and r["transaction_type"] in TRANSFER]
    exts = [r for r in pool if r["side"] == "external" and r["transaction_type"] in TRANSFER]
    by_key = defaultdict(list)
    for e in exts:
        by_key[(e["isin"], e["institution_key"], e["transaction_type"])].append(e)

    def sign(q):
        return (q > 0) - (q < 0)

    out = {}
    for i in ints:
        if i["isin"] is None or i["institution_key"] is None or eff(i) is None:
            continue
        n = 0
        for e in by_key.get((i["isin"], i["institution_key"], i["transaction_type"]), []):
            if eff(e) is None or sign(e["quantity"]) != sign(i["quantity"]):
                continue
            if abs((eff(i) - eff(e)).days) <= 30 and (i["transaction_id"], e["transaction_id"]) not in apart:
                n += 1
        if n >= 2:
            out[i["transaction_id"]] = n
    return out


def full_run(pool, apart=frozenset()):
    """Pass number -> list of (internal_id, external_id or None); pairs in ``apart`` are no candidates."""
    pool = [r for r in pool if r["is_active"]]
    results = {}
    for chain in ((1, 2, 6, 7), (3, 4, 5)):
        current = list(pool)
        for number in chain:
            if number == 5:
                results[5] = sorted((i, None) for i in split_counts(current, apart))
                continue
            pairs = mutual_min(candidates(current, number) - apart)
            results[number] = sorted(pairs)
            used = {x for p in pairs for x in p}
            current = [r for r in current if r["transaction_id"] not in used]
    return results


def candidate_counts(pool, apart=frozenset()):
    """Pass number -> (candidate pairs on the pool that pass sees, rows the pass adds)."""
    pool = [r for r in pool if r["is_active"]]
    out = {}
    for chain in ((1, 2, 6, 7), (3, 4, 5)):
        current = list(pool)
        for number in chain:
            if number == 5:
                flagged = split_counts(current, apart)
                out[5] = (sum(flagged.values()), len(flagged))
                continue
            cands = candidates(current, number) - apart
            pairs = mutual_min(cands)
            out[number] = (len(cands), len(pairs))
            used = {x for p in pairs for x in p}
            current = [r for r in current if r["transaction_id"] not in used]
    return out
