"""Spelling variants, license notices and ranked search against brute force, on rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgermatch.llm import ranked
from ledgermatch.llm.licenses import NAMES, Notice, license_report
from ledgermatch.llm.ranked import ranked_search
from ledgermatch.llm.spelling import letter_runs, spelling_variants

LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(5, 10)))
        counts[word] += rng.choice([3, 5, 6, 40, 300])
        for _ in range(3):
            k = rng.randrange(len(word))
            counts[word[:k] + rng.choice(["", "a", "b" + word[k]]) + word[k + 1 :]] += rng.choice([5, 8, 30])
    # Runs of one letter, a word that begins another, and one longer than any node's name.
    counts += Counter({"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "x" * 90: 5, "x" * 91: 60, "x" * 45 + "y" + "x" * 45: 5})
    rows = [(word, "clash") for word, n in counts.items() for _ in range(n)] + [(None, "clash")] * 9
    result = spelling_variants(spark.createDataFrame(rows, "word string, near string").repartition(3)).collect()

    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)
    assert len({root(w) for w in form}) > 3 and any(form[w] in form for w in form)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab1cÉé_Z-ÿ"), (2, None), (3, ""), (4, "12 _")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "ab"), (1, "cÉé"), (1, "z"), (1, "ÿ")]
    assert spelling_variants(letter_runs(docs)).collect() == []


LICENSE_TEXTS = [
    "Released under the MIT License. MIT  license! mit-license",
    "GNU General Public License, version 3; gnu general public licence",
    "GNU General Public gnu general public license",
    "Licensed under CC BY-NC 4.0, cc by",
    "cc, by way of the apache; License",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the terms are met",
    "Redistribution and use in binary and source forms",
    "",
    None,
    "word " * 30_000 + "mit license",
    "émit license",
]


def test_license_names_equal_brute_force(spark):
    rows = [(k % 9, text, "clash", 1) for k, text in enumerate(LICENSE_TEXTS)] + [(0, LICENSE_TEXTS[0], "clash", 1)]
    result = license_report(spark.createDataFrame(rows, "doc_id long, text string, word string, row int")).collect()
    expected: Counter = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [
            (k, name.label)
            for name in NAMES
            for k in range(len(words))
            if words[k : k + len(name.wording.split())] == name.wording.split()
        ]
        ends = (min(places)[0], max(places)[0]) if places else (None, None)
        expected[doc_id, len(words), len(places), *ends, ",".join(sorted({label for _, label in places}))] += 1
    assert Counter(tuple(r)[:6] for r in result) == expected
    by_words = {(r.n_words, r.named): (r.labels, r.score) for r in result}
    assert by_words[10, "gpl"] == ("gpl,gpl-3.0", 1.0)
    assert by_words[9, "cc-by"] == ("cc-by,cc-by-nc", 1.0)


def test_license_notices_need_their_key_phrase(spark):
    docs = spark.createDataFrame(list(enumerate(LICENSE_TEXTS)), "doc_id long, text string")
    labels = {r.doc_id: (r.labels, r.score) for r in license_report(docs).collect()}
    assert labels[5][0] == "bsd" and 0.6 <= labels[5][1] < 1
    assert labels[6] == labels[7] == labels[8] == ("", 0.0)
    own = (Notice("house", "for internal use only", "internal use"),)
    texts = spark.createDataFrame([(1, "strictly internal use only"), (2, "use internal only"), (3, "for us")], "doc_id int, text string")
    assert [r.labels for r in license_report(texts, own).orderBy("doc_id").collect()] == ["house", "", ""]
    assert license_report(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block", [ranked.BLOCK_TERMS, 40])
def test_ranked_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ranked, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked, "HELD_SCORES", 64)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdÉé7") for _ in range(rng.randrange(1, 5))) for _ in range(150)]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" ,\n_") for _ in range(n))
    texts = [text(rng.randrange(1, 60)) for _ in range(150)] + ["Ab ab AB"] * 70 + ["", None, "._-", text(20_000)]
    docs = [(k, t, "clash") for k, t in enumerate(texts)] + [(3, texts[3], "clash")]
    items = [(k, text(rng.randrange(1, 12))) for k in range(25)] + [(25, "ab"), (26, None), (27, "zzz"), (4, "ab")]
    result = ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string, rank string").repartition(4),
        spark.createDataFrame(items, "item_id int, text string"),
        limit=60,
    ).collect()

    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    bags = [(doc_id, Counter(terms(t))) for doc_id, t, _ in docs]
    n_docs, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(term for _, bag in bags for term in bag)
    queries = defaultdict(set)
    for item, t in items:
        queries[item] |= set(terms(t))
    expected = []
    for item, wanted in queries.items():
        scores = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // length
            found = [t for t in wanted if t in bag]
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in found}
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in found)
            scores += [(-score, doc_id)] if score else []
        expected += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:60])]
    assert sorted(tuple(r) for r in result) == sorted(expected)


def test_ranked_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b c"), (2, None)], "item_id long, text string")
    assert ranked_search(docs.limit(0), queries).collect() == []
    assert ranked_search(docs, queries.limit(0)).collect() == []
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_search(docs, queries).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, None)]
