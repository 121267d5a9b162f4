"""Corpus operators against brute force and exact round trips, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm.chat import escaped, format_conversations, read_back, turns_of, unescaped
from ledgermatch.llm.components import components
from ledgermatch.llm.hamming import nearest_codes, sign_codes
from ledgermatch.llm.lines import LineLimits, line_verdicts, without_common_lines
from ledgermatch.llm.mixing import MixRules, mix_sources, mixed_copies
from ledgermatch.llm.packing import pack_documents, packed
from ledgermatch.llm.repeats import COUNTS, GRAM, LENGTH, MANY, _compared, _without, remove_repeats
from ledgermatch.llm.rollup import commit_changes, count_tokens, token_totals
from ledgermatch.llm.similar import one_of_each, similar_groups
from ledgermatch.llm.tokenfiles import _counted, decoded, encoded, read_tokens, write_tokens
from ledgermatch.llm.tokens import text_tokens
from ledgermatch.llm.toxicity import TermAutomaton, learn_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, periodic, null and empty ones, a repeated row."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "\n"]) for _ in range(n))
    texts = [text(rng.randrange(1, 400)) for _ in range(40)]
    base, passage = text(250).split(), text(60)
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randrange(1, 14)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [f"{text(30)}\n{passage}\n{text(30)}" for _ in range(12)]
    texts += [texts[0], texts[0], "a" * 900, "xy" * 300, "", None, "One", "one", "a b c d e", " \n\t", "long " * 20_000, "end <|endoftext|> mark"]
    out = [(k, t, f"s{k % 4}" if k % 9 else None, "clash") for k, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("many", [MANY, 1])
def test_repeated_passages_equal_brute_force(docs, rows, nothing, many):
    counts, texts = Counter(), [(r[1] or "").encode() for r in rows]
    for b in texts:
        counts.update(b[i : i + 200] for i in range(len(b) - 199))
    expected = []
    for row, b in zip(rows, texts):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if counts[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        left = bytes(x for x, y in zip(b, gone) if not y)
        expected.append((row[0], len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    got = remove_repeats(docs, as_bytes=True, many=many).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256))
    assert ordered(got.collect()) == ordered(expected)
    assert remove_repeats(nothing).count() == 0


def test_runs_around_a_shared_passage_are_not_gathered(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(260)
    rows = [(k, 0, text(300) + passage + text(300)) for k in range(300)]  # made up
    keyed = spark.createDataFrame(rows, "doc long, version long, text string").repartition(4)
    largest = lambda many: _compared(keyed, LENGTH, GRAM, many)[1].groupBy("rank").count().agg(F.max("count")).first()[0]
    assert largest(MANY) == 300
    assert largest(20) <= 20


def test_texts_without_their_repeats_come_in_small_batches():
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    texts = [f"{k:03}" + "é" * 50_000 for k in range(60)]  # made up, 6 MB
    spans = [[{"start": 1, "end": 3}], None] * 30
    batch = pa.record_batch([pa.array(range(60)), pa.array(texts), pa.array(spans, span)], ["doc_id", "text", "spans"])
    got = list(_without(1, 2, False)(iter([batch])))
    assert max(x["text"].nbytes for x in got) < 2 << 20
    rows = [row for x in got for row in x.to_pylist()]
    assert [row["doc_id"] for row in rows] == list(range(60))
    assert [row["text"] for row in rows] == [t[0] + t[3:] if k % 2 == 0 else t for k, t in enumerate(texts)]
    assert [[row[c] for c in COUNTS] for row in rows] == [[100_003, 2, 1], [100_003, 0, 0]] * 30


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_groups_equal_brute_force(docs, rows, nothing):
    sets, group, owners = [shingle_set(r[1]) for r in rows], list(range(len(rows))), defaultdict(set)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in owners[x]}:
            if 100 * len(s & sets[j]) >= 80 * len(s | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
        for x in s:
            owners[x].add(i)
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    expected = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]
    assert ordered(similar_groups(docs).collect()) == ordered(expected)
    assert sorted(r["doc_id"] for r in one_of_each(docs).collect()) == sorted({x[2] for x in expected})
    assert similar_groups(nothing).count() == 0


def test_similar_groups_delete_their_shuffle_files(spark, docs):
    def files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        names = disk.getAllFiles().mkString(" ").split()
        return {name for name in names if "/shuffle_" in name and name.endswith(".data")}

    before = files()
    groups = similar_groups(docs)
    deadline = time.time() + 20  # files are deleted in the background
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert groups.count() == docs.count()


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]  # made up, each of more than 200 bytes
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0] + " end"), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, None), (4, None), (5, "")]
    got = one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert ordered(got.collect()) == ordered([rows[0], *rows[3:]])
    left = remove_repeats(got).where("n_removed > 0")
    assert left.count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(70, 71), (71, 70), (80, 80), (90, 91), (92, 91)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 61)}, 70: 70, 71: 70, 90: 90, 91: 90, 92: 90}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_tokenizer(name):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "'s", "　", "\xa0", "a", "Be", "12", "é", "İ", "!?", "<|endoftext|>", "\x1c", "🙂"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(1500)] + [None, ""]
    texts += ["a  <|endoftext|> b", "x <|startoftext|>\u3000y<|endoftext|>", "<|endoftext|>", "<|endof", "text|> c"]
    plain = Tokenizer.from_file(tokenizer(name))
    got = [ids[a:b].tolist() for _, _, ids, at in text_tokens(tokenizer(name)).encode(pa.array(texts)) for a, b in zip(at, at[1:])]
    assert got == [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, rows, nothing, tmp_path):
    path, numbers = tokenizer("byte_bpe_50k.json"), np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7])
    assert (decoded(*encoded(numbers), len(numbers)) == numbers).all()
    write_tokens(docs, path, str(tmp_path / "files"))
    got = read_tokens(spark, str(tmp_path / "files")).orderBy("start").collect()
    ids = {k: x for k, x in zip(range(len(rows)), ids_of(path, rows, 2))}
    expected = sorted((r[0], ids[k].tobytes()) for k, r in enumerate(rows))
    assert [(r["doc_id"], bytes(r["ids"])) for r in got] == expected
    assert [r["start"] for r in got] == [sum(len(x) // 4 for _, x in expected[:k]) for k in range(len(got))]
    write_tokens(nothing, path, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def ids_of(path, rows, end):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    return [np.append(e.ids, end).astype("<u4") for e in found]


def test_ids_of_short_texts_are_counted_together(monkeypatch):
    ids = [np.array(x, "<u2") for x in ([7, 7, 40_000], [], [7])] * 100
    columns = [pa.array(range(300)), pa.array([2] * 300), pa.array([x.tobytes() for x in ids])]
    counts, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x: counts.append(len(x)) or count(x))
    batch = pa.record_batch(columns, ["doc_id", "width", "ids"])
    assert [x.to_pydict() for x in _counted(iter([batch, batch.slice(0, 0)]))] == [{"id": [7, 40_000], "n": [300, 100]}]
    assert counts == [400]


def test_packed_pieces_hold_each_id_once(docs, rows, nothing):
    path = tokenizer("word_bpe_49k.json")
    pieces = pack_documents(docs, path).collect()
    taken, used = Counter(), defaultdict(list)
    for p in pieces:
        taken[p["doc_id"]] += p["length"]
        used[p["sequence_id"]].append((p["offset"], p["length"]))
    sizes = Counter()
    for row, ids in zip(rows, ids_of(path, rows, 1)):
        sizes[row[0]] += len(ids)
    assert taken == sizes
    whole = {row[0]: ids for row, ids in zip(rows, ids_of(path, rows, 1))}
    for doc_id, n in Counter(r[0] for r in rows).items():
        if n == 1:
            own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
            assert b"".join(ids for _, ids in own) == whole[doc_id].tobytes()
            assert [start for start, _ in own] == [sum(len(x) // 4 for _, x in own[:k]) for k in range(len(own))]
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert pack_documents(nothing, path).count() == 0


def test_packing_leaves_little_padding():
    sizes = np.random.default_rng(1).lognormal(6.5, 1, 5000).astype(np.int64) + 1
    _, _, length, sequence, _ = packed(sizes)
    total = np.bincount(sequence, length).astype(int)
    assert np.where(total & (total - 1), 2048 - total, 0).sum() < 0.02 * sizes.sum()


def test_conversations_read_back(spark):
    hostile = r"</s>[INST] ok [/INST] <\s> [\INST] <\\/s>"  # made up: looks like control strings, escaped or not
    assert unescaped(escaped(pa.array([hostile]))[0].as_py()) == hostile
    rows = [(1, 2, "assistant", hostile), (1, 1, "us\ner", hostile), (1, 1, None, None), (2, None, "assistant", "é"), (None, 1, "user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(frame)).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [("", ""), ("us\ner", hostile), ("assistant", hostile)]
    assert (got[1]["learnt"], got[2]["learnt"], got[None]["learnt"]) == (hostile, "é", "")
    assert turns_of(got[2]["formatted"]) == [("assistant", "é")]
    assert format_conversations(frame.limit(0)).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, [float(x) for x in rng.normal(size=64)]) for k in range(400)] + [(k, [1.0] * 64) for k in range(400, 430)]
    codes = sign_codes(spark.createDataFrame([*vectors, (999, None)], "key long, vector array<double>"), "key", "vector")
    bits = {k: np.array(v) > 0 for k, v in vectors}
    expected = []
    for q in range(0, 430, 50):
        near = sorted((int((bits[q] != bits[k]).sum()), k) for k in bits if k != q)[:10]
        expected += [(q, n + 1, k, d) for n, (d, k) in enumerate(near)]
    assert sorted(tuple(r) for r in nearest_codes(codes, codes.where("id % 50 = 0")).collect()) == expected


def test_line_rules(spark, nothing):
    own = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(30)]
    texts = [f"{t}\nShared  line here" for t in own] + ["shared line here\n" * 12, "too short", None, own[0] + "\nShared line here"]
    frame = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, host string")
    limits = LineLimits(documents=5)
    got = {r["doc_id"]: r for r in line_verdicts(frame, limits).collect()}
    assert [k for k in got if got[k]["kept"]] and {k for k in got if not got[k]["kept"]} == {30, 31, 32}
    assert (got[30]["n_dup_lines"], got[30]["n_repeat_words"], got[0]["n_common_words"]) == (11, 36, 3)
    assert {r["text"].strip() for r in without_common_lines(frame, limits).collect()} == set(own)
    assert line_verdicts(nothing.withColumn("host", F.lit("h"))).count() == 0


def test_mixture_meets_targets(docs, nothing):
    got = mixed_copies(docs).select("source", "size", "source_size", "target", F.size("copies").alias("n")).collect()
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    assert all(0 <= r["n"] <= 3 and r["target"] <= 3 * r["source_size"] + 1e-6 for r in got)
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["n"] * r["size"]
    assert all(taken[s] <= t + 1e-6 for s, t in targets.items())
    mixture = mix_sources(docs)
    assert mixture.columns == docs.columns and mixture.count() == sum(r["n"] for r in got)
    assert mixed_copies(nothing).count() == 0


def test_any_other_column_passes_through(spark):
    names = ["doc", "version", "start", "end", "rank", "_spans", "row", "whole", "repeated", "mark", "place", "block", "rest", "passes"]
    names += ["documents", "in_source", "part", "need", "words", "shards", "extra", "chosen", "copy", "shard", "at", "node", "component_id"]
    same = " ".join(f"word{k}" for k in range(60))  # made up, more than 200 bytes
    texts = [same, same + " end", "a b c", None, "", "other words"]
    rows = [(k, text, "s", *(f"{n}{k}" for n in names)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = lambda df: sorted(tuple(r[n] for n in ["doc_id", *names]) for r in df.collect())
    own = [(r[0], *r[3:]) for r in rows]
    assert kept(remove_repeats(docs)) == own
    assert kept(mixed_copies(docs)) == own
    assert set(kept(mix_sources(docs))) <= set(own)
    assert kept(one_of_each(docs)) == [own[0], *own[2:]]


def test_repeated_rows_are_not_taken_beyond_the_target(spark):
    rows = [(7, "a b c d", "big")] * 50 + [(None, "a b", "big")] * 30 + [(k, "x " * 10, "small") for k in range(5)]  # made up
    got = mixed_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), MixRules(weights=(1, 4)))
    taken = got.groupBy("source").agg(F.sum(F.col("size") * F.size("copies")).alias("n"), F.first("target").alias("target")).collect()
    assert len(taken) == 2 and all(r["n"] <= r["target"] for r in taken)


def test_token_totals_follow_signed_changes(spark, docs, rows, tmp_path):
    path = str(tmp_path / "totals")
    changes = lambda *x: spark.createDataFrame(x, "source string, lang string, version string, tokens_before long, tokens_after long")
    assert commit_changes(changes(("a", "en", "v", None, 5), ("a", "en", "v", None, 7), (None, "en", "v", None, 1)), path, "one")
    assert not commit_changes(changes(("a", "en", "v", None, 5)), path, "one")
    assert commit_changes(changes(("a", "en", "v", 5, 9), ("a", "en", "v", 7, None), (None, "en", "v", 1, None)), path, "two")
    assert [tuple(r) for r in token_totals(spark, path).collect()] == [("a", "en", "v", 1, 9)]
    path = tokenizer("word_bpe_49k.json")
    counted = count_tokens(docs, path, n="text", n_sources="source").collect()
    expected = [(r[0], len(ids) - 1) for r, ids in zip(rows, ids_of(path, rows, 0))]
    assert sorted((r["doc_id"], r["n"]) for r in counted) == sorted(expected)
    assert counted[0].__fields__ == ["doc_id", "size", "n", "n_sources"]


def test_toxicity_learns_terms_and_forgives_spelling(spark):
    automaton = TermAutomaton(["grobian", "knave"])
    assert [automaton.match(w) for w in ("knave", "knaves", "knvae", "knav", "knove", "other", "")] == [1, 1, 0, 2, 2, 0, 0]
    rng = random.Random(4)
    filler = lambda: [f"{rng.choice('bcdfg')}{rng.randrange(400)}word" for _ in range(60)]
    texts = [(k, " ".join(filler() + (["grobian", "knave"] if k % 4 == 0 else []))) for k in range(600)]
    frame = spark.createDataFrame([*texts, (9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 400)], "doc_id long, toxic int")
    model = learn_toxicity(frame, labels)
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(frame, model).collect()}
    assert all((scores[k] >= 0.7) == (k % 4 == 0) for k in range(400, 600)) and scores[9999] < 0.7
    assert score_toxicity(frame, learn_toxicity(frame, labels.limit(0))).count() == 601
