"""Toxicity scores from a lexicon that is learnt, matched with misspellings and read in context.

Terms are word beginnings that toxic training texts have and others lack.  The
trie of these terms is intersected with Levenshtein automata: a word is read
letter by letter through a set of trie nodes, each with the edits spent so far.
The sets met are kept as states, so reading a word costs one look-up a letter,
and most words end in the dead state after two or three.

Each match is then judged in a window of words around it: quotation marks there
make it a quotation, other matches make it abuse.  A logistic model weighs the
counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.similar import linked_groups, shingles
from ledgermatch.llm.textbatch import Fingerprints, mixed, slices, word_bounds

LETTERS = re.compile(r"[\W\d_]+")
QUOTES = re.compile("[\"“”„«»]")
SHORTEST, LONGEST = 4, 12
#: Terms this long may be misspelled by one edit.
FUZZY_FROM = 5
CONTEXT_WORDS = 8
#: Distinct words whose match a worker remembers.
KEPT_WORDS = 500_000
NONE, EXACT, FUZZY, QUOTE = 0, 1, 2, 3


def plain(word: str) -> str:
    """The letters of a word in lower case."""
    return LETTERS.sub("", word.lower())


class TermAutomaton:
    """Tells whether a word begins with one of ``terms``, exactly or with one edit."""

    def __init__(self, terms: Iterable[str]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[int] = [0]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._ends.append(0)
                node = self._next[node][letter]
            self._ends[node] = len(term)
        self._start = self._closed({(0, 0)})
        self._moves: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add what skipping a letter of a term leads to."""
        skipped = {(child, 1) for node, edits in states if edits == 0 for child in self._next[node].values()}
        return frozenset(states | skipped)

    def _move(self, states: frozenset, letter: str) -> frozenset:
        key = (states, letter)
        if key not in self._moves:
            after = set()
            for node, edits in states:
                if letter in self._next[node]:
                    after.add((self._next[node][letter], edits))
                if edits == 0:
                    after.add((node, 1))
                    after.update((child, 1) for child in self._next[node].values())
            # The first letter must be right: elsewhere one edit still leaves the word recognisable.
            self._moves[key] = self._closed(after) if states is not self._start else self._closed(
                {(self._next[0][letter], 0)} if letter in self._next[0] else set()
            )
        return self._moves[key]

    def match(self, word: str) -> int:
        states, found = self._start, NONE
        for letter in word:
            states = self._move(states, letter)
            if not states:
                break
            for node, edits in states:
                if self._ends[node] and edits == 0:
                    return EXACT
                if self._ends[node] >= FUZZY_FROM:
                    found = FUZZY
        return found


def _stems(text: str) -> set[str]:
    words = {plain(w) for w in text.split()}
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _without_copies(texts: list[str]) -> list[str]:
    """One text of each group of near copies: words of a text that was copied often prove nothing."""
    sets = []
    for _, stop, data, offsets in slices(pa.array(texts, pa.string())):
        row, rank = shingles(data, offsets)
        sets += np.split(rank, np.searchsorted(row, np.arange(1, len(offsets) - 1)))
    filled = [k for k, x in enumerate(sets) if len(x)]
    group = linked_groups([sets[k] for k in filled]) if filled else []
    return [texts[filled[k]] for k in np.unique(group)]


def learnt_terms(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Word beginnings that tell toxic texts from others too often for chance."""
    bad = _without_copies([t for t, label in zip(texts, toxic) if label])
    rest = [t for t, label in zip(texts, toxic) if not label]
    if not bad or not rest:
        return []
    counts = Counter()
    for text in bad:
        counts.update(_stems(text))
    tried = len(counts)
    counts = {stem: n for stem, n in counts.items() if n > 2}
    elsewhere = Counter()
    for text in rest:
        elsewhere.update(_stems(text) & counts.keys())
    base, good = len(bad) / (len(bad) + len(rest)), {}
    for stem, n in counts.items():
        share = n / (n + elsewhere[stem])
        surplus = n * log(share / base) + elsewhere[stem] * log(max(1 - share, 1e-9) / (1 - base))
        if share > 0.8 and surplus > log(tried) + 1:
            good[stem] = n
    terms: set[str] = set()
    for stem in sorted(good, key=lambda s: (len(s), s)):
        if any(stem[:n] in terms for n in range(SHORTEST, len(stem) + 1)):
            continue
        # A longer beginning with nearly as many texts says the same more surely.
        while longer := [s for s in good if len(s) == len(stem) + 1 and s.startswith(stem) and good[s] >= 0.95 * good[stem]]:
            stem = longer[0]
        terms.add(stem)
    return sorted(terms)


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray

    def __post_init__(self):
        self._automaton, self._seen = TermAutomaton(self.terms), {}

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.weights)

    def forget(self) -> None:
        """Give back the memory of words seen, which a worker would hold through later stages."""
        self._seen = {}

    def _kind(self, word: str) -> int:
        return self._automaton.match(plain(word)) or (QUOTE if QUOTES.search(word) else NONE)

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each row: matches outside and inside quotations, exact and misspelled, and how dense they are."""
        start, end, row = word_bounds(data, offsets)
        marks = mixed(Fingerprints(data).of(start, end) + (end - start).astype(np.uint64))
        unique, first, which = np.unique(marks, return_index=True, return_inverse=True)
        if len(self._seen) > KEPT_WORDS:
            self._seen.clear()
        raw, kinds = data.tobytes(), np.zeros(len(unique), np.int8)
        for k, (mark, a, b) in enumerate(zip(unique.tolist(), start[first].tolist(), end[first].tolist())):
            kind = self._seen.get(mark)
            if kind is None:
                kind = self._seen[mark] = self._kind(raw[a:b].decode("utf-8", "replace"))
            kinds[k] = kind
        kind = kinds[which]
        rows = len(offsets) - 1
        words = np.bincount(row, minlength=rows)
        hits, quotes = np.flatnonzero((kind == EXACT) | (kind == FUZZY)), np.flatnonzero(kind == QUOTE)
        low = np.maximum(hits - CONTEXT_WORDS, (np.cumsum(words) - words)[row[hits]])
        high = np.minimum(hits + CONTEXT_WORDS, np.cumsum(words)[row[hits]] - 1)
        near = lambda at: np.searchsorted(at, high, "right") - np.searchsorted(at, low)
        quoted = near(quotes) > 0
        company = near(hits) - 1
        out = np.zeros((rows, 6))
        for k, chosen in enumerate(
            ((kind[hits] == EXACT) & ~quoted, (kind[hits] == EXACT) & quoted, (kind[hits] == FUZZY) & ~quoted, (kind[hits] == FUZZY) & quoted)
        ):
            out[:, k] = np.log1p(np.bincount(row[hits][chosen], minlength=rows))
        out[:, 4] = np.log1p(np.bincount(row[hits], company, rows))
        out[:, 5] = np.log1p(1000 * np.bincount(row[hits][kind[hits] == EXACT], minlength=rows) / np.maximum(words, 50))
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[1:] + self.weights[0])))


def _fitted(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic model with a small ridge, by Newton steps."""
    x = np.column_stack((np.ones(len(features)), features))
    ridge = np.diag([1e-6] + [0.1] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> ToxicityModel:
    """Fit a model to the texts of about ``sample`` labelled documents, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``, 0 or 1.  Rows without a text or label are left out.  Without
    rows of both kinds every text gets the same score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    share = sample / max(1, labels.count())
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    chosen = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic").dropna().toArrow()
    texts, toxic = chosen["text"], chosen["toxic"].to_numpy()
    model = ToxicityModel(learnt_terms(texts.to_pylist(), toxic), np.zeros(7))
    if len(toxic):
        found = np.concatenate([model.features(data, offsets) for _, _, data, offsets in slices(texts)])
        model.weights = _fitted(found, toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a new last column ``toxicity`` from 0 to 1, judged by ``text`` alone; null counts as an empty text."""
    docs = docs.drop("toxicity")
    text = [c.lower() for c in docs.columns].index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.features(data, offsets) for _, _, data, offsets in slices(batch.column(text))]
            if found:
                scores = pa.array(shared.value.scores(np.concatenate(found)))
                yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "toxicity"])
        shared.value.forget()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(task, f"{fields}, toxicity double")
