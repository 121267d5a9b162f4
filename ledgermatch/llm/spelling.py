"""Groups spelling variants: words that are one letter apart, each pointed at its most frequent form.

The words stand in a trie that is an edge table: a node is a beginning that
words share, an edge leads over the letters up to the next node where words
part.  A state is a word, the rest of it that is still to be read, and the node
reached; all states have used up their one edit, since without one a word only
walks its own path.  Each level joins the states with the edges and keeps those
whose letters agree, so the number of joins is the number of forks on a path,
not the length of a word.

Near the root a trie branches so much that an edit there would meet most words.
An edit in the first half of a word is one in the second half of the same word
read backwards, so words are entered both ways and edits start from the middle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.components import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of western European languages, after lower-casing A-Z.
LETTERS = "[a-zÀ-ÿ]+"
#: Nodes deeper than this go by a digest, so that rows stay short for very long words.
NAMED_DEPTH = 32


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each maximal run of letters in ``text``, A-Z lower-cased.  Null and empty texts give no rows."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def after(text: str | Column, start: Column | int) -> Column:
    """What follows the first ``start`` characters."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(text, F.lit(start) + 1 if isinstance(start, int) else start + 1, F.length(text))


def _forks(words: DataFrame) -> DataFrame:
    """(id, node, rest, depth) wherever the second half of a word, read either way, parts from another word."""
    both = words.select("id", F.lit(">").alias("way"), "word").unionAll(
        words.select("id", F.lit("<"), F.reverse("word"))
    )
    size = F.length("word")
    depths = both.withColumn("depth", F.explode(F.sequence((size / 2).cast("int"), size)))
    prefix = F.substring(F.col("word"), F.lit(1), F.col("depth"))
    steps = depths.select(
        "id",
        F.concat("way", F.when(F.col("depth") > NAMED_DEPTH, F.md5(prefix)).otherwise(prefix)).alias("node"),
        after("word", F.col("depth")).alias("rest"),
        "depth",
    )
    letter = F.substring("rest", 1, 1)
    parting = steps.groupBy("node").agg(F.min(letter).alias("low"), F.max(letter).alias("high")).where("low <> high")
    return steps.join(parting.select("node"), "node", "left_semi")


def _edges(forks: DataFrame) -> DataFrame:
    """(node, label, child, target): the letters from one fork to the next, or to the end of the word ``target``."""
    path = Window.partitionBy("id", F.substring("node", 1, 1)).orderBy("depth")
    until = F.lead("depth").over(path)
    ahead = forks.select(
        "node",
        F.when(until.isNull(), F.col("rest")).otherwise(F.substring(F.col("rest"), F.lit(1), until - F.col("depth"))).alias("label"),
        F.lead("node").over(path).alias("child"),
        F.when(until.isNull(), F.col("id")).alias("target"),
    )
    return ahead.distinct()


def _follow(states: DataFrame) -> DataFrame:
    """States whose next letters are those of their edge, moved to its end."""
    agrees = F.when(F.col("target").isNotNull(), F.col("rest") == F.col("label")).otherwise(F.startswith("rest", "label"))
    return states.where(agrees).select(
        "id", F.col("child").alias("node"), after("rest", F.length("label")).alias("rest"), "target"
    )


def near_pairs(words: DataFrame) -> DataFrame:
    """(id, near) for each two different words of (id, word) that one inserted, deleted or replaced character separates.

    Each pair comes both ways round.  Words must be distinct.
    """
    forks = stored(_forks(words), "spelling-forks")
    edges = stored(_edges(forks), "spelling-edges")
    # The edit: the word's next character is replaced by the edge's, or is one too many.
    parted = forks.join(edges, "node").where(
        (F.col("rest") != "") & (F.substring("rest", 1, 1) != F.substring("label", 1, 1))
    )
    dropped = parted.withColumn("rest", after("rest", 1))
    replaced = dropped.where("label <> ''").withColumn("label", after("label", 1))
    level = stored(_follow(dropped.unionByName(replaced)), "spelling-level")
    found = []
    edges = edges.withColumn("letter", F.substring("label", 1, 1))
    while True:
        found.append(level.where("target is not null").select("id", F.col("target").alias("near")))
        states = level.where("target is null").select("id", "node", "rest", F.substring("rest", 1, 1).alias("letter"))
        if states.isEmpty():
            break
        level = stored(_follow(states.join(edges, ["node", "letter"])), "spelling-level")
    pairs = reduce(DataFrame.unionAll, found)
    return pairs.unionAll(pairs.select("near", "id")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(id, root) from (id, root) rows that name the next form: each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("id").alias("root"), F.col("root").alias("further"))
        jumped = forms.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"), "further")
        jumped = stored(jumped, "spelling-roots")
        forms = jumped.select("id", "root")
        if jumped.where("further is not null").isEmpty():
            return forms


def spelling_variants(words: DataFrame, letters: int = 6, times: int = 5, outweighs: int = 5) -> DataFrame:
    """Group the words of ``words`` (one row per occurrence, column ``word``) by spelling.

    Takes words of at least ``letters`` characters that occur at least
    ``times`` times (n).  Returns for each: ``n_near``, how many others differ
    by one character; ``form``, the most frequent of these if it occurs at
    least ``outweighs`` times as often (of equally frequent ones the first in
    code-point order), with its count ``form_n``; and ``root``, where following
    forms ends, or the word itself.  Null words are left out; no words give an
    empty table.  Other columns are ignored.
    """
    counted = words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)
    counted = stored(counted.withColumn("id", F.monotonically_increasing_id()), "spelling-words")
    near = near_pairs(counted.select("id", "word")).join(
        counted.select(F.col("id").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n")), "near"
    )
    # The smallest of (-n, word) is the most frequent and then the first in order.
    best = near.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n", "near")).alias("best")
    )
    outweighed = F.col("best.form_n") >= outweighs * F.col("n")
    judged = stored(
        counted.join(best, "id", "left").select(
            "id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            *[F.when(outweighed, F.col(f"best.{c}")).alias(c) for c in ("form", "form_n", "near")],
        ),
        "spelling-forms",
    )
    roots = _roots(judged.where("near is not null").select("id", F.col("near").alias("root")))
    named = roots.join(counted.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return judged.join(named.select("id", "root_word"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )
