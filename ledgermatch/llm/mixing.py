"""Mixing sources to target weights, in exact quotas of document blocks for each output shard.

Targets share the whole corpus by weight, and none exceeds a multiple of its
source.  Documents fall into blocks by a hash, so any run of blocks is a random
sample.  A source gives whole passes over its blocks and then as many as its
target still needs; of the last block, single documents.

A splitting tree deals the blocks out.  At the root stands how many blocks each
source gives; every node halves its total between two children, the split of
each source drawn from the multivariate hypergeometric distribution, as if all
blocks had been shuffled together.  The leaves are the shards' quotas.  Sources
then serve the shards with disjoint runs of their permuted blocks, and a hash
orders documents within a shard.

All of it is made of DataFrame functions.  Draws come from hashes, so a rerun
gives the same mixture.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRules:
    """Weights go to the sources in order of their names, null last, and start over at the end."""

    weights: tuple[float, ...] = (5, 2, 1)
    most: int = 3
    block_documents: int = 200
    shard_blocks: int = 64
    seed: int = 17


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """(source, place, documents, source_size, target) from one row of ``source`` and ``size`` for each document.

    Sources whose share by weight exceeds ``most`` times their size get that;
    the rest is shared by the others in the same way.  In order of size for
    weight these are the first ones, so one pass over running sums finds them.
    """
    weights = F.array(*map(F.lit, rules.weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (
        sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(weights, (F.col("place") - 1) % len(rules.weights) + 1).cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(rules.most)))
    )
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_ = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("rate", left / open_)
    rows = rows.withColumn("final", F.min(F.when(F.col("cap") > F.col("rate") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "place", "rate"))).over(everything))
    target = F.least(F.col("cap"), F.coalesce(F.col("final.rate") * F.col("weight"), F.col("cap")))
    return rows.select("source", "place", "documents", "source_size", target.alias("target"))


def _split(total: str, good: str, drawn: str, chance: str) -> str:
    """SQL for how many of ``good`` items are among ``drawn`` of ``total``, by inverting the hypergeometric distribution.

    Sums run over ten standard deviations around the mean.
    """
    mean = f"({drawn} * {good} / greatest({total}, 1))"
    spread = f"(10 * sqrt({mean} * (1 - {good} / greatest({total}, 1)) * ({total} - {drawn}) / greatest({total} - 1, 1)) + 2)"
    low = f"greatest(0, {drawn} - ({total} - {good}), cast(floor({mean} - {spread}) as bigint))"
    high = f"least({drawn}, {good}, cast(ceil({mean} + {spread}) as bigint))"
    odds = f"(({good} - k) * ({drawn} - k) / ((k + 1D) * greatest({total} - {good} - {drawn} + k + 1L, 1L)))"
    steps = f"sequence({low}, {high})"
    mass = f"aggregate({steps}, named_struct('p', 1D, 'sum', 0D), (w, k) -> named_struct('p', w.p * {odds}, 'sum', w.sum + w.p), w -> w.sum)"
    return (
        f"aggregate({steps}, named_struct('p', 1D, 'sum', 0D, 'n', {low}, 'bar', {chance} * {mass}), (w, k) -> named_struct("
        f"'p', w.p * {odds}, 'sum', w.sum + w.p, 'n', if(w.sum + w.p < w.bar, least(k + 1, {high}), w.n), 'bar', w.bar), w -> w.n)"
    )


def shard_quotas(blocks: DataFrame, levels: int, seed: int = 17) -> DataFrame:
    """(shard, place, quota) from the number of ``blocks`` that the source at each ``place`` gives, for 2**levels shards."""
    node = blocks.groupBy().agg(F.sort_array(F.collect_list(F.struct("place", "blocks"))).alias("own")).select(
        F.lit(0).cast("long").alias("shard"), "own"
    )
    total = "aggregate(own, 0L, (s, x) -> s + x.blocks)"
    for level in range(levels):
        chance = f"(pmod(xxhash64(shard, x.place, {level}, {seed}), 1048576) + 0.5D) / 1048576"
        drawn = _split("s.total", "x.blocks", "s.drawn", chance)
        # Each source in turn takes its part of what the left child still lacks.
        left = (
            f"aggregate(own, named_struct('total', {total}, 'drawn', {total} div 2, 'left', cast(array() as array<bigint>)), (s, x) -> "
            f"transform(array({drawn}), n -> named_struct('total', s.total - x.blocks, 'drawn', s.drawn - n, 'left', array_append(s.left, n)))[0], "
            "s -> s.left)"
        )
        node = node.withColumn("left", F.expr(left)).select(
            F.explode(
                F.expr(
                    "array(named_struct('shard', shard * 2, 'own', transform(own, (x, i) -> named_struct('place', x.place, 'blocks', left[i]))),"
                    "named_struct('shard', shard * 2 + 1, 'own', transform(own, (x, i) -> named_struct('place', x.place, 'blocks', x.blocks - left[i]))))"
                )
            ).alias("n")
        ).select("n.shard", "n.own")
    return node.select("shard", F.inline("own")).withColumnRenamed("blocks", "quota")


def _placed_copies(docs: DataFrame, rules: MixRules) -> DataFrame:
    """(row, doc_id, size, source_size, target, copies): the whole row as a struct, so that its columns can have any names."""
    sizes = stored(docs.select("doc_id", "source", n_words("text").alias("size")), "document-sizes")
    targets = source_targets(sizes, rules)
    targets = stored(
        targets.withColumn("in_source", F.greatest(F.lit(1), F.ceil(F.col("documents") / rules.block_documents)).cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("long"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))),
        "source-targets",
    )
    hashed = lambda *x: F.xxhash64(*x, F.lit(rules.seed))

    def placed(rows: DataFrame) -> DataFrame:
        own = targets.withColumnRenamed("source", "_source")
        return rows.join(F.broadcast(own) if small else own, rows["source"].eqNullSafe(own["_source"])).drop("_source").withColumn(
            "block", F.pmod(hashed("doc_id"), F.col("in_source"))
        )

    small = targets.count() <= 10_000  # a row of a few dozen bytes for each source
    along = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed(sizes).groupBy("place", "block").agg(
            F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("passes").alias("passes")
        )
        .withColumn("need", F.col("rest") - F.coalesce(F.sum("words").over(along), F.lit(0)))
    )
    blocks = stored(blocks.withColumn("part", F.when(F.col("need") <= 0, "none").when(F.col("words") <= F.col("need"), "whole").otherwise("some")), "blocks")
    # Of the one block that the target cuts, documents go in as long as they fit, long ones first.
    cut = blocks.where("part = 'some'").select("place", "block", "need")
    # Rows with one ``doc_id`` go in together or not at all.
    at = hashed("doc_id", "block")
    inside = placed(sizes).join(F.broadcast(cut) if small else cut, ["place", "block"])
    inside = inside.groupBy("place", "block", at.alias("at")).agg(F.first("need").alias("need"), F.sum("size").alias("size"))
    chosen = inside.groupBy("place", "block").agg(
        F.first("need").alias("need"), F.sort_array(F.collect_list(F.struct("size", "at")), False).alias("docs")
    ).select("place", "block", F.expr(
        "aggregate(docs, named_struct('need', need, 'ids', cast(array() as array<bigint>)), (s, d) -> "
        "if(d.size <= s.need, named_struct('need', s.need - d.size, 'ids', array_append(s.ids, d.at)), s), s -> s.ids)"
    ).alias("chosen"))
    units = blocks.withColumn("passes", F.col("passes") + (F.col("part") != "none").cast("long")).where("passes > 0")
    units = units.select("place", "block", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes"))).alias("round"), (F.col("passes")).alias("last"), "part")
    units = stored(
        units.withColumn("unit", F.row_number().over(Window.partitionBy("place").orderBy(hashed("place", "block", "round"), "block", "round"))), "units"
    )
    given = units.groupBy("place").agg(F.count("*").alias("blocks"))
    total = given.agg(F.sum("blocks")).first()[0] or 0
    quotas = shard_quotas(given, max(0, ceil(log2(max(1, total / rules.shard_blocks)))), rules.seed)
    upto = F.sum("quota").over(Window.partitionBy("place").orderBy("shard"))
    served = quotas.withColumn("end", upto).where("quota > 0").select(
        "place", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("unit")
    )
    some = (F.col("part") == "some") & (F.col("round") == F.col("last"))
    plan = (
        units.join(served, ["place", "unit"]).groupBy("place", "block").agg(
            F.sort_array(F.collect_list(F.when(~some, F.col("shard")))).alias("shards"), F.max(F.when(some, F.col("shard"))).alias("extra")
        ).join(chosen, ["place", "block"], "left")
    )
    copies = F.when(F.array_contains("chosen", at), F.array_append("shards", F.col("extra"))).otherwise(F.col("shards"))
    rows = docs.select(F.struct(*_columns(docs)).alias("row"), "doc_id", "source", n_words("text").alias("size"))
    return placed(rows).join(stored(plan, "mix-plan"), ["place", "block"], "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce(copies, F.array().cast("array<long>")).alias("copies")
    )


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def mixed_copies(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``) with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is the number of words, and ``copies`` an array with the shard of
    each copy that the mixture takes, at most ``rules.most``.  Null texts have no
    words.  Rows without a source are a source of their own.  Repeated rows are
    documents of their own; they share a block, and where only a part of it is
    taken, all of them are or none.  Columns with names of the new ones are
    replaced, others pass through whatever their names.
    """
    new = ["size", "source_size", "target", "copies"]
    return _placed_copies(docs.drop(*new), rules).select("row.*", *new)


def mix_sources(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The mixture itself: a row of ``docs``, with all its columns, for each copy taken, by shard and in random order within it."""
    copies = _placed_copies(docs, rules).select("row", "doc_id", F.posexplode("copies").alias("copy", "shard"))
    return (
        copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit(rules.seed))).select("row.*")
    )
