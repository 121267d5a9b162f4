"""Finds license names and notices in texts by where their rarest words stand.

A notice is a sequence of words, some of which, its key phrase, must be there.
Texts are read once; of each only the places of words that occur in notices are
kept.  Over all texts these give each word's inverse document frequency.  The
rarest key word of each notice is then looked up in every text: where it stands
tells where the notice would begin, and with that where each of its other words
would have to be.  A place counts if the whole key phrase is there and enough of
the rest, weighted by rarity.

Everything runs on built-in expressions and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.components import stored
from ledgermatch.llm.spelling import LOWER, UPPER

#: After lower-casing: ASCII digits and letters and all characters beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: The share of a notice, by weight, that must stand in its place.
ENOUGH = 0.6


class Notice(NamedTuple):
    """What to find: the words of a notice and the key phrase in it; ``named`` tells plain names of licenses."""

    label: str
    wording: str
    key: str = ""
    named: bool = False


#: Common names of licenses, with their usual short labels.
NAMES = (
    Notice("gpl", "gnu general public license", named=True),
    Notice("apache", "apache license", named=True),
    Notice("cc-by", "cc by", named=True),
    Notice("mit", "mit license", named=True),
)
#: Versions and variants, and the sentences by which a license shows when its name is missing.
NOTICES = (
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("mpl-2.0", "mozilla public license version 2 0"),
    Notice("mpl-2.0", "mozilla public license v 2 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify",
    ),
    Notice(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "free software you can redistribute it",
    ),
    Notice(
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed"
        " on an as is basis",
        "unless required by applicable law",
    ),
)


def _postings(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """(notice, label, named, place, word, is_key): every word of every notice."""
    rows = []
    for number, notice in enumerate(notices):
        words, key = notice.wording.split(), (notice.key or notice.wording).split()
        begin = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
        for place, word in enumerate(words):
            is_key = begin <= place < begin + len(key)
            values = {"notice": number, "label": notice.label, "named": notice.named, "place": place, "word": word, "is_key": is_key}
            rows.append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def notice_words(docs: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """(row, doc_id, n_words, hits): where each text has words of the notices; written once, so that rows keep their number."""
    vocabulary = sorted({word for notice in notices for word in notice.wording.split()})
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    worded = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    hit = F.transform("words", lambda word, at: F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word"))))
    scanned = worded.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(hit).alias("hits"))
    return stored(scanned.withColumn("row", F.monotonically_increasing_id()), "notice-words")


def notice_places(scanned: DataFrame, notices: tuple[Notice, ...], enough: float = ENOUGH) -> DataFrame:
    """(row, notice, label, named, start, share): each place of a notice in the result of ``notice_words``."""
    present = scanned.select(F.explode(F.array_distinct(F.col("hits.word"))).alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    n = scanned.count()
    rarity = F.log((F.lit(n) + 1) / (F.coalesce("df", F.lit(0)) + F.lit(0.5))) + 1
    # As many rows as the notices have words, whatever the size of the corpus.
    index = F.broadcast(
        _postings(scanned.sparkSession, notices).join(present, "word", "left").withColumn("weight", rarity).drop("df")
    )
    rarest = Window.partitionBy("notice").orderBy(F.desc("is_key"), F.desc("weight"), "place")
    anchors = index.withColumn("k", F.row_number().over(rarest)).where("k = 1").select("notice", "word", "place")

    hits = scanned.where(F.size("hits") > 0)
    begun = hits.select("row", F.inline("hits")).join(F.broadcast(anchors), "word").where(F.col("at") >= F.col("place"))
    begun = stored(begun.select("row", "notice", (F.col("at") - F.col("place")).alias("start")), "notice-starts")

    expected = begun.join(index, "notice").withColumn("at", F.col("start") + F.col("place"))
    nearby = hits.join(begun.select("row").distinct(), "row", "left_semi").select("row", F.inline("hits"), F.lit(True).alias("there"))
    compared = expected.join(nearby, ["row", "at", "word"], "left").groupBy("row", "notice", "label", "named", "start")
    there = F.coalesce("there", F.lit(False))
    share = F.sum(F.when(there, F.col("weight")).otherwise(0.0)) / F.sum("weight")
    places = compared.agg(F.every(there | ~F.col("is_key")).alias("keyed"), share.alias("share"))
    return places.where(F.col("keyed") & (F.col("share") >= enough)).drop("keyed")


def license_report(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES) -> DataFrame:
    """What license notices each document holds, one row for each row of ``docs``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``n_named``
    counts all places of license names (``named`` notices), ``first_word`` and
    ``last_word`` are where the first and the last of them begin, counted in
    words from 0 (null if there is none), and ``named`` their labels.
    ``labels`` adds those of the other notices; both are sorted and joined by
    commas.  ``score`` is the largest share of a notice found, 1 for a complete
    one and 0 for none.  A null text counts as an empty one, which has no words.
    """
    scanned = notice_words(docs, notices)
    places = notice_places(scanned, notices)
    start = F.when(F.col("named"), F.col("start"))
    found = places.groupBy("row").agg(
        F.count_if("named").alias("n_named"),
        F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("named"), F.col("label"))).alias("names"),
        F.collect_set("label").alias("all_labels"),
        F.max("share").alias("best"),
    )

    def joined(labels: str):
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return scanned.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_named", F.lit(0)).cast("long").alias("n_named"),
        "first_word",
        "last_word",
        joined("names").alias("named"),
        joined("all_labels").alias("labels"),
        F.least(F.coalesce("best", F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
