"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents the one before it kept, and the
folder of the corpus tables.  ``run`` writes what a stage returns and reads it
back, so a stage starts from files and not from the plans of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.components import stored
from ledgermatch.llm.mixing import mix_sources
from ledgermatch.llm.packing import pack_documents
from ledgermatch.llm.queries import TOXIC, table, tokenizer_file, toxicity_model
from ledgermatch.llm.repeats import COUNTS, remove_repeats
from ledgermatch.llm.similar import one_of_each
from ledgermatch.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return score_toxicity(docs, toxicity_model(spark, folder)).where(F.col("toxicity") < TOXIC).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_repeats(docs).drop(*COUNTS).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the documents in ``folder`` that pass all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
