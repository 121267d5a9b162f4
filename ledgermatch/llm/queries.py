"""Reports over a folder of corpus tables (``<folder>/documents.parquet`` and others), one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.hamming import nearest_codes, sign_codes
from ledgermatch.llm.licenses import license_report
from ledgermatch.llm.lines import line_verdicts
from ledgermatch.llm.mixing import mixed_copies
from ledgermatch.llm.packing import pack_documents
from ledgermatch.llm.ranked import ranked_search
from ledgermatch.llm.repeats import remove_repeats
from ledgermatch.llm.similar import similar_groups
from ledgermatch.llm.tokenfiles import read_tokens, write_tokens
from ledgermatch.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from ledgermatch.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages of 200 bytes that stand elsewhere too takes from each document, with a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, as_bytes=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct five-word shingles and its group of near copies."""
    return similar_groups(table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: each one's place, size and checksum."""
    path = work_path(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each document by its length, its repeats and how much of it stands in lines that its source repeats."""
    return line_verdicts(table(spark, folder, "documents").withColumn("host", F.col("source")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest by sign bits to each vector whose id is a multiple of 50."""
    codes = sign_codes(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 50 = 0"))


#: From this score on a text counts as toxic.
TOXIC = 0.7


def held_out() -> Column:
    """Whether a document's label is kept from the model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return learn_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the labels that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    score = F.col("toxicity")
    return score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources by weight takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixed_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).cast("long").alias("taken")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which license names and notices each document holds, and where the names stand."""
    return license_report(table(spark, folder, "documents")).withColumnsRenamed({"n_named": "n_base", "named": "base_labels"})


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
