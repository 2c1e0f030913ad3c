"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and encode it.

Each stage takes all documents that the stage before it kept, and its result
is written as Parquet before the next one starts, so a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.bpe import decode_ids, encode_texts
from shoplens.llm.decontamination import contaminated
from shoplens.llm.ngram_join import one_per_group
from shoplens.llm.secrets import find_secrets, redact_secrets
from shoplens.llm.storage import Scratch
from shoplens.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the network calls toxic; it learns from the labels beside the documents."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Of rows that repeat that id one stays, the first by its other columns.  A
    text without an id goes if its group has one with an id.
    """
    return one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return redact_secrets(docs, find_secrets(docs)).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, their number, and a digest of the text that they decode to.

    The ids are stored before they are decoded.  In one pass, a task would keep a Python process
    for each of the two steps, and an executor the memory of both.
    """
    return decode_ids(Scratch(spark, "encoding").store(encode_texts(docs))).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir`` and return the encoded corpus."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
