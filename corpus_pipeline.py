"""From raw documents to training tokens: filter, de-duplicate, decontaminate and encode.

Each stage takes the documents that the stage before it kept, written out as
Parquet in between, so that a lost executor costs no more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, language, near_duplicates, passages
from tidemark.session import work_dir


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its text, so that no result takes the place of a column of its name."""
    return docs.select(F.struct(*_columns(docs)).alias("row"), "text")


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; unlike, null and letterless texts go."""
    found = language.identify(_whole(docs), language.train(docs))
    return found.filter(~F.col("rejected")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that of least id. Documents without an id stay."""
    groups = near_duplicates.find(docs)
    return docs.join(groups.filter("doc_id <> group_id").select("doc_id"), "doc_id", "left_anti").select(_columns(docs))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    return passages.remove(docs, passages.find(docs))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.leaks(_whole(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("leaked") == 0).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and their number, and whether they decode to its exact text.

    The ids are written out before they are decoded. In one pass every task would
    need two Python workers, each with a vocabulary of its own in memory.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token_ids")
    bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer).write.parquet(path)
    found = bpe.decode(spark.read.parquet(path), tokenizer)
    return found.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
