"""Corpus operators applied to the stored tables: each function takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bpe, collocations, decontamination, extraction, language, language_model, near_duplicates, passages,
                          toxicity, vector_search, warc)
from tidemark.session import work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by its id: which rows a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from a model trained on three quarters of them."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _fold(4) == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, from labels of four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = toxicity.train(docs, _table(spark, sf_dir, "labels").filter(~held_out))
    found = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = extraction.extract(_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page written to WARC archives, then read back from them."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    folder = work_dir(spark, "page_archives")
    warc.write(pages, folder)
    return warc.read(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.find(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one."""
    return passages.find(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a row for each item in it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return decontamination.leaks(docs, _table(spark, sf_dir, "benchmark")).select("doc_id", F.inline("leaked"))


def document_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language model score of every document, from a model of nine tenths of them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _fold(10) == 0
    model = language_model.train(docs.filter(~held_out), work_dir(spark, "language_model"))
    found = language_model.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return found.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most alike of all other vectors for every fiftieth one, in whole 256ths."""
    vectors = _table(spark, sf_dir, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    found = collocations.mine(_table(spark, sf_dir, "documents").select("text", "lang"))
    return found.withColumn("rank", F.col("rank").cast("long"))
