"""The operators over a folder of Parquet tables, one function per result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import article, decontaminate, language, mixing, packing, passages, pii, simhash, vectors
from cardledger.operators.ranking import number_rows


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key() -> str:
    """The secret in ``PSEUDONYM_KEY``; without one, a new secret that links values within this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return article.extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return vectors.link_vectors(table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents."""
    return decontaminate.find_benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms."""
    return pii.pseudonymise(table(spark, folder, "documents"), pseudonym_key())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the rest."""
    kept = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on in order of name.

    Documents judged good are twice as likely to be drawn as those not judged, and bad ones half as likely.
    """
    labels = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("judged_id")).agg(F.max("quality").alias("good"))
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    quality = F.when(F.col("good") == 1, 2.0).when(F.col("good") == 0, 0.5)
    rated = docs.join(labels, F.col("doc_id") == F.col("judged_id"), "left").withColumn("quality", quality)
    named = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], name="position")
    weights = named.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(rated, weights).select("doc_id", "size", "source_size", "target", "taken", "source")
