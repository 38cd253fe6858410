"""The corpus jobs: each reads its tables below ``root`` and runs one operator over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import (
    decontaminate, fill_middle, fingerprints, identifiers, mixing, near_duplicates, neighbours, quality, secrets, suffix_model,
    token_counts, web_archives,
)
from emberlake.sources.tables import read_table


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, also with some words replaced."""
    return decontaminate.benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, in plain text and inside encoded layers."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = secrets.scan_secrets(docs)
    return found.select("doc_id", "secrets.n_assign", "secrets.n_access", "secrets.n_hex",
                        F.sha2("secrets.plain_spans", 256).alias("base_sha256"), "secrets.spans",
                        "secrets.n_layers", "secrets.unread_layer")


def plan_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken for a mix that no source dominates."""
    return mixing.mixture_plan(read_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=2)


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(read_table(spark, root, "documents"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, with a word-count score beside it."""
    return suffix_model.text_scores(read_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document."""
    found = identifiers.find_identifiers(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def archive_web_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed web archives and read their records back."""
    return web_archives.archive_pages(spark, read_table(spark, root, "pages")).drop("url")


def cut_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents: digests of each example and of the text
    rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                       F.sha2("text", 256).alias("output_sha256"), F.sha2(fill_middle.restored("text", "form"), 256).alias("restored_sha256"))


def group_similar_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints of four-word runs nearly agree."""
    found = fingerprints.near_texts(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
