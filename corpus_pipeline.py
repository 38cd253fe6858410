"""From raw documents to a training mix, in five stages.

``run(spark, root)`` takes the ``documents`` table below ``root`` through every stage. Each
stage is written to the shared work folder and read again as the next one's input, so a
lost executor never costs more than one stage. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm import decontaminate, mixing, near_duplicates, quality, secrets
from emberlake.session import materialize
from emberlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.quality_scores(docs, read_table(spark, sf_dir, "labels"))
    poor = scores.where("predicted = 0").select(F.col("doc_id").alias("poor_id"), F.col("text_hash").alias("poor_hash")).distinct()
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))
    same = docs["doc_id"].eqNullSafe(poor["poor_id"]) & (text_hash == poor["poor_hash"])
    return docs.join(poor, same, "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five words, four fifths alike)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    key = F.xxhash64("doc_id", "text")
    found = decontaminate.benchmark_overlaps(docs.select(key.alias("__row_key"), "text"), read_table(spark, sf_dir, "benchmark"),
                                             id_column="__row_key")
    leaked = found.select("__row_key").distinct()
    return docs.join(leaked, key == leaked["__row_key"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; the document stays."""
    found = secrets.scan_secrets(docs, into="__found")
    changed = F.col("__found.redacted")
    text = F.coalesce(changed, "text")
    size = F.when(changed.isNull(), F.col("n_chars")).otherwise(F.length(changed)).cast(docs.schema["n_chars"].dataType)
    return found.select(*[{"text": text, "n_chars": size}.get(c, F.col(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that the sources reach their target weights.

    Adds ``copy`` (from 1) and ``position``, a repeatable random reading order."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "_"))
    return docs
