"""Fault categories suggested for tickets that have none, learned from their texts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.text import clean_text, whitespace_tokens
from emberlake.plans import text, tickets as tk
from emberlake.session import materialize, new_work_dir
from emberlake.sources.tables import read_table

UNKNOWN = "Unknown"
WORD_SLOTS = 1 << 17


def ticket_words(tickets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add ``words``: the distinct words of all revisions and repair actions of a ticket, its
    cluster and its SKU. Case, order and repetition do not matter."""
    said = revisions.select("ticket_id", F.explode(whitespace_tokens(F.lower(clean_text(F.col("resolution_details"))))).alias("word"))
    said = said.distinct().groupBy("ticket_id").agg(F.collect_list("word").alias("__said"))
    done = whitespace_tokens(F.lower(F.regexp_replace("repair_actions", r"[^\p{L}\p{Nd}]+", " ")))
    none = F.array().cast("array<string>")
    place = F.filter(F.array(F.concat(F.lit("cluster "), "cluster"), F.concat(F.lit("sku "), "sku_id")), lambda x: x.isNotNull())
    return tickets.join(said, "ticket_id", "left").withColumn(
        "words", F.array_distinct(F.concat(F.coalesce("__said", none), F.coalesce(done, none), place))).drop("__said")


def suggest_categories(rows: DataFrame, folder: str) -> DataFrame:
    """Predict ``category`` of every row without one from its ``words``.

    Learns from the rows of the train split that have a category, and scores those without one
    and those of the test split. Saves the model and its categories in ``folder``, with accuracy
    and macro F1 on test rows of a known category. Adds ``suggested`` and
    ``probability``; both are NULL if no train row has a category.
    """
    spark = rows.sparkSession
    asked = rows.where("category IS NULL OR test_split = 'test'")
    train = rows.where("test_split = 'train' AND category IS NOT NULL")
    # One name for each category of the fault catalog.
    names = sorted(r["category"] for r in train.select("category").distinct().collect())
    if len(names) < 2:
        name = F.lit(names[0] if names else None).cast("string")
        scored = asked.withColumn("suggested", name).withColumn("probability", F.when(name.isNotNull(), 1.0))
    else:
        hashed = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features")
        labels = F.array(*[F.lit(n) for n in names])
        labelled = train.withColumn("label", (F.array_position(labels, F.col("category")) - 1).cast("double"))
        model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=50).fit(hashed.transform(labelled))
        model.save(f"{folder}/model")
        spark.createDataFrame(list(enumerate(names)), "label int, category string").write.parquet(f"{folder}/categories")
        scored = (model.transform(hashed.transform(asked))
                  .withColumn("suggested", F.element_at(labels, F.col("prediction").cast("int") + 1))
                  .withColumn("probability", F.array_max(vector_to_array("probability")))
                  .drop("features", "rawPrediction", "prediction"))
    scored = materialize(scored, "suggested_categories")
    category_report(scored.where("test_split = 'test' AND category IS NOT NULL")).write.parquet(f"{folder}/report")
    return scored.where("category IS NULL")


def category_report(tested: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of ``suggested`` against ``category``, over all names in either,
    as rows ``(metric, value)``."""
    pairs = tested.groupBy("category", "suggested").count()
    hit = F.when(F.col("category") == F.col("suggested"), F.col("count")).otherwise(0)
    sides = pairs.select(F.explode(F.array("category", "suggested")).alias("name"), "count", hit.alias("hit")).where("name IS NOT NULL")
    # Each pair stands once for either side, so hits and rows are both counted twice.
    f1 = sides.groupBy("name").agg((F.sum("hit") / F.sum("count")).alias("f1"))
    accuracy = pairs.agg(F.lit("accuracy").alias("metric"), (F.sum(hit) / F.sum("count")).alias("value"))
    return accuracy.union(f1.agg(F.lit("macro_f1"), F.avg("f1")))


def ticket_category_suggest(spark: SparkSession, root: str) -> DataFrame:
    """The most probable fault category of every ticket whose fault code tells none."""
    catalog = read_table(spark, root, "fault_catalog", ["fault_code", "category"])
    used = ["ticket_id", "resource_id", "fault_code", "repair_actions", "cluster", "sku_id"]
    split = tk.leakage_split(materialize(tk.distinct_rows(tk.tickets(spark, root)).select(*used), "distinct_tickets"))
    known = split.join(F.broadcast(catalog.where(F.col("category") != UNKNOWN)), "fault_code", "left")
    rows = ticket_words(known, text.revisions(spark, root)).select("ticket_id", "resource_id", "test_split", "category", "words")
    found = suggest_categories(materialize(rows, "ticket_words"), new_work_dir(spark, "category_model"))
    return found.select("ticket_id", "resource_id", F.col("suggested").alias("category"), "probability")
