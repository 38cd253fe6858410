"""Jobs over stored class probabilities of a ten-class model: conformal calibration and
prediction sets, classification quality, average precision, log loss and a batched
vector export for an external index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import metrics
from emberlake.operators.running import dense_sequence
from emberlake.session import new_work_dir
from emberlake.sources.tables import read_table

CLASSES = 10
ALPHA = 0.1
PENALTY = 0.0001
PENALTY_FROM_RANK = 3
EXPORT_BATCH = 1500


def scores(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    df = read_table(spark, root, "model_scores")
    return df if split is None else df.where(F.col("split") == split)


def raps_scores(probs: Column) -> Column:
    """Regularised adaptive score of each rank: array of (class, score) in rank order.

    The score at rank r is the probability mass of ranks 1..r plus
    ``0.0001 * max(0, r - 3)``; ranks order probabilities descending, ties by the lower
    class index.
    """
    ranked = metrics.ranked_classes(probs)
    return F.transform(
        ranked,
        lambda e, i: F.struct(
            e["c"].alias("c"),
            (
                F.aggregate(F.slice(ranked, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["p"])
                + F.lit(PENALTY) * F.greatest(F.lit(0), i + 1 - PENALTY_FROM_RANK)
            ).alias("s"),
        ),
    )


def true_class_score(probs: Column, label: Column) -> Column:
    """Score of the rank that holds the true class (non-randomised)."""
    return F.filter(raps_scores(probs), lambda e: e["c"] == label)[0]["s"]


def calibrate(calibration: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Conformal threshold: the order statistic of calibration scores at the corrected level.

    level = min(1, ceil((n + 1)(1 - alpha)) / n); threshold = s_j, j = ceil((n - 1) level)
    over ascending scores. The order statistic is found with a bucketed running count,
    not a global sort in one task.
    """
    scored = calibration.select(true_class_score(F.col("softmax"), F.col("label")).alias("score"))
    n = scored.count()
    spark = calibration.sparkSession
    if n == 0:
        return spark.createDataFrame([(0, None, None)], "n bigint, level double, threshold double")
    level = min(1.0, math.ceil((n + 1) * (1 - alpha)) / n)
    j = math.ceil((n - 1) * level)
    threshold = metrics.order_statistic(scored, "score", j)
    return spark.createDataFrame([(n, level, threshold)], "n bigint, level double, threshold double")


def conformal_calibrate(spark: SparkSession, root: str) -> DataFrame:
    return calibrate(scores(spark, root, "calibration"))


_RANKED = """
e AS (SELECT sample_id, split, label, unnest(softmax) AS p, generate_subscripts(softmax, 1) - 1 AS cls
      FROM model_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY p DESC, cls) AS rk FROM e),
cum AS (SELECT *, sum(p) OVER (PARTITION BY sample_id ORDER BY rk ROWS UNBOUNDED PRECEDING)
                  + 0.0001 * greatest(0, rk - 3) AS s FROM r)
"""

CONFORMAL_CALIBRATE_SQL = f"""
WITH {_RANKED},
sc AS (SELECT sample_id, s AS score FROM cum WHERE split = 'calibration' AND cls = label),
nn AS (SELECT count(*) AS n FROM sc),
lv AS (SELECT n, least(1.0, ceil((n + 1) * 0.9) / n) AS level FROM nn),
o AS (SELECT score, row_number() OVER (ORDER BY score) - 1 AS j FROM sc)
SELECT CAST(lv.n AS BIGINT) AS n, lv.level, o.score AS threshold
FROM lv JOIN o ON o.j = CAST(ceil((lv.n - 1) * lv.level) AS BIGINT)
"""


def prediction_sets(test: DataFrame, threshold: float) -> DataFrame:
    """Classes whose score is at most the threshold, in rank order, and coverage."""
    ranked = raps_scores(F.col("softmax"))
    chosen = F.transform(F.filter(ranked, lambda e: e["s"] <= F.lit(threshold)), lambda e: e["c"])
    return test.select(
        "sample_id",
        chosen.cast("array<int>").alias("prediction_set"),
        F.size(chosen).cast("int").alias("set_size"),
        F.array_contains(chosen, F.col("label")).alias("covered"),
    )


def conformal_sets(spark: SparkSession, root: str) -> DataFrame:
    threshold = calibrate(scores(spark, root, "calibration")).first()["threshold"]
    return prediction_sets(scores(spark, root, "test"), threshold)


CONFORMAL_SETS_SQL = f"""
WITH {_RANKED},
thr AS ({CONFORMAL_CALIBRATE_SQL.replace("WITH " + _RANKED + ",", "WITH ")}),
t AS (SELECT sample_id, label, cls, rk, s FROM cum WHERE split = 'test')
SELECT t.sample_id,
  CAST(coalesce(list(t.cls ORDER BY t.rk) FILTER (WHERE t.s <= thr.threshold), []) AS INTEGER[]) AS prediction_set,
  CAST(count(*) FILTER (WHERE t.s <= thr.threshold) AS INTEGER) AS set_size,
  coalesce(bool_or(t.cls = t.label AND t.s <= thr.threshold), false) AS covered
FROM t CROSS JOIN thr GROUP BY t.sample_id
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    test = scores(spark, root, "test").withColumn("prediction", metrics.argmax_class(F.col("softmax")))
    return metrics.classification_report(test, "label", "prediction", CLASSES)


CLASSIFICATION_REPORT_SQL = f"""
WITH {_RANKED},
pred AS (SELECT sample_id, label, cls AS pred FROM r WHERE split = 'test' AND rk = 1),
classes AS (SELECT CAST(range AS INTEGER) AS c FROM range(10)),
st AS (SELECT c, count(*) FILTER (WHERE label = c) AS support, count(*) FILTER (WHERE pred = c) AS predicted,
              count(*) FILTER (WHERE pred = c AND label = c) AS correct
       FROM classes CROSS JOIN pred GROUP BY c),
m AS (SELECT c, support, CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall FROM st),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM m)
SELECT c AS class, CAST(support AS BIGINT) AS support, precision, recall, f1, avg(f1) OVER () AS macro_f1,
       (SELECT avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) FROM pred) AS accuracy
FROM f
"""


def average_precision_by_class(spark: SparkSession, root: str) -> DataFrame:
    test = scores(spark, root, "test")
    per_class = test.select(
        "label", F.posexplode("softmax").alias("class", "score")
    ).withColumn("positive", F.col("label") == F.col("class"))
    ap = metrics.average_precision(per_class, "class", "score", "positive")
    return ap.select(F.col("class").cast("int"), "positives", "average_precision")


AVERAGE_PRECISION_BY_CLASS_SQL = """
WITH e AS (SELECT label, unnest(softmax) AS p, generate_subscripts(softmax, 1) - 1 AS cls
           FROM model_scores WHERE split = 'test'),
g AS (SELECT cls, p, count(*) AS n, count(*) FILTER (WHERE label = cls) AS pos FROM e GROUP BY cls, p),
c AS (SELECT cls, p, pos, sum(n) OVER (PARTITION BY cls ORDER BY p DESC) AS cn,
             sum(pos) OVER (PARTITION BY cls ORDER BY p DESC) AS cp, sum(pos) OVER (PARTITION BY cls) AS tp FROM g)
SELECT CAST(cls AS INTEGER) AS class, CAST(max(tp) AS BIGINT) AS positives,
       CASE WHEN max(tp) = 0 THEN NULL ELSE sum(pos / tp * cp / cn) END AS average_precision
FROM c GROUP BY cls
"""


def score_log_loss(spark: SparkSession, root: str) -> DataFrame:
    out = metrics.log_loss(scores(spark, root), "softmax", "label", "split")
    return out.select("split", F.col("rows").cast("bigint"), "loss", "perplexity")


SCORE_LOG_LOSS_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS rows, avg(-ln(greatest(softmax[label + 1], 1e-15))) AS loss,
       exp(avg(-ln(greatest(softmax[label + 1], 1e-15)))) AS perplexity
FROM model_scores GROUP BY split
"""


def export_batches(df: DataFrame, id_col: str, vec_col: str, batch: int = EXPORT_BATCH) -> DataFrame:
    """``(id, batch, document)`` rows: consecutive ids in fixed-size batches.

    Positions come from a running count inside id buckets, so ids are never sorted in
    one task; the document is compact JSON ``{"id": ..., "vector": [...]}``.
    """
    positioned = dense_sequence(df.select(id_col, vec_col), "__pos", [F.col(id_col)], F.floor(F.col(id_col) / 1_048_576))
    return positioned.select(
        F.col(id_col),
        F.floor((F.col("__pos") - 1) / batch).cast("int").alias("batch"),
        F.to_json(F.struct(F.col(id_col).alias("id"), F.col(vec_col).alias("vector"))).alias("document"),
    )


def deliver_batches(batches: DataFrame, path: str) -> None:
    """Write one folder of JSON documents per batch; each batch is committed once."""
    batches.select("batch", "document").repartition("batch").write.partitionBy("batch").text(path)


def score_vector_export(spark: SparkSession, root: str) -> DataFrame:
    out = export_batches(scores(spark, root), "sample_id", "softmax")
    path = new_work_dir(spark, "score_vector_export")
    out.write.parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    deliver_batches(stored, f"{path}/batches")
    return stored
