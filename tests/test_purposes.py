"""Jobs whose output is not fixed exactly, checked against their stated purpose."""

from pyspark.sql import functions as F
from emberlake.plans import scores, text


def test_mixture_counts_within_tolerance(spark, odd_root):
    n = text.pairs(spark, odd_root).count()
    got = {r.task_source: r["count"] for r in text.instruction_mixture(spark, odd_root).groupBy("task_source").count().collect()}
    for src, p in text.MIXTURE.items():
        quota = int(p * n)
        assert abs(got.get(src, 0) - quota) <= (50 if quota < 1000 else 0.05 * quota), src
    assert set(got) <= set(text.MIXTURE)


def test_conformal_coverage_near_target(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    sets = scores.conformal_sets(spark, root)
    coverage = sets.agg(F.avg(F.col("covered").cast("double"))).first()[0]
    assert 0.85 <= coverage <= 0.95
