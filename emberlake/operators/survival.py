"""Kaplan-Meier survival curves for many groups at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.operators.running import AFTER, RunningAgg, running_aggregates
from emberlake.session import materialize


def survival_curves(df: DataFrame, group: str, duration: str, failed: Column, bucket_width: float) -> DataFrame:
    """Survival after every distinct duration of each group.

    Returns ``(group, duration, ended, failures, at_risk, survival)``: the rows that end at
    this duration, how many of them failed, and how many lasted at least as long. Rows that
    did not fail count as at risk until they end. NULL groups form one group; durations
    must not be NULL.

    Rows are reduced to one for each duration first. Buckets of ``bucket_width`` spread the
    running counts and products of a large group over many tasks.
    """
    times = df.groupBy(group, duration).agg(F.count(F.lit(1)).alias("ended"), F.count(F.when(failed, 1)).alias("failures"))
    order, bucket = [F.col(duration)], F.floor(F.col(duration) / bucket_width)
    counted = running_aggregates(materialize(times, "survival_times"), [group], order, bucket,
                                 [RunningAgg("later", "sum", F.col("ended"), AFTER)])
    at_risk = F.coalesce("later", F.lit(0)) + F.col("ended")
    counted = materialize(counted.withColumn("at_risk", at_risk).drop("later"), "survival_at_risk")
    # Only the last duration of a group can end all that are at risk.
    extinct = F.col("failures") == F.col("at_risk")
    step = F.when(extinct, 0.0).otherwise(F.log1p(-F.col("failures") / F.col("at_risk")))
    curve = running_aggregates(counted, [group], order, bucket, [RunningAgg("log_survival", "sum", step)])
    return curve.withColumn("survival", F.when(extinct, 0.0).otherwise(F.exp("log_survival"))).drop("log_survival")
