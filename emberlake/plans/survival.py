"""How long repaired devices stay in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators.survival import survival_curves
from emberlake.plans.tickets import REPAIR_HISTORY_CLEAN_SQL, repair_history_clean
from emberlake.session import new_work_dir

DAY_MINUTES = 1440
REPORT_DAYS = (7, 30, 90, 365)


def repair_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of repairs per fault code whose device still runs after a week, a month, a
    quarter and a year, and the median time to the next failure.

    Devices that still run count as at risk for as long as they were seen. The whole curve
    of every fault code is written to the shared work folder.
    """
    repairs = repair_history_clean(spark, root).where("censored IS NOT NULL AND minutes_in_production >= 0")
    path = new_work_dir(spark, "repair_survival_curves")
    survival_curves(repairs, "fault_code", "minutes_in_production", F.col("censored") == 0, DAY_MINUTES).write.parquet(path)
    minutes = F.col("minutes_in_production")

    def after(days: int):
        return F.coalesce(F.min(F.when(minutes <= days * DAY_MINUTES, F.col("survival"))), F.lit(1.0)).alias(f"survival_{days}d")

    halved = (F.col("failures") > 0) & (F.col("survival") <= 0.5 + 1e-9)
    return spark.read.parquet(path).groupBy("fault_code").agg(
        F.sum("ended").alias("repairs"), F.sum("failures").alias("failures"), *[after(d) for d in REPORT_DAYS],
        F.min(F.when(halved, minutes)).alias("median_minutes"))


REPAIR_SURVIVAL_CURVES_SQL = f"""
WITH r AS (SELECT fault_code, minutes_in_production AS m, censored FROM ({REPAIR_HISTORY_CLEAN_SQL})
           WHERE censored IS NOT NULL AND minutes_in_production >= 0),
u AS (SELECT fault_code, m, count(*) AS ended, count(*) FILTER (WHERE censored = 0) AS failed FROM r GROUP BY ALL),
k AS (SELECT *, sum(ended) OVER (PARTITION BY fault_code ORDER BY m DESC) AS at_risk FROM u),
s AS (SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY fault_code ORDER BY m) AS alive FROM k)
SELECT fault_code, CAST(sum(ended) AS BIGINT) AS repairs, CAST(sum(failed) AS BIGINT) AS failures,
  {", ".join(f"coalesce(min(alive) FILTER (WHERE m <= {d * DAY_MINUTES}), 1.0) AS survival_{d}d" for d in REPORT_DAYS)},
  min(m) FILTER (WHERE failed > 0 AND alive <= 0.5 + 1e-9) AS median_minutes
FROM s GROUP BY fault_code
"""
