"""Fact tables that point to the device and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import hours_between
from emberlake.operators.dimdate import resolve_date_key
from emberlake.operators.running import TIES, RunningAgg, day_bucket, running_aggregates
from emberlake.plans.resources import RESOURCE_MEDALLION_BUILD_SQL, resource_medallion_build
from emberlake.plans.tickets import distinct_tickets
from emberlake.session import materialize, new_work_dir

MISSING_KEY = -9999
FACT_COLUMNS = ["ticket_id", "resource_key", "created_date_key", "work_end_date_key", "fault_code", "work_hours", "minutes_in_production"]


def with_version_key(facts: DataFrame, dimension: DataFrame, key: str, at: str, valid_from: str, version_key: str) -> DataFrame:
    """Add to each fact the key of the dimension version that was valid at its time.

    That is the version with the largest ``version_key`` among those of the same ``key`` that
    began at or before ``at``; -9999 if there is none. Version keys must grow with the
    versions of a key. Facts and versions are put in one time order, where a running maximum
    finds the version, so no fact meets more than one version and a busy key is spread over
    its days. Facts without a key match nothing.
    """
    started = dimension.select(key, F.col(valid_from).alias("__at"), F.col(version_key).alias("__version"))
    events = facts.withColumn("__at", F.col(at)).withColumn("__fact", F.lit(True)).unionByName(started, allowMissingColumns=True)
    events = materialize(events, "facts_and_versions")
    found = running_aggregates(events, [key], [F.col("__at")], day_bucket(F.col("__at")),
                               [RunningAgg(version_key, "max", F.col("__version"), TIES)])
    known = F.when(F.col(key).isNotNull(), F.col(version_key))
    return found.where("__fact").withColumn(version_key, F.coalesce(known, F.lit(MISSING_KEY)).cast("long")).drop("__at", "__fact", "__version")


def ticket_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Write one fact per distinct ticket row, with the device version and the dates it
    refers to, and return the facts."""
    facts = distinct_tickets(spark, root).select(
        "ticket_id", "resource_id", "created_date", "fault_code", "minutes_in_production",
        resolve_date_key(F.col("created_date")).alias("created_date_key"),
        resolve_date_key(F.col("work_end_date")).alias("work_end_date_key"),
        hours_between(F.col("created_date"), F.col("work_end_date")).alias("work_hours"))
    devices = resource_medallion_build(spark, root)
    path = new_work_dir(spark, "ticket_facts")
    with_version_key(facts, devices, "resource_id", "created_date", "changed_date", "resource_key").select(*FACT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


TICKET_FACT_LOAD_SQL = f"""
WITH v AS ({RESOURCE_MEDALLION_BUILD_SQL}),
t AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM repair_tickets)),
k AS (SELECT t.n, max_by(v.resource_key, v.version_number) AS resource_key
      FROM t JOIN v ON v.resource_id = t.resource_id AND v.changed_date <= t.created_date GROUP BY t.n)
SELECT ticket_id, coalesce(resource_key, -9999) AS resource_key,
  coalesce(CAST(strftime(created_date, '%Y%m%d') AS INTEGER), -9999) AS created_date_key,
  coalesce(CAST(strftime(work_end_date, '%Y%m%d') AS INTEGER), -9999) AS work_end_date_key,
  fault_code, (epoch_us(work_end_date) - epoch_us(created_date)) / 3600000000.0 AS work_hours, minutes_in_production
FROM t LEFT JOIN k USING (n)
"""
