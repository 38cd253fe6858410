"""Landed pages of a work-tracking API: one JSON body per page, each holding records.

Bodies are parsed with ``from_json``; records' ``fields`` map dotted field names to
values, so any field can be projected without knowing the full schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = "struct<count: bigint, value: array<struct<id: bigint, rev: int, fields: map<string, string>, url: string>>>"


def parse_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``parsed``; a body that is not valid JSON, or has no record list, gives NULL."""
    parsed = F.from_json(F.col(body), PAGE_SCHEMA, {"mode": "PERMISSIVE"})
    ok = F.when(F.col("__p.value").isNotNull(), F.col("__p"))
    return pages.withColumn("__p", parsed).withColumn("parsed", ok).drop("__p")


def page_records(parsed_pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record ``r`` with its ``position`` in the page and the page columns in ``keep``."""
    return parsed_pages.where(F.col("parsed").isNotNull()).select(
        *keep, F.posexplode("parsed.value").alias("position", "r")
    )


def field(name: str) -> Column:
    return F.col("r.fields").getItem(name)


def strip_html(col: Column) -> Column:
    """Every tag (from '<' to the next '>') becomes one space."""
    return F.regexp_replace(col, "<[^>]*>", " ")


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text (``Z`` meaning UTC) as a timestamp without zone; bad text gives NULL."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


METRICS_SCHEMA = (
    "struct<value: array<struct<name: struct<value: string>, timeseries: array<struct<data: "
    "array<struct<timeStamp: string, total: double>>>>>>>"
)


def flatten_metrics(df: DataFrame, body: str = "body") -> DataFrame:
    """Unnest metric, series and point of a metrics response into ``(metric, time,
    total)`` rows, and a grand total per metric."""
    parsed = df.select(F.from_json(F.col(body), METRICS_SCHEMA).alias("m"))
    metrics = parsed.select(F.explode("m.value").alias("v"))
    series = metrics.select(F.col("v.name.value").alias("metric"), F.explode("v.timeseries").alias("s"))
    points = series.select("metric", F.explode("s.data").alias("p")).select(
        "metric", iso_timestamp(F.col("p.timeStamp")).alias("time"), F.col("p.total").alias("total")
    )
    totals = points.groupBy("metric").agg(F.sum("total").alias("grand_total"))
    return points.join(totals, "metric")
