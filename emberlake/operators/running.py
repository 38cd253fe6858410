"""Skew-safe running aggregates over ordered groups.

A plain ``Window.partitionBy(entity).orderBy(ts)`` sends every row of an entity to one
task. When one entity holds a large share of the table (a placeholder device, a busy
feature) that task becomes the whole job. The operators here split every entity into
time buckets:

1. a *local* window runs over ``(entity, bucket)``, so a hot entity is spread over as
   many tasks as it has buckets;
2. one small aggregate row per ``(entity, bucket)`` is reduced to a *prefix* (or
   suffix) over earlier (or later) buckets with a window over the bucket totals,
   which hold one row per bucket rather than one per event;
3. the prefix is joined back on ``(entity, bucket)`` and combined with the local value.

Associative aggregates are supported (sum, count, max, min), and the previous and
next row's value (``lag``/``lead``): a bucket-local lag or lead, with the first (last)
row of a bucket taking the last (first) row of the neighbouring non-empty bucket.
``lag``/``lead`` results are a struct with field ``v`` that is NULL only when there is
no such row. The bucket must be a non-decreasing function of the first order column,
so that the bucket order agrees with the row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import epoch_micros
from emberlake.session import materialize

THROUGH = "through"  # rows up to and including the current one
BEFORE = "before"  # strictly earlier rows
AFTER = "after"  # strictly later rows
TIES = "ties"  # rows whose first order value is at most the current one (RANGE frame)

_KEY = "__run_key"
_BUCKET = "__run_bucket"


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: output ``name``, ``kind`` (sum/count/max/min), input ``expr``."""

    name: str
    kind: str
    expr: Column
    frame: str = THROUGH


def day_bucket(ts: Column, days: float = 1.0) -> Column:
    """Bucket id of a timestamp: whole ``days``-wide intervals since the epoch."""
    width = int(days * 86_400_000_000)
    return F.floor(epoch_micros(ts) / F.lit(width)).cast("bigint")


def _local_fn(kind: str, expr: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](expr)


def _boxed(expr: Column) -> Column:
    return F.struct(expr.alias("v"))


def _merge_fn(kind: str, col: Column) -> Column:
    # Counts of buckets add up like sums.
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind](col)


def _combine(kind: str, local: Column, outer: Column) -> Column:
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(outer, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & outer.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(outer, F.lit(0))
        )
    if kind == "max":
        return F.greatest(local, outer)
    if kind in ("lag", "lead"):
        return F.coalesce(local, outer)
    return F.least(local, outer)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    aggs: Sequence[RunningAgg],
) -> DataFrame:
    """Add the running aggregates ``aggs`` per ``keys`` in ``order``.

    ``keys`` may be empty (one global sequence); the bucket-total window is then
    global, which is fine because it holds one row per bucket. NULL keys form their
    own group (keys are wrapped in a struct, whose equality is null-safe).
    """
    work = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0))
    work = work.withColumn(_BUCKET, bucket)

    local_part = Window.partitionBy(_KEY, _BUCKET)
    rows_w = local_part.orderBy(*order)
    frames = {
        THROUGH: rows_w.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        BEFORE: rows_w.rowsBetween(Window.unboundedPreceding, -1),
        TIES: local_part.orderBy(order[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow),
    }
    if any(a.frame == AFTER for a in aggs):
        # Later rows are the earlier ones of the reversed order. Spark adds up a frame that ends
        # at the last row anew for every row, but carries on one that begins at the first.
        frames[AFTER] = local_part.orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {}
    for i, agg in enumerate(aggs):
        if agg.kind == "lag":
            local_cols[f"__local_{i}"] = F.lag(_boxed(agg.expr)).over(rows_w)
        elif agg.kind == "lead":
            local_cols[f"__local_{i}"] = F.lead(_boxed(agg.expr)).over(rows_w)
        else:
            local_cols[f"__local_{i}"] = _local_fn(agg.kind, agg.expr).over(frames[agg.frame])
    work = work.withColumns(local_cols)

    def total_fn(a: RunningAgg) -> Column:
        if a.kind == "lag":
            return F.max_by(_boxed(a.expr), F.struct(*order))
        if a.kind == "lead":
            return F.min_by(_boxed(a.expr), F.struct(*order))
        return _local_fn(a.kind, a.expr)

    totals = work.groupBy(_KEY, _BUCKET).agg(*[total_fn(a).alias(f"__total_{i}") for i, a in enumerate(aggs)])
    bucket_w = Window.partitionBy(_KEY).orderBy(_BUCKET) if keys else Window.orderBy(_BUCKET)
    earlier = bucket_w.rowsBetween(Window.unboundedPreceding, -1)
    later = (Window.partitionBy(_KEY) if keys else Window).orderBy(F.desc(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    outer_cols = []
    for i, agg in enumerate(aggs):
        if agg.kind == "lag":
            outer_cols.append(F.lag(F.col(f"__total_{i}")).over(bucket_w).alias(f"__outer_{i}"))
        elif agg.kind == "lead":
            outer_cols.append(F.lead(F.col(f"__total_{i}")).over(bucket_w).alias(f"__outer_{i}"))
        else:
            frame = later if agg.frame == AFTER else earlier
            outer_cols.append(_merge_fn(agg.kind, F.col(f"__total_{i}")).over(frame).alias(f"__outer_{i}"))
    outer = totals.select(_KEY, _BUCKET, *outer_cols)

    joined = work.join(outer, [_KEY, _BUCKET], "left")
    result = joined.withColumns(
        {
            agg.name: _combine(agg.kind, F.col(f"__local_{i}"), F.col(f"__outer_{i}"))
            for i, agg in enumerate(aggs)
        }
    )
    helper = [_KEY, _BUCKET] + [c for c in result.columns if c.startswith(("__local_", "__outer_"))]
    return result.drop(*helper)


def dense_sequence(df: DataFrame, name: str, order: Sequence[Column], bucket: Column) -> DataFrame:
    """Global 1-based row number in ``order`` without a single-partition window.

    Rows are counted inside buckets (a non-decreasing function of the first order
    column) and offset by the counts of earlier buckets.
    """
    out = running_aggregates(df, [], order, bucket, [RunningAgg(name, "count", F.lit(1))])
    return out.withColumn(name, F.col(name).cast("bigint"))


def global_rank(df: DataFrame, name: str, order: Sequence[Column], first: int = 1) -> DataFrame:
    """Number all rows from ``first`` in ``order``, whatever their values look like.

    Rows are dealt into ranges of the order and numbered inside each; a range starts after
    the rows of the ranges before it. The dealt rows are written once, so every step sees
    the same ranges."""
    dealt = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id())
    dealt = materialize(dealt, "ranked_ranges")
    sizes = dealt.groupBy("__range").count()
    before = F.sum("count").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    starts = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return dealt.withColumn("__place", place).join(F.broadcast(starts), "__range").withColumn(
        name, F.col("__before") + F.col("__place") + (first - 1)).drop("__range", "__place", "__before")
