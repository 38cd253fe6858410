"""Event-history operators: sessions, carried features, slices, augmentation, padded
sequences and prefixes.

Every operator takes the entity column, an explicit order (ending in columns that make
it unique) and a time bucket used to spread hot entities over many tasks (see
:mod:`emberlake.operators.running`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.dates import epoch_micros, hours_between
from emberlake.operators.running import BEFORE, THROUGH, RunningAgg, running_aggregates
from emberlake.session import materialize

DAY_MICROS = 86_400_000_000


def _order_struct(order_cols: Sequence[str], **extra: Column) -> Column:
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)]
    fields += [v.alias(k) for k, v in extra.items()]
    return F.struct(*fields)


def step_features(
    df: DataFrame,
    entity: str,
    order_cols: Sequence[str],
    bucket: Column,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Step number, hours since the previous row's end, and the mean of earlier values.

    ``step_number`` counts the row itself; ``hours_since_previous`` is 0 on the first
    row and NULL when the previous end is NULL; ``expanding_mean`` is the mean of
    non-NULL ``value`` over strictly earlier rows, NULL when there are none.
    """
    out = running_aggregates(
        df,
        [entity],
        [F.col(c) for c in order_cols],
        bucket,
        [
            RunningAgg("step_number", "count", F.lit(1), THROUGH),
            RunningAgg("__prev", "lag", F.col(end)),
            RunningAgg("__sum_before", "sum", F.col(value), BEFORE),
            RunningAgg("__cnt_before", "count", F.col(value), BEFORE),
        ],
    )
    hours = F.when(F.col("__prev").isNull(), F.lit(0.0)).otherwise(
        hours_between(F.col("__prev.v"), F.col(start))
    )
    mean = F.when(F.col("__cnt_before") > 0, F.col("__sum_before") / F.col("__cnt_before"))
    return out.withColumns(
        {
            "step_number": F.col("step_number").cast("int"),
            "hours_since_previous": hours,
            "expanding_mean": mean,
        }
    ).drop("__prev", "__sum_before", "__cnt_before")


def running_frequency(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column, name: str
) -> DataFrame:
    """Rows so far (this one included) of the same ``keys``; NULL keys are a value."""
    out = running_aggregates(
        df, list(keys), [F.col(c) for c in order_cols], bucket, [RunningAgg(name, "count", F.lit(1), THROUGH)]
    )
    return out.withColumn(name, F.col(name).cast("int"))


def carried_features(
    df: DataFrame,
    entity: str,
    order_cols: Sequence[str],
    bucket: Column,
    category: str,
    fill_col: str,
) -> DataFrame:
    """Previous mode of ``category``, a change flag, and a forward-filled ``fill_col``.

    * ``previous_mode``: most frequent non-NULL category among strictly earlier rows,
      ties to the value seen most recently. Each row carries its value's running count;
      the maximum of (count, position) over earlier rows is that mode.
    * ``changed``: 1 when the category differs (NULL-safe) from the previous row's.
    * ``filled``: the value, or the last earlier non-NULL value.
    """
    order = [F.col(c) for c in order_cols]
    counted = running_aggregates(
        df, [entity, category], order, bucket, [RunningAgg("__cat_count", "count", F.lit(1), THROUGH)]
    )
    mode_key = F.when(
        F.col(category).isNotNull(),
        F.struct(F.col("__cat_count").alias("n"), _order_struct(order_cols).alias("pos"), F.col(category).alias("v")),
    )
    last_known = F.when(F.col(fill_col).isNotNull(), _order_struct(order_cols, v=F.col(fill_col)))
    out = running_aggregates(
        materialize(counted, "category_counts"),
        [entity],
        order,
        bucket,
        [
            RunningAgg("__mode", "max", mode_key, BEFORE),
            RunningAgg("__prev", "lag", F.col(category)),
            RunningAgg("__last_known", "max", last_known, BEFORE),
        ],
    )
    changed = F.when(F.col("__prev").isNull(), F.lit(0)).otherwise(
        (~F.col(category).eqNullSafe(F.col("__prev.v"))).cast("int")
    )
    return out.withColumns(
        {
            "previous_mode": F.col("__mode.v"),
            "changed": changed,
            "filled": F.coalesce(F.col(fill_col), F.col("__last_known.v")),
        }
    ).drop("__cat_count", "__mode", "__prev", "__last_known")


def sessionize(
    df: DataFrame, entity: str, order_cols: Sequence[str], ts: str, bucket: Column, gap_hours: float = 24.0
) -> DataFrame:
    """Chains of rows whose consecutive gaps are at most ``gap_hours``.

    A row starts a session when it is the entity's first or its ``ts`` is more than
    the gap after the previous row's; ``session_id`` counts from 1. ``sequence_flag``
    is 1 when the previous or the next row is within the gap; ``session_last`` is 1 on
    the last row of each session.
    """
    order = [F.col(c) for c in order_cols]
    gap = int(gap_hours * 3_600_000_000)
    neighbours = running_aggregates(
        df,
        [entity],
        order,
        bucket,
        [
            RunningAgg("__prev", "lag", F.col(ts)),
            RunningAgg("__next", "lead", F.col(ts)),
        ],
    )
    since_prev = epoch_micros(F.col(ts)) - epoch_micros(F.col("__prev.v"))
    to_next = epoch_micros(F.col("__next.v")) - epoch_micros(F.col(ts))
    flagged = neighbours.withColumns(
        {
            "__starts": (F.col("__prev").isNull() | (since_prev > gap)).cast("int"),
            "sequence_flag": (F.coalesce(since_prev <= gap, F.lit(False)) | F.coalesce(to_next <= gap, F.lit(False))).cast("int"),
            "session_last": (~F.coalesce(to_next <= gap, F.lit(False))).cast("int"),
        }
    )
    # The second pass reads the first one's output twice; stage it once.
    sessions = running_aggregates(
        materialize(flagged, "sessions_flagged"), [entity], order, bucket, [RunningAgg("session_id", "sum", F.col("__starts"), THROUGH)]
    )
    return sessions.withColumn("session_id", F.col("session_id").cast("int")).drop("__prev", "__next", "__starts")


def positions_and_sizes(df: DataFrame, entity: str, order_cols: Sequence[str], bucket: Column) -> DataFrame:
    """Adds ``step`` (1-based position) and ``n`` (rows of the entity)."""
    counted = running_aggregates(
        df, [entity], [F.col(c) for c in order_cols], bucket, [RunningAgg("step", "count", F.lit(1), THROUGH)]
    )
    sizes = df.groupBy(entity).agg(F.count(F.lit(1)).alias("n"))
    return counted.join(sizes, entity).withColumns({"step": F.col("step").cast("int"), "n": F.col("n").cast("int")})


def window_slices(positioned: DataFrame, entity: str, size: int = 2) -> DataFrame:
    """Every run of ``size`` consecutive rows of entities with more than ``size`` rows.

    Each row belongs to up to ``size`` slices; the slice starting at position s has
    ``slice_id = entity + '_' + s`` and ``position`` 1..size. No group is collected.
    """
    eligible = positioned.where(F.col("n") > size)
    first = F.greatest(F.lit(1), F.col("step") - size + 1)
    last = F.least(F.col("step"), F.col("n") - size + 1)
    starts = eligible.withColumn("__start", F.explode(F.sequence(first, last)))
    return starts.withColumns(
        {
            "slice_id": F.concat(F.col(entity), F.lit("_"), F.col("__start").cast("string")),
            "position": (F.col("step") - F.col("__start") + 1).cast("int"),
        }
    ).drop("__start")


def padded_sequences(
    positioned: DataFrame,
    entity: str,
    length: int,
    features: dict[str, Column],
    pads: dict[str, Column],
    label: str,
) -> DataFrame:
    """One row per entity with its first ``length`` steps as padded feature arrays.

    Only the first ``length`` steps are gathered, so each group is bounded whatever
    the entity's size. Adds ``length`` (real steps), ``mask`` and ``last_label``.
    """
    head = positioned.where(F.col("step") <= length)
    items = F.struct(F.col("step").alias("step"), F.col(label).alias("__label"),
                     *[expr.alias(name) for name, expr in features.items()])
    grouped = head.groupBy(entity).agg(F.array_sort(F.collect_list(items)).alias("__items"))
    real = F.size("__items")
    cols = {"length": real.cast("int")}
    def field(name: str):
        return lambda x: x.getField(name)

    for name in features:
        got = F.transform("__items", field(name))
        cols[name] = F.concat(got, F.array_repeat(pads[name], F.lit(length) - real))
    cols["mask"] = F.concat(F.array_repeat(F.lit(1), real), F.array_repeat(F.lit(0), F.lit(length) - real))
    cols["last_label"] = F.element_at("__items", -1)["__label"]
    return grouped.withColumns(cols).drop("__items")
