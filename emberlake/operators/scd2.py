"""Slowly changing dimensions (type 2): history to validity ranges, change detection,
merges, scoped merges, schema drift and layered (bronze/silver/gold) tables.

A versioned dimension row carries ``version_number``, ``effective_date`` and
``expiration_date`` as yyyymmdd integers and a ``current_version`` tinyint flag; an
open version expires at 20991231. No operator here rewrites a path that it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.dates import OPEN_END_KEY, date_key

VERSION = "version_number"
EFFECTIVE = "effective_date"
EXPIRATION = "expiration_date"
CURRENT = "current_version"
VERSION_COLUMNS = (VERSION, EFFECTIVE, EXPIRATION, CURRENT)


def version_order(changed_at: str, tie_breaks: Sequence[str]) -> list[Column]:
    """Order of versions: change time, then each tie-break ascending with NULL first."""
    return [F.col(changed_at).asc()] + [F.col(c).asc_nulls_first() for c in tie_breaks]


def scd2_from_history(
    df: DataFrame,
    key: str,
    changed_at: str,
    tie_breaks: Sequence[str],
    dedupe: bool = True,
) -> DataFrame:
    """Turn a change log into validity ranges, one version per (distinct) change row.

    The expiration of a version is the day before the next version's date, so a
    same-day change expires before it starts; the last version is current. The data
    is hash-partitioned on the key once: de-duplication and the version window both
    reuse that partitioning.
    """
    work = df.repartition(key)
    if dedupe:
        work = work.dropDuplicates()
    w = Window.partitionBy(key).orderBy(*version_order(changed_at, tie_breaks))
    nxt = F.lead(F.col(changed_at)).over(w)
    return (
        work.withColumn(VERSION, F.row_number().over(w).cast("int"))
        .withColumn("__next_changed", nxt)
        .withColumn(EFFECTIVE, date_key(F.col(changed_at)))
        .withColumn(
            EXPIRATION,
            F.when(F.col("__next_changed").isNull(), F.lit(OPEN_END_KEY)).otherwise(
                date_key(F.date_sub(F.to_date("__next_changed"), 1))
            ),
        )
        .withColumn(CURRENT, F.col("__next_changed").isNull().cast("tinyint"))
        .drop("__next_changed")
    )


def last_change_per_key(df: DataFrame, key: str, changed_at: str, tie_breaks: Sequence[str]) -> DataFrame:
    """The latest row of each key in version order (the change set of a load)."""
    order = [F.col(changed_at).desc()] + [F.col(c).desc_nulls_last() for c in tie_breaks]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, with NULL equal to NULL and unequal to any value."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def require_unique_keys(changes: DataFrame, key: str) -> None:
    """Reject a change set with a repeated key (one small aggregate, at most one row back)."""
    dup = changes.groupBy(key).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"change set repeats {key} {dup[0][key]!r}")


def current_state(dim: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Per key: its highest version and the tracked attributes of its current row."""
    cur = F.struct(*[F.col(c) for c in tracked])
    return dim.groupBy(key).agg(
        F.max(VERSION).alias("__max_version"),
        F.max_by(cur, F.col(CURRENT)).alias("__current"),
    )


def detect_changes(dim: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Tag each change row 'new', 'changed' or 'unchanged' against the current version.

    Adds ``change_type`` and ``__max_version`` (the key's highest stored version).
    """
    state = current_state(dim, key, tracked).withColumn("__known", F.lit(True))
    joined = changes.join(state, key, "left")
    differs = null_safe_differs(
        [F.col(c) for c in tracked], [F.col("__current").getField(c) for c in tracked]
    )
    change_type = (
        F.when(F.col("__known").isNull(), F.lit("new"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_type", change_type).drop("__current", "__known")


def scd2_merge(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_date: dt.date,
    expiry_offset_days: int = 1,
    check_unique: bool = True,
) -> DataFrame:
    """Merge a change set into a versioned dimension.

    A changed key's current row expires at ``load_date - expiry_offset_days`` and a new
    current version starts at ``load_date``; new keys get version 1; unchanged and
    absent keys are untouched; nothing is deleted. Merging the same change set twice
    equals merging it once, because the second time every key compares unchanged.
    """
    if check_unique:
        require_unique_keys(changes, key)
    tagged = detect_changes(dim, changes, key, tracked)
    load = F.lit(load_date)
    inserts = (
        tagged.where(F.col("change_type").isin("new", "changed"))
        .withColumn(VERSION, (F.coalesce(F.col("__max_version"), F.lit(0)) + 1).cast("int"))
        .withColumn(EFFECTIVE, date_key(load))
        .withColumn(EXPIRATION, F.lit(OPEN_END_KEY).cast("int"))
        .withColumn(CURRENT, F.lit(1).cast("tinyint"))
        .select(*dim.columns)
    )
    expire = tagged.where(F.col("change_type") == "changed").select(key).withColumn("__expire", F.lit(True))
    hit = F.col("__expire").isNotNull() & (F.col(CURRENT) == 1)
    expiry_key = date_key(F.date_sub(load, expiry_offset_days))
    updated = (
        dim.join(expire, key, "left")
        .withColumn(EXPIRATION, F.when(hit, expiry_key).otherwise(F.col(EXPIRATION)).cast("int"))
        .withColumn(CURRENT, F.when(hit, F.lit(0)).otherwise(F.col(CURRENT)).cast("tinyint"))
        .select(*dim.columns)
    )
    return updated.unionByName(inserts)


def schema_drift(source: DataFrame, target: DataFrame) -> list[T.StructField]:
    """Source fields whose names are missing from the target, in source order."""
    have = set(target.columns)
    return [f for f in source.schema.fields if f.name not in have]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to a declared schema."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
