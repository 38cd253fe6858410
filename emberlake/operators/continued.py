"""History features that continue from a saved state.

A state holds what later rows need from all earlier ones: one row per entity, one per
entity and category, and one per actor. To add new rows, the state's rows are placed before
them as if each were one long-past event that weighs as much as the events it stands for.
The running aggregates then need no other code, a busy entity stays spread over many tasks,
and earlier history is never read again. Batches must arrive in time order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from emberlake.functions.dates import hours_between
from emberlake.operators.running import BEFORE, THROUGH, RunningAgg, day_bucket, running_aggregates
from emberlake.session import materialize

LONG_PAST = -(1 << 40)


@dataclass(frozen=True)
class HistoryColumns:
    """Columns of an event table: ``order`` starts with the time ``start`` and makes rows of
    an entity unique; ``ties`` is the part of it that ranks the events of an actor."""

    entity: str
    order: tuple[str, ...]
    ties: tuple[str, ...]
    start: str
    end: str
    value: str
    category: str
    rating: str
    actor: str


@dataclass(frozen=True)
class HistoryState:
    """``entities``: rows so far, sum and count of values, last end, last known rating.
    ``categories``: rows so far and the last step of each. ``actors``: sum and count of
    ratings. ``until``: one row with the latest event time."""

    entities: DataFrame
    categories: DataFrame
    actors: DataFrame
    until: DataFrame

    def save(self, folder: str) -> None:
        """Write the state to a new folder."""
        for name, table in vars(self).items():
            table.write.mode("errorifexists").parquet(f"{folder}/{name}")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> HistoryState:
        return HistoryState(*(spark.read.parquet(f"{folder}/{name}") for name in HistoryState.__dataclass_fields__))


def _after(state: DataFrame | None, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The state's rows of those keys that have new rows, and the new rows."""
    rows = rows.withColumn("__new", F.lit(True))
    if state is None:
        return rows
    used = rows.select(*(F.col(k).alias(f"__{k}") for k in keys)).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return rows.unionByName(state.join(used, same, "left_semi").withColumn("__new", F.lit(False)), allowMissingColumns=True)


def _running(rows: DataFrame, keys: list[str], order: tuple[str, ...], start: str, aggs: list[RunningAgg]) -> DataFrame:
    bucket = F.coalesce(day_bucket(F.col(start)), F.lit(LONG_PAST))
    return running_aggregates(rows, keys, [F.col(c) for c in order], bucket, aggs).where("__new").drop("__new")


def _known(value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(F.col("__step").alias("step"), value.alias("v")))


def number_rows(rows: DataFrame, columns: HistoryColumns, state: HistoryState | None = None) -> DataFrame:
    """Add each row's step in its entity's history, the hours since the last event ended and
    the mean of earlier values; written once, as features and the next state both read it.

    Raises ``ValueError`` if a row is not later than everything in the state."""
    c = columns
    if state is not None:
        first, until = rows.agg(F.min(c.start)).first()[0], state.until.first()[0]
        if first is not None and until is not None and first <= until:
            raise ValueError(f"the state already covers events until {until}; the new rows begin at {first}")
    weighed = rows.withColumns({"__weight": F.lit(1).cast("long"), "__value": F.col(c.value).cast("double"),
                                "__valued": F.col(c.value).isNotNull().cast("long"), "__end": F.col(c.end)})
    earlier = state and state.entities.select(
        c.entity, F.col("steps").alias("__weight"), F.col("total").alias("__value"), F.col("valued").alias("__valued"),
        F.col("last.v").alias("__end"))
    out = _running(_after(earlier, weighed, [c.entity]), [c.entity], c.order, c.start, [
        RunningAgg("__step", "sum", F.col("__weight"), THROUGH),
        RunningAgg("__last", "lag", F.col("__end")),
        RunningAgg("__sum", "sum", F.col("__value"), BEFORE),
        RunningAgg("__count", "sum", F.col("__valued"), BEFORE)])
    out = out.withColumns({
        "step_number": F.col("__step").cast("int"),
        "hours_since_previous": F.when(F.col("__last").isNull(), 0.0).otherwise(hours_between(F.col("__last.v"), F.col(c.start))),
        "expanding_mean": F.when(F.col("__count") > 0, F.col("__sum") / F.col("__count"))})
    return materialize(out.drop("__weight", "__value", "__valued", "__end", "__last", "__sum", "__count"), "history_steps")


def continued_features(numbered: DataFrame, columns: HistoryColumns, state: HistoryState | None = None) -> DataFrame:
    """Add to numbered rows: ``category_count`` (rows so far of this category),
    ``previous_mode`` (most frequent earlier category, ties to the latest), ``filled`` (the
    rating or the last known one) and ``actor_mean`` (mean rating of the actor's strictly
    earlier events, on any entity)."""
    c = columns
    earlier = state and state.categories.select(c.entity, c.category, F.col("rows").alias("__weight"))
    counted = _running(_after(earlier, numbered.withColumn("__weight", F.lit(1).cast("long")), [c.entity, c.category]),
                       [c.entity, c.category], c.order, c.start, [RunningAgg("__rows", "sum", F.col("__weight"), THROUGH)])
    counted = materialize(counted.drop("__weight"), "history_categories")

    mode = F.when(F.col(c.category).isNotNull(), F.struct("__rows", "__step", F.col(c.category).alias("v")))
    carried = counted.withColumns({"__mode": mode, "__known": _known(F.col(c.rating))})
    earlier = state and state.categories.withColumnsRenamed({"rows": "__rows", "last_step": "__step"}).select(
        c.entity, mode.alias("__mode")).unionByName(
        state.entities.select(c.entity, F.col("known").alias("__known")), allowMissingColumns=True)
    out = _running(_after(earlier, carried, [c.entity]), [c.entity], c.order, c.start, [
        RunningAgg("__best", "max", F.col("__mode"), BEFORE), RunningAgg("__latest", "max", F.col("__known"), BEFORE)])
    out = out.withColumns({"category_count": F.col("__rows").cast("int"), "previous_mode": F.col("__best.v"),
                           "filled": F.coalesce(c.rating, "__latest.v")})
    out = materialize(out.drop("__mode", "__known", "__best", "__latest", "__rows"), "history_carried")

    rated = out.withColumns({"__rating": F.col(c.rating).cast("double"), "__rated": F.col(c.rating).isNotNull().cast("long")})
    earlier = state and state.actors.select(c.actor, F.col("total").alias("__rating"), F.col("rated").alias("__rated"))
    out = _running(_after(earlier, rated, [c.actor]), [c.actor], c.order, c.start, [
        RunningAgg("__sum", "sum", F.col("__rating"), BEFORE), RunningAgg("__count", "sum", F.col("__rated"), BEFORE)])
    # Events that tie are not earlier than each other: all take what came before the first.
    tied = Window.partitionBy(c.actor, *c.ties)
    before = F.min(F.struct(F.coalesce("__count", F.lit(0)).alias("n"), F.col("__sum").alias("total"))).over(tied)
    out = out.withColumn("__before", before).withColumn(
        "actor_mean", F.when(F.col(c.actor).isNotNull() & (F.col("__before.n") > 0), F.col("__before.total") / F.col("__before.n")))
    return out.drop("__rating", "__rated", "__sum", "__count", "__before")


def next_state(numbered: DataFrame, columns: HistoryColumns, state: HistoryState | None = None) -> HistoryState:
    """The state after the numbered rows. Old and new parts are summed per key."""
    c = columns

    def with_old(new: DataFrame, name: str) -> DataFrame:
        return new if state is None else new.unionByName(getattr(state, name))

    entities = numbered.groupBy(c.entity).agg(
        F.count("*").alias("steps"), F.sum(F.col(c.value).cast("double")).alias("total"), F.count(c.value).alias("valued"),
        F.max(F.struct(F.col("__step").alias("step"), F.col(c.end).alias("v"))).alias("last"),
        F.max(_known(F.col(c.rating))).alias("known"))
    entities = with_old(entities, "entities").groupBy(c.entity).agg(
        F.sum("steps").alias("steps"), F.sum("total").alias("total"), F.sum("valued").alias("valued"),
        F.max("last").alias("last"), F.max("known").alias("known"))
    categories = numbered.groupBy(c.entity, c.category).agg(F.count("*").alias("rows"), F.max("__step").alias("last_step"))
    categories = with_old(categories, "categories").groupBy(c.entity, c.category).agg(
        F.sum("rows").alias("rows"), F.max("last_step").alias("last_step"))
    actors = numbered.where(F.col(c.actor).isNotNull()).groupBy(c.actor).agg(
        F.sum(F.col(c.rating).cast("double")).alias("total"), F.count(c.rating).alias("rated"))
    actors = with_old(actors, "actors").groupBy(c.actor).agg(F.sum("total").alias("total"), F.sum("rated").alias("rated"))
    until = with_old(numbered.agg(F.max(c.start).alias("until")), "until").agg(F.max("until").alias("until"))
    return HistoryState(entities, categories, actors, until)
