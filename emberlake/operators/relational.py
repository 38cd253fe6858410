"""General row and column operators: projections, filters, sentinels, recoding,
de-duplication, group filters, frequencies, group sizes, key sets, repeatable sampling,
shuffling and splits.

Each is a thin composition of built-in DataFrame functions, usable with
``df.transform``; none of them runs Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.hashing import unit_hash
from emberlake.operators.running import global_rank


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    regex: str | None = None,
    prefix: str | None = None,
    dtype: str | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop or rename columns by name, pattern, prefix or type (names with dots
    or spaces are quoted)."""
    cols = list(keep) if keep is not None else list(df.columns)
    if regex:
        cols = [c for c in cols if re.search(regex, c)]
    if prefix:
        cols = [c for c in cols if c.startswith(prefix)]
    if dtype:
        types = dict(df.dtypes)
        cols = [c for c in cols if types[c] == dtype]
    cols = [c for c in cols if c not in set(drop)]
    out = df.select(*[F.col(f"`{c}`") for c in cols])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def replace_missing(
    df: DataFrame,
    sentinels: Mapping[str, Iterable] | None = None,
    fills: Mapping[str, object] | None = None,
    drop_null: Sequence[str] = (),
) -> DataFrame:
    """Turn sentinel values into NULL, fill constants per column, or drop NULL rows."""
    out = df
    for c, values in (sentinels or {}).items():
        out = out.withColumn(c, F.when(F.col(f"`{c}`").isin(list(values)), F.lit(None)).otherwise(F.col(f"`{c}`")))
    if fills:
        out = out.fillna(dict(fills))
    if drop_null:
        out = out.dropna(subset=list(drop_null))
    return out


def recode(df: DataFrame, col: str, mapping: Mapping, default=None, out: str | None = None) -> DataFrame:
    """Map values through a dictionary held in the plan; unmapped values get ``default``
    (or keep themselves when ``default`` is None)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), F.col(col))
    fallback = F.col(col) if default is None else F.lit(default)
    return df.withColumn(out or col, F.coalesce(looked, fallback))


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], keep: str = "first") -> DataFrame:
    """The first (or last) row per key in ascending ``order_by`` (plain expressions;
    negate one to reverse it), reduced on every executor before the shuffle with
    ``min_by``/``max_by`` over a struct of the row."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    key = F.struct(*order_by)
    pick = F.min_by(row, key) if keep == "first" else F.max_by(row, key)
    return df.groupBy(*keys).agg(pick.alias("__r")).select("__r.*")


def filter_groups(df: DataFrame, keys: Sequence[str], min_rows: int | None = None, max_rows: int | None = None,
                  require: Column | None = None) -> DataFrame:
    """All rows of groups whose size is within bounds and (optionally) that hold a row
    meeting ``require``. Group statistics are a grouped aggregate joined back."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    if require is not None:
        aggs.append(F.max(require.cast("int")).alias("__has"))
    stats = df.groupBy(*keys).agg(*aggs)
    cond = F.lit(True)
    if min_rows is not None:
        cond = cond & (F.col("__n") >= min_rows)
    if max_rows is not None:
        cond = cond & (F.col("__n") <= max_rows)
    if require is not None:
        cond = cond & (F.col("__has") == 1)
    return df.join(stats.where(cond).select(*keys), list(keys), "left_semi")


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-NULL value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct value; the total is taken over that table.
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def first_non_null(df: DataFrame, keys: Sequence[str], col: str, order_by: Sequence[Column]) -> DataFrame:
    """First non-NULL value of ``col`` per group in ascending ``order_by`` (plain
    expressions)."""
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.min_by(F.col(col), F.struct(*order_by)).alias(col))


def group_size_quantile(df: DataFrame, keys: Sequence[str], q: float | None = 0.95) -> int:
    """Interpolated quantile (or the maximum when ``q`` is None) of group sizes, truncated."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    agg = F.max("n") if q is None else F.percentile(F.col("n"), q)
    value = sizes.agg(agg).first()[0]
    return int(value or 0)


def key_set_ops(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    """Intersection and both differences of the two tables' key sets."""
    lk = left.select(*keys).distinct()
    rk = right.select(*keys).distinct()
    return {"both": lk.intersect(rk), "left_only": lk.subtract(rk), "right_only": rk.subtract(lk)}


def draw_rows(df: DataFrame, size: int, order: Sequence[Column], seed: int = 42) -> DataFrame:
    """``size`` independent draws with replacement: some rows come several times, some never.

    Each draw is a hashed place in the ranked rows, so the sample repeats exactly as long as
    ``order`` ranks the rows without ties."""
    ranked = global_rank(df, "__rank", order, first=0)
    rows = ranked.count()
    if not rows:
        return df.limit(0)
    draws = df.sparkSession.range(size).select(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(rows)).alias("__rank"))
    return ranked.join(draws, "__rank").select(*df.columns)


def sample_rows(df: DataFrame, fraction: float, key: Column, seed: int = 42, replace: bool = False) -> DataFrame:
    """Repeatable sample keyed by ``key``: a hash threshold without replacement, or
    ``fraction`` times the number of rows in independent draws with replacement."""
    if replace:
        return draw_rows(df, round(fraction * df.count()), [key], seed)
    return df.where(unit_hash(key.cast("string"), seed) < F.lit(fraction))


def shuffle_rows(df: DataFrame, key: Column, seed: int = 42, shards: int | None = None) -> DataFrame:
    """Random order reproducible by seed: range-partition and sort by a seeded hash."""
    h = unit_hash(key.cast("string"), seed)
    out = df.withColumn("__h", h)
    out = out.repartitionByRange(shards, "__h") if shards else out
    return out.sortWithinPartitions("__h").drop("__h") if shards else out.orderBy("__h").drop("__h")


def entity_split(df: DataFrame, entity: str, weights: Mapping[str, float], seed: int = 42) -> DataFrame:
    """Whole entities to named splits by cumulative weight of a seeded hash of the id."""
    u = unit_hash(F.col(entity), seed)
    total = sum(weights.values())
    expr, acc = None, 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn("test_split", last if expr is None else expr.otherwise(last))


def bucket_probability(col: Column, bounds: Sequence[tuple[float, str]] = ((0.7, "high"), (0.4, "medium"), (0.1, "low"))) -> Column:
    """Label of the first threshold met, checked from the highest; NULL below the last."""
    expr = None
    for b, label in bounds:
        expr = F.when(col >= b, F.lit(label)) if expr is None else expr.when(col >= b, F.lit(label))
    return expr


def regex_features(df: DataFrame, col: str, flags: Mapping[str, str], extract: tuple[str, str, str] | None = None) -> DataFrame:
    """Keyword flags (``name -> pattern``) and, optionally, ``(out, pattern, fallback_col)``:
    an id extracted by a pattern, used when the fallback column is NULL."""
    out = df.withColumns({name: F.col(col).rlike(p).cast("int") for name, p in flags.items()})
    if extract:
        name, pattern, fallback = extract
        got = F.nullif(F.regexp_extract(F.col(col), pattern, 1), F.lit(""))
        out = out.withColumn(name, F.coalesce(F.col(fallback), got))
    return out


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, per: Sequence[str] | None = None) -> DataFrame:
    """First ``k`` rows overall or per group. Per group, the ``row_number() <= k``
    filter lets Spark keep only k rows per group on each executor before the shuffle."""
    if not per:
        return df.orderBy(*order_by).limit(k)
    w = Window.partitionBy(*per).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")
