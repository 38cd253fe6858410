"""Schema and data profiling: NULL profiles, column roles, lossless integer narrowing,
string widths for a warehouse, and invariant checks.

Each profile is one aggregate pass over the table (partial aggregation on every
executor, one small row to finish) followed by an unpivot to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_LITERAL = r"^[+-]?[0-9]+$"
INT_RANGES = [
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
]


def _q(c: str):
    return F.col(f"`{c}`")


def null_profile(df: DataFrame, by: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count per column and group, with the group's row count and an any-NULL flag."""
    cols = list(cols or [c for c in df.columns if c != by])
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    )
    stacked = agg.select(
        by,
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col(by),
        F.col("s.nulls").cast("bigint").alias("nulls"),
        F.col("__rows").cast("bigint").alias("rows"),
        (F.col("s.nulls") > 0).alias("has_null"),
    )


def column_roles(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL count per column and a role.

    'binary' for 2 distinct values, 'continuous' for exactly 101, 'categorical' for
    more than 2 and under 5% of rows, else 'other'. With ``approx`` the distinct
    counts are HyperLogLog++ estimates with relative deviation ``rsd``.
    """
    distinct = (lambda c: F.approx_count_distinct(_q(c), rsd)) if approx else (lambda c: F.countDistinct(_q(c)))
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[distinct(c).alias(f"__d{i}") for i, c in enumerate(df.columns)])
    stacked = agg.select(
        "__rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").alias("d")) for i, c in enumerate(df.columns)])).alias("s"),
    )
    d = F.col("s.d")
    rows = F.col("__rows")
    role = (
        F.when(d == 2, "binary")
        .when(d == 101, "continuous")
        .when((d > 2) & (d < rows * 0.05), "categorical")
        .otherwise("other")
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        d.cast("bigint").alias("distinct"),
        rows.cast("bigint").alias("rows"),
        role.alias("role"),
    )


def narrow_types(df: DataFrame, cols: Sequence[str], missing: Sequence[str] = ("", "<missing>")) -> DataFrame:
    """Narrowest lossless integer type per column after turning sentinels into NULL.

    A column qualifies when every non-missing value is an integer literal that fits a
    bigint; the type is the smallest integer type holding its minimum and maximum.
    Otherwise, or when every value is missing, the type is 'string'.
    """
    parts = []
    for c in cols:
        text = _q(c).cast("string")
        is_missing = text.isNull() | text.isin(list(missing))
        as_long = F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))
        parts += [
            F.count_if(is_missing).alias(f"{c}__missing"),
            F.count_if(~is_missing & as_long.isNull()).alias(f"{c}__bad"),
            F.min(F.when(~is_missing, as_long)).alias(f"{c}__min"),
            F.max(F.when(~is_missing, as_long)).alias(f"{c}__max"),
        ]
    agg = df.agg(*parts)
    rows = []
    for c in cols:
        mn, mx = F.col(f"`{c}__min`"), F.col(f"`{c}__max`")
        integral = (F.col(f"`{c}__bad`") == 0) & mn.isNotNull()
        chosen = F.lit("string")
        for name, lo, hi in reversed(INT_RANGES):
            chosen = F.when(integral & (mn >= F.lit(lo)) & (mx <= F.lit(hi)), F.lit(name)).otherwise(chosen)
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                chosen.alias("chosen_type"),
                F.when(integral, mn).alias("min_value"),
                F.when(integral, mx).alias("max_value"),
                F.col(f"`{c}__missing`").cast("bigint").alias("missing"),
            )
        )
    return agg.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def cast_to_narrow(df: DataFrame, chosen: dict[str, str], missing: Sequence[str] = ("", "<missing>")) -> DataFrame:
    """Cast columns to their chosen types, with sentinels as NULL."""
    cols = {}
    for c, t in chosen.items():
        text = _q(c).cast("string")
        clean = F.when(text.isNull() | text.isin(list(missing)), F.lit(None)).otherwise(text)
        cols[c] = clean if t == "string" else clean.cast(t)
    return df.withColumns(cols)


WAREHOUSE_TYPES = {
    "double": "float",
    "float": "real",
    "boolean": "bit",
    "timestamp": "datetime2(7)",
    "timestamp_ntz": "datetime2(7)",
    "date": "date",
    "int": "int",
    "bigint": "bigint",
    "smallint": "smallint",
    "tinyint": "tinyint",
}
MAX_VARCHAR = 8000
COLUMNSTORE_ROWS = 60_000_000


def warehouse_profile(df: DataFrame) -> DataFrame:
    """Warehouse column types and a table layout from one aggregate pass.

    String width is the longest value plus 5; 8000 or more becomes ``varchar(max)``.
    The layout is a clustered columnstore for 60M rows or more without a
    ``varchar(max)`` column, else a replicated heap.
    """
    fields = df.schema.fields
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.max(F.length(_q(c))).alias(f"__len{i}") for i, c in enumerate(strings)])
    entries = []
    for ordinal, f in enumerate(fields, start=1):
        st = f.dataType.simpleString()
        if f.name in strings:
            width = F.col(f"__len{strings.index(f.name)}") + 5
            # An all-NULL column has no width; it is published unbounded.
            wtype = F.when(width.isNull() | (width >= MAX_VARCHAR), F.lit("varchar(max)")).otherwise(
                F.concat(F.lit("varchar("), width.cast("string"), F.lit(")"))
            )
        else:
            width = F.lit(None).cast("int")
            wtype = F.lit(WAREHOUSE_TYPES.get(st, st))
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(st).alias("source_type"),
                width.cast("int").alias("max_length"),
                wtype.alias("warehouse_type"),
            )
        )
    prof = agg.select("__rows", F.explode(F.array(*entries)).alias("s")).select("__rows", "s.*")
    # One row per column: a window over the whole profile is bounded by the schema.
    has_max = F.max((F.col("warehouse_type") == "varchar(max)").cast("int")).over(Window.partitionBy())
    layout = F.when((F.col("__rows") >= COLUMNSTORE_ROWS) & (F.coalesce(has_max, F.lit(0)) == 0), "clustered columnstore").otherwise(
        "replicate heap"
    )
    return prof.withColumn("layout", layout).drop("__rows")


def truncate_strings(df: DataFrame, limit: int = 400_000) -> DataFrame:
    """Cut string values longer than ``limit`` characters; shorter values are unchanged."""
    return df.withColumns(
        {f.name: F.substring(_q(f.name), 1, limit) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    )


def duplicate_keys(df: DataFrame, key: str, rule: str = "duplicate_key") -> DataFrame:
    """One row per key that appears on more than one row."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
        .where("count > 1")
        .select(F.lit(rule).alias("rule"), F.col(key).cast("string").alias("subject"), F.col("count").cast("bigint"))
    )


def shared_entities(df: DataFrame, entity: str, split: str, rule: str = "split_leak") -> DataFrame:
    """One row per entity present in more than one split."""
    return (
        df.groupBy(entity).agg(F.countDistinct(split).alias("count"))
        .where("count > 1")
        .select(F.lit(rule).alias("rule"), F.col(entity).cast("string").alias("subject"), F.col("count").cast("bigint"))
    )
