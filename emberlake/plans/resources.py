"""Device dimension jobs over the resource change log.

The change log lands one row per recorded device change. These jobs turn it into a
type-2 versioned device dimension, detect and merge a month of changes, run a merge
limited to some tenants, build the bronze/silver/gold layers, and count versions per
fiscal quarter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.dates import fiscal_year_quarter, key_to_date
from emberlake.operators import scd2
from emberlake.operators.running import dense_sequence
from emberlake.session import materialize, new_work_dir
from emberlake.sources.stored_tables import create_stored, read_stored, replace_folders
from emberlake.sources.tables import read_table

KEY = "resource_id"
CHANGED_AT = "changed_date"
TRACKED = ["resource_name", "tenant", "cluster", "sku_id", "lifecycle_state", "rack_position"]
TIE_BREAKS = ["source_file", "lifecycle_state", "tenant", "cluster", "sku_id", "resource_name", "rack_position"]
DIM_COLUMNS = [
    "resource_id", "version_number", "changed_date", "resource_name", "tenant", "cluster",
    "sku_id", "lifecycle_state", "rack_position", "source_file",
    "effective_date", "expiration_date", "current_version",
]
HISTORY_BEFORE = dt.date(2024, 7, 1)
CHANGES_FROM = dt.date(2024, 7, 1)
CHANGES_TO = dt.date(2024, 7, 31)
LOAD_DATE = dt.date(2024, 8, 1)
DEFAULT_SCOPE = ["tenant-amber", "tenant-basalt", "tenant-cedar"]
LAYOUT = ["current_version", "tenant_folder"]

DIM_SCHEMA = T.StructType(
    [
        T.StructField("resource_id", T.StringType()),
        T.StructField("version_number", T.IntegerType()),
        T.StructField("changed_date", T.TimestampNTZType()),
        T.StructField("resource_name", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("lifecycle_state", T.StringType()),
        T.StructField("rack_position", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("effective_date", T.IntegerType()),
        T.StructField("expiration_date", T.IntegerType()),
        T.StructField("current_version", T.ByteType()),
    ]
)


def resource_history(changes: DataFrame) -> DataFrame:
    """Versioned device dimension from a change log (exact repeats count once)."""
    return scd2.scd2_from_history(changes, KEY, CHANGED_AT, TIE_BREAKS).select(*DIM_COLUMNS)


def resource_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    return resource_history(read_table(spark, root, "resource_changes"))


RESOURCE_SCD2_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM resource_changes),
v AS (
  SELECT *, row_number() OVER w AS vn, lead(changed_date) OVER w AS next_changed
  FROM d
  WINDOW w AS (PARTITION BY resource_id ORDER BY changed_date, source_file NULLS FIRST,
               lifecycle_state NULLS FIRST, tenant NULLS FIRST, cluster NULLS FIRST,
               sku_id NULLS FIRST, resource_name NULLS FIRST, rack_position NULLS FIRST))
SELECT resource_id, CAST(vn AS INTEGER) AS version_number, changed_date, resource_name, tenant,
       cluster, sku_id, lifecycle_state, rack_position, source_file,
       CAST(strftime(changed_date, '%Y%m%d') AS INTEGER) AS effective_date,
       CASE WHEN next_changed IS NULL THEN 20991231
            ELSE CAST(strftime(CAST(next_changed AS DATE) - INTERVAL 1 DAY, '%Y%m%d') AS INTEGER)
       END AS expiration_date,
       CAST(CASE WHEN next_changed IS NULL THEN 1 ELSE 0 END AS TINYINT) AS current_version
FROM v
"""


def _monthly_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Dimension built from history before the load month, and the month's change set."""
    changes = read_table(spark, root, "resource_changes")
    target = resource_history(changes.where(F.col(CHANGED_AT) < F.lit(HISTORY_BEFORE)))
    month = changes.where(
        (F.col(CHANGED_AT) >= F.lit(CHANGES_FROM))
        & (F.col(CHANGED_AT) < F.lit(CHANGES_TO + dt.timedelta(days=1)))
    )
    change_set = scd2.last_change_per_key(month, KEY, CHANGED_AT, TIE_BREAKS)
    return target, change_set


def resource_change_detect(spark: SparkSession, root: str) -> DataFrame:
    target, change_set = _monthly_inputs(spark, root)
    tagged = scd2.detect_changes(target, change_set, KEY, TRACKED)
    return tagged.select(KEY, "change_type")


_MONTH_CTES = RESOURCE_SCD2_HISTORY_SQL.replace(
    "WITH d AS (SELECT DISTINCT * FROM resource_changes)",
    "WITH d AS (SELECT DISTINCT * FROM resource_changes WHERE changed_date < TIMESTAMP '2024-07-01')",
)

RESOURCE_CHANGE_DETECT_SQL = f"""
WITH target AS ({_MONTH_CTES}),
cur AS (SELECT * FROM target WHERE current_version = 1),
month AS (
  SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY changed_date DESC,
      source_file DESC NULLS LAST, lifecycle_state DESC NULLS LAST, tenant DESC NULLS LAST,
      cluster DESC NULLS LAST, sku_id DESC NULLS LAST, resource_name DESC NULLS LAST,
      rack_position DESC NULLS LAST) AS rn
  FROM resource_changes
  WHERE changed_date >= TIMESTAMP '2024-07-01' AND changed_date < TIMESTAMP '2024-08-01'),
cs AS (SELECT * FROM month WHERE rn = 1)
SELECT cs.resource_id,
  CASE WHEN cur.resource_id IS NULL THEN 'new'
       WHEN cs.resource_name IS DISTINCT FROM cur.resource_name OR cs.tenant IS DISTINCT FROM cur.tenant
         OR cs.cluster IS DISTINCT FROM cur.cluster OR cs.sku_id IS DISTINCT FROM cur.sku_id
         OR cs.lifecycle_state IS DISTINCT FROM cur.lifecycle_state
         OR cs.rack_position IS DISTINCT FROM cur.rack_position THEN 'changed'
       ELSE 'unchanged' END AS change_type
FROM cs LEFT JOIN cur ON cs.resource_id = cur.resource_id
"""


def merge_month(target: DataFrame, change_set: DataFrame, load_date: dt.date = LOAD_DATE,
                expiry_offset_days: int = 1) -> DataFrame:
    merged = scd2.scd2_merge(target, change_set.select(*[c for c in target.columns if c in change_set.columns]),
                             KEY, TRACKED, load_date, expiry_offset_days)
    return merged.select(*DIM_COLUMNS)


def resource_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge July's changes into the dimension and write the next snapshot to a new folder."""
    target, change_set = _monthly_inputs(spark, root)
    merged = merge_month(target, change_set.drop("version_number"))
    path = new_work_dir(spark, "resource_dimension")
    scd2.conform(merged, DIM_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _merge_sql(expiry: str, scope_filter: str) -> str:
    return f"""
WITH target AS ({_MONTH_CTES}),
month AS (
  SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY changed_date DESC,
      source_file DESC NULLS LAST, lifecycle_state DESC NULLS LAST, tenant DESC NULLS LAST,
      cluster DESC NULLS LAST, sku_id DESC NULLS LAST, resource_name DESC NULLS LAST,
      rack_position DESC NULLS LAST) AS rn
  FROM resource_changes
  WHERE changed_date >= TIMESTAMP '2024-07-01' AND changed_date < TIMESTAMP '2024-08-01'),
cs AS (SELECT * FROM month WHERE rn = 1 {scope_filter}),
cur AS (SELECT * FROM target WHERE current_version = 1),
mx AS (SELECT resource_id, max(version_number) AS mv FROM target GROUP BY resource_id),
tagged AS (
  SELECT cs.*, mx.mv,
    CASE WHEN cur.resource_id IS NULL THEN 'new'
         WHEN cs.resource_name IS DISTINCT FROM cur.resource_name OR cs.tenant IS DISTINCT FROM cur.tenant
           OR cs.cluster IS DISTINCT FROM cur.cluster OR cs.sku_id IS DISTINCT FROM cur.sku_id
           OR cs.lifecycle_state IS DISTINCT FROM cur.lifecycle_state
           OR cs.rack_position IS DISTINCT FROM cur.rack_position THEN 'changed'
         ELSE 'unchanged' END AS change_type
  FROM cs LEFT JOIN cur ON cs.resource_id = cur.resource_id
          LEFT JOIN mx ON cs.resource_id = mx.resource_id)
SELECT t.resource_id, t.version_number, t.changed_date, t.resource_name, t.tenant, t.cluster,
       t.sku_id, t.lifecycle_state, t.rack_position, t.source_file, t.effective_date,
       CASE WHEN c.resource_id IS NOT NULL AND t.current_version = 1 THEN {expiry}
            ELSE t.expiration_date END AS expiration_date,
       CAST(CASE WHEN c.resource_id IS NOT NULL AND t.current_version = 1 THEN 0
            ELSE t.current_version END AS TINYINT) AS current_version
FROM target t LEFT JOIN (SELECT resource_id FROM tagged WHERE change_type = 'changed') c
  ON t.resource_id = c.resource_id
UNION ALL
SELECT resource_id, CAST(coalesce(mv, 0) + 1 AS INTEGER), changed_date, resource_name, tenant,
       cluster, sku_id, lifecycle_state, rack_position, source_file, 20240801, 20991231,
       CAST(1 AS TINYINT)
FROM tagged WHERE change_type IN ('new', 'changed')
"""


RESOURCE_DIMENSION_MERGE_SQL = _merge_sql("20240731", "")
RESOURCE_MERGE_SCOPED_SQL = _merge_sql(
    "20240801", "AND lower(trim(tenant)) IN ('tenant-amber', 'tenant-basalt', 'tenant-cedar')"
)


def store_dimension(dim: DataFrame, table: str) -> None:
    """Store a dimension by current flag and tenant, the layout that scoped merges rewrite."""
    create_stored(_with_layout(dim), table, LAYOUT)


def _with_layout(dim: DataFrame) -> DataFrame:
    tenant = F.lower(F.trim("tenant"))
    return scd2.conform(dim, DIM_SCHEMA).withColumn("tenant_folder", F.when(tenant != "", tenant).otherwise("none"))


def scoped_merge(
    spark: SparkSession,
    table: str,
    change_set: DataFrame,
    scope: list[str] | None,
    load_date: dt.date,
    predicate=None,
) -> DataFrame:
    """Merge in-scope change rows into a dimension stored by :func:`store_dimension`.

    The scope is a tenant list (compared trimmed and case-blind) and/or a column
    predicate over the change rows. The expiry is the load date itself.

    Only folders of current rows in which a device changed are written anew; expired and new
    versions are added in files of their own. All history and the other tenants' current
    rows stay as stored. Each device in the dimension has one current row, its highest version.
    """
    in_scope = change_set
    if scope is not None:
        wanted = [s.strip().lower() for s in scope]
        in_scope = in_scope.where(F.lower(F.trim(F.col("tenant"))).isin(wanted))
    if predicate is not None:
        # Any further bound on the change rows (for example a date range).
        in_scope = in_scope.where(predicate)
    current = read_stored(spark, table, with_folder=True).where(F.col(scd2.CURRENT) == 1)
    tagged = materialize(scd2.detect_changes(current, in_scope, KEY, TRACKED), "scoped_changes")
    moving = tagged.where("change_type != 'unchanged'").select(*in_scope.columns)
    if not moving.isEmpty():
        # At most one row for each tenant and earlier merge.
        touched = [r["folder"] for r in current.join(moving, KEY, "left_semi").select("folder").distinct().collect()]
        merged = merge_month(read_stored(spark, table, touched).drop("tenant_folder"), moving, load_date, expiry_offset_days=0)
        replace_folders(_with_layout(merged), table, LAYOUT, touched)
    return read_stored(spark, table).select(*DIM_COLUMNS)


def resource_merge_scoped(spark: SparkSession, root: str, scope: list[str] | None = None) -> DataFrame:
    """Merge July's changes of some tenants into the stored dimension."""
    target, change_set = _monthly_inputs(spark, root)
    table = new_work_dir(spark, "resource_dimension_scoped")
    store_dimension(target, table)
    return scoped_merge(spark, table, change_set, scope or DEFAULT_SCOPE, LOAD_DATE)


MEDALLION_COLUMNS = ["resource_key"] + DIM_COLUMNS
SILVER_SCHEMA = T.StructType([T.StructField("resource_key", T.LongType())] + DIM_SCHEMA.fields)


def build_layers(changes: DataFrame, out_dir: str) -> DataFrame:
    """Bronze (every landed row), silver (versioned, keyed) and gold (a copy of silver).

    Surrogate keys follow (resource_id, version_number) from 1 with no gaps; they are
    counted inside resource-id prefix buckets and offset by earlier buckets' counts, so
    no single task sees all rows.
    """
    spark = changes.sparkSession
    bronze_schema = changes.schema
    changes.write.parquet(f"{out_dir}/bronze")
    bronze = spark.read.schema(bronze_schema).parquet(f"{out_dir}/bronze")
    history = resource_history(bronze)
    keyed = dense_sequence(
        history, "resource_key", [F.col(KEY), F.col("version_number")], F.substring(F.col(KEY), 1, 3)
    )
    silver = scd2.conform(keyed.select(*MEDALLION_COLUMNS), SILVER_SCHEMA)
    silver.write.parquet(f"{out_dir}/silver")
    spark.read.schema(SILVER_SCHEMA).parquet(f"{out_dir}/silver").write.parquet(f"{out_dir}/gold")
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{out_dir}/gold")


def resource_medallion_build(spark: SparkSession, root: str) -> DataFrame:
    return build_layers(read_table(spark, root, "resource_changes"), new_work_dir(spark, "resource_medallion"))


RESOURCE_MEDALLION_BUILD_SQL = f"""
WITH h AS ({RESOURCE_SCD2_HISTORY_SQL})
SELECT CAST(row_number() OVER (ORDER BY resource_id, version_number) AS BIGINT) AS resource_key, *
FROM h
"""


def versions_by_fiscal_quarter(history: DataFrame) -> DataFrame:
    label = fiscal_year_quarter(key_to_date(F.col("effective_date")))
    return history.groupBy(label.alias("fiscal_year_quarter")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("current_version") == 1, 1)).alias("current_versions"),
    )


def resource_versions_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return versions_by_fiscal_quarter(resource_scd2_history(spark, root))


RESOURCE_VERSIONS_BY_QUARTER_SQL = f"""
WITH h AS ({RESOURCE_SCD2_HISTORY_SQL}),
l AS (SELECT strptime(CAST(effective_date AS VARCHAR), '%Y%m%d') + INTERVAL 6 MONTH AS fd, current_version FROM h)
SELECT 'Q' || CAST(quarter(fd) AS VARCHAR) || 'FY' || lpad(CAST(year(fd) % 100 AS VARCHAR), 2, '0')
         AS fiscal_year_quarter,
       count(*) AS versions,
       count(*) FILTER (WHERE current_version = 1) AS current_versions
FROM l GROUP BY 1
"""
