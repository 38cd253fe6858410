"""Landing-zone jobs: recent file listings, zip manifests and metric extraction, landed
API pages, open pipeline runs, table copies across environments, warehouse profiling
and publishing, compaction and schema alignment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.dates import hours_between
from emberlake.operators import profiling, scd2
from emberlake.operators.running import AFTER, RunningAgg, running_aggregates
from emberlake.session import materialize, new_work_dir
from emberlake.sources import archives, pages, sinks, stored_tables
from emberlake.sources.tables import read_table

DEFAULT_SUFFIXES = [".zip"]
EXCLUDED_PIPELINES = ["UAT", "BOM", "Scaler"]
DEFAULT_TARGETS = ["dev", "test", "prod"]


def recent_files(listing: DataFrame, as_of: dt.datetime | None = None, suffixes=None, hours: int = 24) -> DataFrame:
    """Files modified in the ``hours`` before ``as_of`` (inclusive) with a wanted suffix.

    Only the listing columns are read, so file contents never leave storage.
    """
    suffixes = suffixes or DEFAULT_SUFFIXES
    base = listing.select("path", "modification_time", "length")
    if as_of is None:
        as_of = base.agg(F.max("modification_time")).first()[0]
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    keep = (F.col("modification_time") > end - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("modification_time") <= end)
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | F.endswith(F.col("path"), F.lit(s))
    return base.where(keep & ends)


def recent_landed_files(spark: SparkSession, root: str, as_of: dt.datetime | None = None, suffixes=None) -> DataFrame:
    return recent_files(read_table(spark, root, "landed_archives"), as_of, suffixes)


RECENT_LANDED_FILES_SQL = """
WITH a AS (SELECT max(modification_time) AS as_of FROM landed_archives)
SELECT path, modification_time, length FROM landed_archives, a
WHERE modification_time > a.as_of - INTERVAL 24 HOUR AND modification_time <= a.as_of AND ends_with(path, '.zip')
"""


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Members of readable archives; unreadable archives are written aside as rejects."""
    listing = read_table(spark, root, "landed_archives")
    path = new_work_dir(spark, "archive_manifest")
    archives.zip_manifest(listing).write.partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(F.col("status") != archives.OK).select("archive_path", "archive_modified", "error").write.parquet(
        f"{path}_rejects"
    )
    return stored.where(F.col("status") == archives.OK).select(
        "archive_path", "member_name", "member_size", F.col("archive_modified").cast("timestamp_ntz")
    )


def archive_metrics_extract(spark: SparkSession, root: str, member: str = "_metrics.csv") -> DataFrame:
    """Typed telemetry rows of each archive's metrics member, written to a bronze table;
    archives without the member or unreadable are recorded aside."""
    listing = read_table(spark, root, "landed_archives")
    path = new_work_dir(spark, "archive_metrics_extract")
    archives.zip_extract(listing, member).write.partitionBy("status").parquet(f"{path}/staged")
    staged = spark.read.parquet(f"{path}/staged")
    staged.where(F.col("status") != archives.OK).select("archive_path", "status", "error").write.parquet(f"{path}/rejects")
    rows = staged.where(F.col("status") == archives.OK).select(
        "archive_path", "device_id", "metric", "value", F.col("ts").cast("timestamp_ntz"), "firmware"
    )
    rows.write.parquet(f"{path}/bronze_telemetry")
    return spark.read.parquet(f"{path}/bronze_telemetry")


def flatten_workitems(page_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current row per work item from landed pages, and the pages that failed to parse.

    One row per id keeps the record with the highest ``rev``, ties to the later
    ``fetched_at`` and then the larger ``page_id``. When some description holds
    ``<span`` every tag in descriptions becomes a space.
    """
    parsed = pages.parse_pages(page_df)
    rejects = parsed.where(F.col("parsed").isNull()).select("page_id", "fetched_at", "body")
    recs = pages.page_records(parsed, ["page_id", "fetched_at"])
    flat = recs.select(
        F.col("r.id").alias("id"), F.col("r.rev").alias("rev"), "page_id", "fetched_at",
        pages.field("System.Title").alias("title"),
        pages.field("System.State").alias("state"),
        pages.field("System.AreaPath").alias("area_path"),
        pages.field("System.Description").alias("description"),
        pages.iso_timestamp(pages.field("System.ChangedDate")).alias("changed_date"),
        pages.field("Tracker.Common.Priority").try_cast("int").alias("priority"),
        F.col("r.url").alias("url"),
    )
    cols = flat.columns
    best = flat.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("rev", "fetched_at", "page_id")).alias("w")
    ).select("w.*")
    return best.withColumn("description", pages.strip_html(F.col("description"))), rejects


def workitem_flatten(spark: SparkSession, root: str) -> DataFrame:
    best, rejects = flatten_workitems(read_table(spark, root, "workitem_pages"))
    path = new_work_dir(spark, "workitem_flatten")
    rejects.write.parquet(f"{path}/rejects")
    best.write.parquet(f"{path}/items")
    return spark.read.parquet(f"{path}/items")


WORKITEM_FLATTEN_SQL = """
WITH ok AS (SELECT page_id, fetched_at, body FROM workitem_pages
            WHERE json_valid(body) AND json_type(json_extract(body, '$.value')) = 'ARRAY'),
r AS (SELECT page_id, fetched_at, unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS rec FROM ok),
f AS (SELECT CAST(json_extract(rec, '$.id') AS BIGINT) AS id, CAST(json_extract(rec, '$.rev') AS INTEGER) AS rev,
        page_id, fetched_at,
        json_extract_string(rec, '$.fields."System.Title"') AS title,
        json_extract_string(rec, '$.fields."System.State"') AS state,
        json_extract_string(rec, '$.fields."System.AreaPath"') AS area_path,
        json_extract_string(rec, '$.fields."System.Description"') AS description,
        TRY_CAST(regexp_replace(json_extract_string(rec, '$.fields."System.ChangedDate"'), 'Z$', '') AS TIMESTAMP)
          AS changed_date,
        TRY_CAST(json_extract_string(rec, '$.fields."Tracker.Common.Priority"') AS INTEGER) AS priority,
        json_extract_string(rec, '$.url') AS url
      FROM r),
b AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rev DESC, fetched_at DESC, page_id DESC) AS rn FROM f)
SELECT id, rev, page_id, fetched_at, title, state, area_path,
       CASE WHEN (SELECT bool_or(contains(description, '<span')) FROM b WHERE rn = 1)
            THEN regexp_replace(description, '<[^>]*>', ' ', 'g') ELSE description END AS description,
       changed_date, priority, url
FROM b WHERE rn = 1
"""


def workitem_revisions(page_df: DataFrame) -> DataFrame:
    """One row per work item and revision ``(id, rev, state, changed_date)`` from landed pages.

    A revision that landed several times counts as it stood in the latest page, and at the
    last place there. Records without an id or revision are left out.
    """
    records = pages.page_records(pages.parse_pages(page_df), ["page_id", "fetched_at"])
    latest = F.max_by(
        F.struct(pages.field("System.State").alias("state"), pages.iso_timestamp(pages.field("System.ChangedDate")).alias("changed_date")),
        F.struct("fetched_at", "page_id", "position"))
    known = records.where("r.id IS NOT NULL AND r.rev IS NOT NULL")
    return known.groupBy(F.col("r.id").alias("id"), F.col("r.rev").alias("rev")).agg(latest.alias("last")).select("id", "rev", "last.*")


def state_stays(revisions: DataFrame, bucket_revisions: int = 1000) -> DataFrame:
    """Join consecutive revisions of a work item that share a state into one stay.

    Buckets of revision numbers spread an item with very many revisions over several tasks.
    """
    order, bucket = [F.col("rev")], F.floor(F.col("rev") / bucket_revisions)
    placed = running_aggregates(revisions, ["id"], order, bucket, [
        RunningAgg("previous", "lag", F.col("state")), RunningAgg("place", "count", F.lit(1)), RunningAgg("after", "count", F.lit(1), AFTER)])
    starts = placed.where(F.col("previous").isNull() | ~F.col("previous.v").eqNullSafe(F.col("state"))).drop("previous")
    stays = running_aggregates(materialize(starts, "state_starts"), ["id"], order, bucket, [
        RunningAgg("stay_number", "count", F.lit(1)), RunningAgg("next", "lead", F.struct("changed_date", "place"))])
    left = F.col("next.v.changed_date")
    return stays.select(
        "id", F.col("stay_number").cast("int").alias("stay_number"), "state",
        (F.coalesce("next.v.place", F.col("place") + F.col("after") + 1) - F.col("place")).alias("revisions"),
        F.col("changed_date").alias("entered_at"), left.alias("left_at"), hours_between(F.col("changed_date"), left).alias("hours"))


def workitem_state_history(spark: SparkSession, root: str) -> DataFrame:
    """How long every work item stayed in each state. All revisions are written as a table."""
    path = new_work_dir(spark, "workitem_revisions")
    workitem_revisions(read_table(spark, root, "workitem_pages")).write.parquet(path)
    return state_stays(spark.read.parquet(path))


WORKITEM_STATE_HISTORY_SQL = """
WITH ok AS (SELECT page_id, fetched_at, CAST(json_extract(body, '$.value') AS JSON[]) AS recs FROM workitem_pages
            WHERE json_valid(body) AND json_type(json_extract(body, '$.value')) = 'ARRAY'),
r AS (SELECT page_id, fetched_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS position FROM ok),
f AS (SELECT CAST(json_extract(rec, '$.id') AS BIGINT) AS id, CAST(json_extract(rec, '$.rev') AS INTEGER) AS rev,
        page_id, fetched_at, position, json_extract_string(rec, '$.fields."System.State"') AS state,
        TRY_CAST(regexp_replace(json_extract_string(rec, '$.fields."System.ChangedDate"'), 'Z$', '') AS TIMESTAMP) AS changed
      FROM r),
h AS (SELECT * FROM f WHERE id IS NOT NULL AND rev IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, rev ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1),
b AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w THEN 1 ELSE 0 END AS starts
      FROM h WINDOW w AS (PARTITION BY id ORDER BY rev)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY rev) AS stay FROM b),
s AS (SELECT id, stay, count(*) AS revisions, min_by(rev, rev) AS rev FROM n GROUP BY id, stay),
e AS (SELECT s.id, s.stay, s.revisions, h.state, h.changed, lead(h.changed) OVER (PARTITION BY s.id ORDER BY s.stay) AS left_at
      FROM s JOIN h USING (id, rev))
SELECT id, CAST(stay AS INTEGER) AS stay_number, state, revisions, changed AS entered_at, left_at,
       (epoch_us(left_at) - epoch_us(changed)) / 3600000000.0 AS hours
FROM e
"""


def open_runs(log: DataFrame, as_of: dt.datetime | None = None, hours: int = 8, excluded=None,
              ok_status: str = "Succeeded") -> DataFrame:
    """Log rows of runs in the window that have no successful row, minus excluded pipelines."""
    excluded = EXCLUDED_PIPELINES if excluded is None else excluded
    if as_of is None:
        as_of = log.agg(F.max("event_time")).first()[0]
    end = F.lit(str(as_of)).cast("timestamp_ntz")
    window = log.where((F.col("event_time") >= end - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("event_time") <= end))
    succeeded = window.where(F.col("status") == ok_status).select("run_id").distinct()
    open_rows = window.join(succeeded, "run_id", "left_anti")
    drop = F.lit(False)
    for name in excluded:
        drop = drop | F.coalesce(F.col("pipeline_name").contains(name), F.lit(False))
    return open_rows.where(~drop).select("run_id", "pipeline_name", "status", "event_time")


def open_job_runs(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return open_runs(read_table(spark, root, "run_log"), as_of)


OPEN_JOB_RUNS_SQL = """
WITH a AS (SELECT max(event_time) AS as_of FROM run_log),
w AS (SELECT l.* FROM run_log l, a WHERE event_time >= a.as_of - INTERVAL 8 HOUR AND event_time <= a.as_of),
s AS (SELECT DISTINCT run_id FROM w WHERE status = 'Succeeded')
SELECT run_id, pipeline_name, status, event_time FROM w
WHERE run_id NOT IN (SELECT run_id FROM s)
  AND NOT coalesce(contains(pipeline_name, 'UAT') OR contains(pipeline_name, 'BOM') OR contains(pipeline_name, 'Scaler'), false)
"""


def copy_table_environments(spark: SparkSession, root: str, targets: list[str] | None = None) -> DataFrame:
    catalog = read_table(spark, root, "fault_catalog")
    return sinks.copy_table(catalog, new_work_dir(spark, "copy_table_environments"), "fault_catalog",
                            targets or DEFAULT_TARGETS)


COPY_TABLE_ENVIRONMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS target, * FROM fault_catalog" for t in DEFAULT_TARGETS
)


def publish_to_warehouse(df: DataFrame, stage_path: str, url: str | None = None, table: str | None = None,
                         limit: int = 400_000) -> DataFrame:
    """Profile ``df`` for the warehouse, cut over-long strings and publish it.

    With a JDBC ``url`` the table is recreated with the chosen column types and
    bulk-loaded; the truncated rows and the profile are always staged as Parquet.
    Returns the profile.
    """
    profile = profiling.warehouse_profile(df)
    profile.write.parquet(f"{stage_path}/profile")
    profile = df.sparkSession.read.parquet(f"{stage_path}/profile")
    rows = profiling.truncate_strings(df, limit)
    rows.write.parquet(f"{stage_path}/rows")
    if url:
        staged = df.sparkSession.read.parquet(f"{stage_path}/rows")
        sinks.write_sql(staged, url, table, sinks.jdbc_column_types(profile))
    return profile


def warehouse_profile_publish(spark: SparkSession, root: str) -> DataFrame:
    tickets = read_table(spark, root, "repair_tickets")
    profile = publish_to_warehouse(tickets, new_work_dir(spark, "warehouse_profile_publish"))
    return profile.select("column_name", "ordinal", "source_type", "max_length", "warehouse_type", "layout")


def _warehouse_sql() -> str:
    cols = [
        ("ticket_id", "bigint"), ("resource_id", "string"), ("fault_code", "string"), ("created_date", "timestamp_ntz"),
        ("work_end_date", "timestamp_ntz"), ("first_timestamp", "timestamp_ntz"), ("minutes_in_production", "double"),
        ("hours_in_production", "double"), ("repair_actions", "string"), ("cluster", "string"), ("sku_id", "string"),
        ("user_updated_by", "string"), ("ticket_agility", "double"), ("top_fc_hops", "string"), ("censored", "int"),
        ("kicked_flag", "int"), ("sp6_root_caused", "string"), ("in_fleet", "boolean"), ("exported_at", "timestamp_ntz"),
    ]
    parts = []
    for i, (c, t) in enumerate(cols, start=1):
        if t == "string":
            ml = f"CAST(max(length({c})) + 5 AS INTEGER)"
            wt = f"CASE WHEN max(length({c})) IS NULL OR max(length({c})) + 5 >= 8000 THEN 'varchar(max)' ELSE 'varchar(' || CAST(max(length({c})) + 5 AS VARCHAR) || ')' END"
        else:
            ml = "CAST(NULL AS INTEGER)"
            wt = "'" + profiling.WAREHOUSE_TYPES[t] + "'"
        parts.append(f"SELECT '{c}' AS column_name, {i} AS ordinal, '{t}' AS source_type, {ml} AS max_length, {wt} AS warehouse_type, count(*) AS n FROM repair_tickets")
    return f"""
WITH p AS ({' UNION ALL '.join(parts)})
SELECT column_name, ordinal, source_type, max_length, warehouse_type,
  CASE WHEN max(n) OVER () >= 60000000 AND NOT bool_or(warehouse_type = 'varchar(max)') OVER () THEN 'clustered columnstore'
       ELSE 'replicate heap' END AS layout
FROM p
"""


WAREHOUSE_PROFILE_PUBLISH_SQL = _warehouse_sql()


def compact_table(spark: SparkSession, src: str, target_mb: int = 128) -> DataFrame:
    """Compact a Parquet table into a new folder beside the shared work root."""
    return sinks.compact_files(spark, src, new_work_dir(spark, "compacted"), target_mb)


def align_stored_target(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Add the source's missing columns (typed NULLs, source order) to a stored table.

    Only the stored schema grows. Columns present in both keep the target's names, types
    and values, and no data file is written.
    """
    stored_tables.add_columns(spark, table, scd2.schema_drift(source, stored_tables.read_stored(spark, table)))
    return stored_tables.read_stored(spark, table)
