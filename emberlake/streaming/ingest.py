"""Structured Streaming jobs over landed files.

* :func:`bronze_stream` appends landed change exports to a bronze table, adding lineage;
  the schema may gain columns between restarts (stored beside the checkpoint).
* :func:`telemetry_stream` appends the lines of archived CSV files to a bronze table whose
  columns grow with the files' headers.
* :func:`dedupe_stream` writes each distinct row once, whatever its lateness, by comparing
  a batch with the stored months that it touches.
* :func:`daily_counts_stream` keeps per-day counts correct under late rows by
  recomputing only the months a micro-batch touches.
* :func:`run_status_stream` merges each micro-batch's new events into the latest status
  per run and appends the changed runs as a new version.

Every job runs with ``trigger(availableNow=True)``: it processes what has landed and
stops; starting it again resumes from its checkpoint without losing or repeating rows.
Sinks are file sinks (exactly-once through their metadata log) or ``foreachBatch``
writers (:func:`write_batch`): every attempt at a batch has its own folder and is listed
once it is whole, and readers take one whole attempt of each batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlake.functions.dates import epoch_micros
from emberlake.session import materialize
from emberlake.sources.archives import OK, member_lines

TELEMETRY_COLUMNS = ("device_id", "metric", "value", "ts", "firmware")
LINEAGE_COLUMNS = ("source_file", "partition_name", "batch", "attempt")
MAX_BYTES_PER_TRIGGER = 5 * 1024 ** 3  # at most 5 GB of input per micro-batch


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or nothing when it was never written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_batch(rows: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
    """Write one attempt at a micro-batch, then list it as whole.

    A writer that dies leaves an unlisted attempt, which no reader takes; the replayed
    batch writes another one."""
    attempt = f"try-{uuid.uuid4().hex}"
    (rows.write.partitionBy(*partition_by) if partition_by else rows.write).parquet(f"{folder}/rows/batch={batch_id}/attempt={attempt}")
    listed = rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/whole")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of all whole batches with their ``batch`` number; nothing before the first."""
    listed = _stored(spark, f"{folder}/whole")
    if listed is None:
        return None
    # One row per micro-batch.
    whole = listed.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/rows").join(F.broadcast(whole), ["batch", "attempt"]).drop("attempt")


def _month(time: str) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _months(rows: DataFrame, time: str) -> list[str]:
    """Months that a batch touches, bounded by its arrival window."""
    return [r["month"] for r in rows.select(_month(time).alias("month")).distinct().collect()]


def new_rows(batch: DataFrame, batch_id: int, folder: str, time: str) -> DataFrame:
    """Distinct rows of a batch that no earlier batch in ``folder`` holds. Only the stored
    months that the batch touches are read."""
    stored = read_batches(batch.sparkSession, folder, batch.schema)
    if stored is None:
        return batch.distinct()
    earlier = stored.where((F.col("batch") < batch_id) & F.col("month").isin(_months(batch, time)))
    return batch.subtract(earlier.select(*batch.columns))


def evolve_schema(spark: SparkSession, landing: str, schema_dir: str) -> T.StructType:
    """The latest stored schema plus any column the landed files add (never dropped or
    retyped). Each widening is stored as a new numbered row below ``schema_dir``."""
    seen = spark.read.option("mergeSchema", "true").parquet(landing).schema
    versions = _stored(spark, schema_dir)
    last = versions.orderBy(F.desc("version")).first() if versions is not None else None
    stored = T.StructType.fromJson(json.loads(last["schema"])) if last else T.StructType([])
    names = set(stored.names)
    added = [f for f in seen.fields if f.name not in names]
    if not added:
        return stored
    merged = T.StructType(stored.fields + added)
    version = last["version"] + 1 if last else 0
    spark.range(1).select(F.lit(version).alias("version"), F.lit(merged.json()).alias("schema")).coalesce(1).write.mode(
        "append").parquet(schema_dir)
    return merged


def partition_name(source_file: Column) -> Column:
    """File name of a landed path up to its first underscore (the whole name if none)."""
    name = F.element_at(F.split(source_file, "/"), -1)
    return F.substring_index(name, "_", 1)


def bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze: str,
    checkpoint: str,
    max_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> None:
    """Append every landed row to the bronze table with ``partition_name`` lineage."""
    schema = evolve_schema(spark, landing, f"{checkpoint}_schema")
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes)).parquet(landing)
    out = stream.withColumn("partition_name", partition_name(F.col("source_file")))
    q = (
        out.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The committed bronze rows, earlier files reading NULL for added columns."""
    return spark.read.option("mergeSchema", "true").parquet(bronze)


def archive_stream(spark: SparkSession, landing: str, max_bytes: int = MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Zip files as they land below ``landing``."""
    return (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
            .option("pathGlobFilter", "*.zip").option("maxBytesPerTrigger", str(max_bytes)).load(landing))


def _column_name(header: str) -> str:
    """Bronze column of a header field: names differ by more than case, and lineage columns
    keep theirs."""
    name = header.strip().lower() or "unnamed"
    return f"{name}_field" if name in LINEAGE_COLUMNS else name


def telemetry_stream(archives: DataFrame, bronze: str, checkpoint: str) -> None:
    """Append the lines of all archived metrics files to the bronze table below ``bronze``.

    ``archives`` is a stream with ``path`` and ``content``. Fields stay text; empty ones are
    NULL. A header field that no earlier file had adds a column; rows written before are not
    touched. Malformed lines and unreadable archives go to a table of their own. Read the
    results with :func:`read_telemetry` and :func:`read_set_aside`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # Parsed once; a batch is bounded by what its trigger takes.
        lines = materialize(member_lines(batch), "telemetry_lines")
        headers = sorted(r[0] for r in lines.select(F.explode(F.map_keys("fields"))).distinct().collect())
        columns: dict[str, list[Column]] = {c: [] for c in TELEMETRY_COLUMNS}
        for header in headers:
            columns.setdefault(_column_name(header), []).append(F.nullif(F.try_element_at("fields", F.lit(header)), F.lit("")))
        values = [F.coalesce(*found, F.lit(None).cast("string")).alias(c) for c, found in columns.items()]
        rows = lines.where(F.col("status") == OK).select(*values, "source_file", partition_name(F.col("source_file")).alias("partition_name"))
        names = batch.sparkSession.createDataFrame([(c,) for c in columns], "name string")
        write_batch(lines.where(F.col("status") != OK).select("source_file", "status", "line"), f"{bronze}/set_aside", batch_id)
        write_batch(names.coalesce(1), f"{bronze}/columns", batch_id)
        write_batch(rows, f"{bronze}/lines", batch_id)

    archives.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_telemetry(spark: SparkSession, bronze: str) -> DataFrame | None:
    """All lines with every column seen so far; nothing before the first batch."""
    names = read_batches(spark, f"{bronze}/columns")
    if names is None:
        return None
    seen = {r["name"] for r in names.select("name").distinct().collect()}
    order = [*TELEMETRY_COLUMNS, *sorted(seen - set(TELEMETRY_COLUMNS)), "source_file", "partition_name"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in order])
    return read_batches(spark, f"{bronze}/lines", schema).select(*(F.col(f"`{c}`") for c in order))


def read_set_aside(spark: SparkSession, bronze: str) -> DataFrame | None:
    """Malformed lines, and archives or members that could not be read, with the reason."""
    found = read_batches(spark, f"{bronze}/set_aside")
    return found if found is None else found.select("source_file", "status", "line")


def _run_batches(spark: SparkSession, landing: str, checkpoint: str, schema: T.StructType, max_files: int, run) -> None:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)
    q = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def dedupe_stream(
    spark: SparkSession,
    landing: str,
    silver: str,
    checkpoint: str,
    schema: T.StructType,
    event_time: str,
    max_files: int = 1,
) -> None:
    """Write each distinct row once, however late it or its copies arrive. Read the
    result with :func:`read_batches`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, silver, event_time)
        write_batch(fresh.withColumn("month", _month(event_time)), silver, batch_id, "month")

    _run_batches(spark, landing, checkpoint, schema, max_files, run)


def daily_fault_counts(rows: DataFrame) -> DataFrame:
    """Per calendar day of ``created_date`` and fault code: distinct rows and devices."""
    distinct = rows.distinct()
    return distinct.groupBy(F.to_date("created_date").alias("day"), "fault_code").agg(
        F.count(F.lit(1)).alias("tickets"), F.countDistinct("resource_id").alias("resources")
    )


def daily_counts_stream(
    spark: SparkSession,
    landing: str,
    silver: str,
    gold: str,
    checkpoint: str,
    schema: T.StructType,
    max_files: int = 1,
) -> None:
    """Daily counts that late rows correct.

    Each micro-batch lands its rows in the silver table by creation month, and then
    recomputes the gold rows of exactly the months it touched. Readers take each month
    from the latest batch that recomputed it (:func:`read_latest_months`). Months rather
    than days keep the number of files per batch small while still bounding the
    recomputation by the batch's lateness window.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("month", _month("created_date")), silver, batch_id, "month")
        touched = read_batches(spark, silver, schema).where(F.col("month").isin(_months(batch, "created_date")))
        counts = daily_fault_counts(touched.select(*schema.names)).withColumn("month", _month("day"))
        write_batch(counts.repartition("month"), gold, batch_id, "month")

    _run_batches(spark, landing, checkpoint, schema, max_files, run)


def latest_status_key(event_time: Column, status: Column, preferred: str = "Succeeded") -> Column:
    """Ordering key whose minimum is the latest event; ties prefer ``preferred``, then the
    smaller status."""
    return F.struct(
        (-epoch_micros(event_time)).alias("t"),
        (status != F.lit(preferred)).cast("int").alias("p"),
        status.alias("s"),
    )


def run_status(rows: DataFrame) -> DataFrame:
    """Latest status per run, its pipeline, last event time and distinct events."""
    key = latest_status_key(F.col("event_time"), F.col("status"))
    return rows.distinct().groupBy("run_id").agg(
        F.min_by(F.struct("status", "pipeline_name"), key).alias("__w"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
    ).select("run_id", F.col("__w.pipeline_name").alias("pipeline_name"), F.col("__w.status").alias("status"),
             "last_event_time", "events")


def run_status_stream(
    spark: SparkSession,
    landing: str,
    silver: str,
    gold: str,
    checkpoint: str,
    schema: T.StructType,
    max_files: int = 1,
) -> None:
    """Latest status per run from a stream of run-log rows, however late they arrive.

    Log rows that an earlier batch holds are left out. The others are merged with the
    runs' last known status, and the changed runs are written as a new version; readers
    take each run's latest one (:func:`read_latest_versions`).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, silver, "event_time")
        write_batch(fresh.withColumn("month", _month("event_time")), silver, batch_id, "month")
        changed = run_status(read_batches(spark, silver, schema).where(F.col("batch") == batch_id).select(*schema.names))
        known = read_batches(spark, gold, changed.schema)
        if known is not None:
            before = latest_versions(known.where(F.col("batch") < batch_id), "run_id")
            both = changed.union(before.join(changed.select("run_id"), "run_id", "left_semi").select(*changed.columns))
            key = latest_status_key(F.col("last_event_time"), F.col("status"))
            changed = both.groupBy("run_id").agg(
                F.min_by(F.struct("pipeline_name", "status"), key).alias("__w"),
                F.max("last_event_time").alias("last_event_time"), F.sum("events").alias("events"),
            ).select("run_id", "__w.*", "last_event_time", "events")
        write_batch(changed, gold, batch_id)

    _run_batches(spark, landing, checkpoint, schema, max_files, run)


def latest_versions(rows: DataFrame, key: str) -> DataFrame:
    """Each key's row from its latest batch."""
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("__r")).select("__r.*")


def read_latest_versions(spark: SparkSession, gold: str, key: str) -> DataFrame:
    """Each key's row from the latest whole batch that wrote it."""
    return latest_versions(read_batches(spark, gold), key)


def read_latest_months(spark: SparkSession, gold: str) -> DataFrame:
    """Each month's rows from the latest whole batch that recomputed it."""
    rows = read_batches(spark, gold)
    latest = rows.groupBy("month").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["month", "batch"]).drop("batch")
