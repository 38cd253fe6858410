"""Writers: Parquet with microsecond timestamps, JSON lines in shards, evolving appends,
file compaction, copies to several environments, run-stamped results and a JDBC
warehouse load.

No writer here overwrites the location it reads from.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    writer = df.write.mode(mode).option("outputTimestampType", "TIMESTAMP_MICROS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jsonl(df: DataFrame, path: str, shards: int | None = None, partition_by=None) -> None:
    """One JSON object per line, NULL fields written out, in ``shards`` files."""
    out = df.repartition(shards) if shards else df
    writer = out.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_evolving(df: DataFrame, path: str) -> DataFrame:
    """Append rows whose schema may add columns; reads back with merged schemas."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.option("mergeSchema", "true").parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a file-based DataFrame reads (one small aggregate)."""
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s")).distinct()
    return int(files.agg(F.sum("s")).first()[0] or 0)


def compact_files(spark: SparkSession, src: str, dst: str, target_mb: int = 128) -> DataFrame:
    """Rewrite a Parquet table from many small files into files near ``target_mb``.

    The number of output files is the input size over the target; rows are spread
    round-robin, so files are of equal size and the rows are unchanged as a bag.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    df = spark.read.parquet(src)
    files = max(1, math.ceil(input_bytes(df) / (target_mb * 1024 * 1024)))
    df.repartition(files).write.mode("errorifexists").parquet(dst)
    return spark.read.schema(df.schema).parquet(dst)


def copy_table(df: DataFrame, base: str, name: str, targets: list[str]) -> DataFrame:
    """Write one copy of ``df`` per target environment; returns the copies read back
    with a ``target`` column."""
    spark = df.sparkSession
    out = None
    for t in targets:
        path = f"{base.rstrip('/')}/{t}/{name}"
        df.write.mode("errorifexists").parquet(path)
        copy = spark.read.schema(df.schema).parquet(path).select(F.lit(t).alias("target"), *df.columns)
        out = copy if out is None else out.unionByName(copy)
    return out


def write_run(df: DataFrame, path: str, run_name: str, as_of: dt.date) -> DataFrame:
    """Stamp rows with a run name and date; every run is kept as its own partition
    folder, written once (a run that already exists is an error, not a replacement)."""
    folder = f"{path.rstrip('/')}/run_date={as_of.isoformat()}/run_name={run_name}"
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.option("basePath", path).parquet(folder).where(
        (F.col("run_date") == F.lit(as_of)) & (F.col("run_name") == F.lit(run_name))
    )


def jdbc_column_types(profile: DataFrame) -> str:
    """``createTableColumnTypes`` text from a warehouse profile (one row per column)."""
    rows = profile.orderBy("ordinal").collect()
    return ", ".join(f"`{r['column_name']}` {r['warehouse_type'].upper()}" for r in rows)


def write_sql(df: DataFrame, url: str, table: str, column_types: str | None = None, properties=None,
              batch_size: int = 10_000) -> None:
    """Recreate a warehouse table with sized column types and bulk-load it over JDBC."""
    writer = df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def typed_empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
