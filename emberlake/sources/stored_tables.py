"""Tables whose files never change, with their schema and live folders kept beside the data.

Each write adds a run of files below ``data/``. A version lists the folders that make up the
table and its schema, so a change of some partitions writes those alone, and a new column
writes no data at all: files without it read as NULL. Earlier versions stay readable. One
writer at a time may add versions; a second one fails instead of replacing the first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FOLDER = r"(run=.*)/[^/]*$"


def latest_version(spark: SparkSession, table: str) -> tuple[int, T.StructType, list[str]]:
    """Number, schema and live folders of the newest version."""
    versions = spark.read.parquet(f"{table}/versions")
    newest = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == newest).collect()
    return newest, T.StructType.fromJson(json.loads(rows[0]["schema"])), sorted(r["folder"] for r in rows if r["folder"] is not None)


def read_stored(spark: SparkSession, table: str, folders: Iterable[str] | None = None, with_folder: bool = False) -> DataFrame:
    """The newest version of a table, or only some of its folders.

    ``with_folder`` adds a column ``folder``: where each row is stored, as versions list it.
    """
    _, schema, live = latest_version(spark, table)
    wanted = live if folders is None else list(folders)
    data = f"{table}/data"
    if wanted:
        rows = spark.read.schema(schema).option("basePath", data).parquet(*[f"{data}/{f}" for f in wanted])
        # File paths are encoded as addresses are, where a plus sign stands for itself.
        path = F.regexp_replace(F.regexp_extract("_metadata.file_path", FOLDER, 1), r"\+", "%2B")
    else:
        rows, path = spark.createDataFrame([], schema), F.lit(None).cast("string")
    return rows.select(*schema.names, *([F.url_decode(path).alias("folder")] if with_folder else []))


def create_stored(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the first version of a new table."""
    _add_version(df.sparkSession, table, 1, df.schema, _write_run(df, table, partition_by))


def replace_folders(df: DataFrame, table: str, partition_by: Sequence[str], replaced: Iterable[str]) -> None:
    """Add a version in which the rows of ``df`` stand for those of the ``replaced`` folders."""
    version, schema, live = latest_version(df.sparkSession, table)
    kept = set(live) - set(replaced)
    _add_version(df.sparkSession, table, version + 1, schema, sorted(kept) + _write_run(df, table, partition_by))


def add_columns(spark: SparkSession, table: str, fields: Sequence[T.StructField]) -> None:
    """Add a version with further columns, NULL in all stored rows; no data file is written."""
    version, schema, live = latest_version(spark, table)
    if fields:
        added = [T.StructField(f.name, f.dataType, True) for f in fields]
        _add_version(spark, table, version + 1, T.StructType(schema.fields + added), live)


def _write_run(df: DataFrame, table: str, partition_by: Sequence[str]) -> list[str]:
    run = f"run={uuid.uuid4().hex}"
    path = f"{table}/data/{run}"
    df.write.partitionBy(*partition_by).parquet(path)
    files = df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()
    return sorted({unquote(f[f.index(run):]).rpartition("/")[0] for f in files})


def _add_version(spark: SparkSession, table: str, version: int, schema: T.StructType, folders: list[str]) -> None:
    rows = [(schema.json(), f) for f in folders or [None]]
    spark.createDataFrame(rows, "schema string, folder string").coalesce(1).write.mode("errorifexists").parquet(
        f"{table}/versions/version={version}")
