"""Table loading by name from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read one table with an optional projection and filter.

    Both reach the Parquet scan: the projection becomes the ``ReadSchema`` and simple
    comparisons become ``PushedFilters``.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*list(columns))
    if where is not None:
        df = df.where(where)
    return df


def scan_parquet(spark: SparkSession, path: str, columns=None, where=None) -> DataFrame:
    """Read a folder of Parquet files with column and row filters."""
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*list(columns))
    if where is not None:
        df = df.where(where)
    return df


def scan_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON lines; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files with a header line; columns bind by header name."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_sql(spark: SparkSession, url: str, table_or_query: str, properties=None,
             partition_column=None, lower=None, upper=None, partitions=None) -> DataFrame:
    """Read a remote table or query over JDBC, split into ranges when bounds are given."""
    if partition_column is not None:
        return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table_or_query, properties=properties or {})
