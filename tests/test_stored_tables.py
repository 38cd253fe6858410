"""Stored tables: which files a merge or a new column writes."""

import datetime as dt
import os

from pyspark.sql import types as T

from emberlake.plans import landing, resources
from emberlake.session import new_work_dir
from emberlake.sources import stored_tables

DAY = dt.datetime(2024, 7, 5)


def files(table):
    return {os.path.join(folder, n): os.path.getmtime(os.path.join(folder, n))
            for folder, _, names in os.walk(f"{table}/data") for n in names if n.endswith(".parquet")}


def device(key, tenant, name="n", version=1, current=1):
    return (key, version, DAY, name, tenant, "c", "s", "on", None, "f", 20240101, 20991231 if current else 20240201, current)


def live(spark, table):
    return set(stored_tables.latest_version(spark, table)[2])


def test_scoped_merge_writes_only_folders_with_a_changed_device(spark):
    dim = spark.createDataFrame(
        [device("a", "Red 5%", "old", 1, 0), device("a", "Red 5%", "n", 2), device("b", "Red 5%"), device("c", "blue"),
         device("d", "green+"), device("e", None), device("f", "")], resources.DIM_SCHEMA)
    changes = spark.createDataFrame(
        [device("a", " red 5% ", "new"), device("d", "red 5%"), device("c", "blue", "new"), device("g", "RED 5%"), device("b", "Red 5%")],
        resources.DIM_SCHEMA).drop("version_number", "effective_date", "expiration_date", "current_version")
    table = new_work_dir(spark, "dimension")
    resources.store_dimension(dim, table)
    before, folders = files(table), live(spark, table)
    merged = resources.scoped_merge(spark, table, changes, ["red 5%"], dt.date(2024, 8, 1)).collect()
    found = {(r.resource_id, r.version_number): (r.expiration_date, r.current_version) for r in merged}
    opened = (20991231, 1)
    assert found == {("a", 1): (20240201, 0), ("a", 2): (20240801, 0), ("a", 3): opened, ("b", 1): opened, ("c", 1): opened,
                     ("d", 1): (20240801, 0), ("d", 2): opened, ("e", 1): opened, ("f", 1): opened, ("g", 1): opened}
    assert len(merged) == len(found) and before.items() <= files(table).items()
    gone = {f.split("/", 1)[1] for f in folders - live(spark, table)}
    assert len(gone) == 2 and all(f.startswith("current_version=1/") and ("red" in f or "green" in f) for f in gone)

    resources.scoped_merge(spark, table, changes, ["red 5%"], dt.date(2024, 9, 1))
    again = resources.scoped_merge(spark, table, changes, ["blue"], dt.date(2024, 9, 1)).collect()
    assert {(r.resource_id, r.version_number) for r in again} == set(found) | {("c", 2)}


def test_new_columns_write_no_data(spark):
    table = new_work_dir(spark, "widened")
    stored_tables.create_stored(spark.createDataFrame([(1, "x"), (2, None)], "id int, name string"), table)
    before = files(table)
    source = spark.createDataFrame([], "rack string, id long, size double")
    wide = landing.align_stored_target(spark, source, table)
    assert [(f.name, f.dataType) for f in wide.schema] == [
        ("id", T.IntegerType()), ("name", T.StringType()), ("rack", T.StringType()), ("size", T.DoubleType())]
    assert sorted(map(tuple, wide.collect())) == [(1, "x", None, None), (2, None, None, None)]
    landing.align_stored_target(spark, source, table)
    assert files(table) == before and stored_tables.latest_version(spark, table)[0] == 2


def test_empty_tables(spark):
    table = new_work_dir(spark, "empty")
    resources.store_dimension(spark.createDataFrame([], resources.DIM_SCHEMA), table)
    changes = spark.createDataFrame([device("a", "red")], resources.DIM_SCHEMA).drop(
        "version_number", "effective_date", "expiration_date", "current_version")
    assert resources.scoped_merge(spark, table, changes.limit(0), None, dt.date(2024, 8, 1)).count() == 0
    assert resources.scoped_merge(spark, table, changes, None, dt.date(2024, 8, 1)).count() == 1
