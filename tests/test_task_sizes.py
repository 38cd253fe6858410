"""Work is dealt by what it costs, not by the packed size of its input."""

import datetime
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from emberlake.operators.running import AFTER, RunningAgg, running_aggregates
from emberlake.plans import tickets, usage
from emberlake.sources import archives


def test_small_series_are_not_merged_into_one_task(spark, small_root):
    assert usage.usage_seasonal_forecast(spark, small_root).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_lines_of_many_archives_are_passed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(archives, "ROWS_HELD", 3)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as archive:
        archive.writestr("a_metrics.csv", "device_id,value\n" + "".join(f"d{i},{i}\n" for i in range(5)))
    batch = pd.DataFrame({"path": ["a", "b"], "content": [held.getvalue()] * 2})
    pieces = list(archives._extract_batches("_metrics.csv")([batch]))
    assert [len(p) for p in pieces] == [3, 3, 3, 1]
    assert pd.concat(pieces)["device_id"].tolist() == [f"d{i}" for i in range(5)] * 2


def test_later_rows_are_added_up_once(spark):
    rows = spark.range(1, 6).select(F.lit("a").alias("k"), "id")
    later = running_aggregates(rows, ["k"], [F.col("id")], F.floor(F.col("id") / 3), [RunningAgg("later", "sum", F.col("id"), AFTER)])
    assert {r.id: r.later for r in later.collect()} == {1: 14, 2: 12, 3: 9, 4: 5, 5: None}
    # Spark adds up a frame with an open end anew for every row.
    assert "unboundedfollowing" not in later._jdf.queryExecution().optimizedPlan().toString().lower()


@pytest.fixture
def tied_root(spark, tmp_path):
    """Made-up tickets of two devices; some differ only in columns that come late in the order."""
    day = datetime.datetime(2024, 1, 1)
    types = ("ticket_id long, resource_id string, fault_code string, created_date timestamp_ntz, work_end_date timestamp_ntz, "
             "first_timestamp timestamp_ntz, minutes_in_production double, hours_in_production double, repair_actions string, "
             "cluster string, sku_id string, user_updated_by string, ticket_agility double, top_fc_hops string, censored int, "
             "kicked_flag int, sp6_root_caused string, in_fleet boolean, exported_at timestamp_ntz")
    rows = [(i // 4, f"device {i % 2}", None if i % 3 else "10000", day + datetime.timedelta(days=i // 8), None, day, float(i % 5), 1.0, "[]",
             None, "s", "t", None if i % 7 else 0.5, "", 0, 0, None if i % 4 < 2 else "true", True, day) for i in range(40)]
    spark.createDataFrame(rows + rows[:5], types).write.parquet(f"{tmp_path}/repair_tickets.parquet")
    return str(tmp_path)


def test_tickets_stay_in_their_tasks_when_devices_are_split(spark, tied_root):
    plan = tickets.with_splits(spark, tied_root)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_tied_tickets_keep_the_order_of_all_columns(spark, tied_root):
    found = tickets.distinct_tickets(spark, tied_root)
    whole = Window.partitionBy("resource_id").orderBy(*tickets.ORDER)
    short = Window.partitionBy("resource_id").orderBy(*tickets.SHORT_ORDER)
    assert found.where("tie > 1").count()
    assert not found.select(F.row_number().over(whole).alias("a"), F.row_number().over(short).alias("b")).where("a != b").count()
