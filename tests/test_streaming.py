"""Streams that meet half-written batches and very late rows. All rows are made up."""

import datetime as dt

from emberlake.session import new_work_dir
from emberlake.streaming import ingest

SCHEMA = "created_date timestamp, fault_code string, resource_id string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_and_repeated_rows_after_a_failed_write(spark):
    base = new_work_dir(spark, "stream_test")
    landing, silver, gold = f"{base}/in", f"{base}/silver", f"{base}/gold"
    first = [(dt.datetime(2024, 5, 1), "a", "x"), (dt.datetime(2024, 5, 1), "a", "x"), (None, "a", "y")]
    land(spark, landing, first)
    schema = spark.read.parquet(landing).schema
    # What a writer that died in its first batch leaves: rows that no list names.
    half = spark.createDataFrame(first[:1], SCHEMA)
    half.write.parquet(f"{silver}/rows/batch=0/attempt=try-0/month=2024-05")
    ingest.dedupe_stream(spark, landing, silver, f"{base}/c1", schema, "created_date")
    late = (dt.datetime(2024, 3, 1), "b", "x")
    land(spark, landing, [first[0], late, (None, "a", "y")])
    ingest.dedupe_stream(spark, landing, silver, f"{base}/c1", schema, "created_date")
    rows = [tuple(r) for r in ingest.read_batches(spark, silver).select(*schema.names).collect()]
    assert len(rows) == 3 and set(rows) == {*first, late}

    ingest.daily_counts_stream(spark, landing, f"{base}/s2", gold, f"{base}/c2", schema)
    found = {(r.day, r.fault_code, r.tickets, r.resources) for r in ingest.read_latest_months(spark, gold).collect()}
    assert found == {(dt.date(2024, 5, 1), "a", 1, 1), (dt.date(2024, 3, 1), "b", 1, 1), (None, "a", 1, 1)}


def test_a_replayed_batch_changes_nothing(spark):
    folder = new_work_dir(spark, "replay_test")
    batch = spark.createDataFrame([(dt.datetime(2024, 5, 1), "a", "x")], SCHEMA)
    for _ in range(2):
        fresh = ingest.new_rows(batch, 0, folder, "created_date")
        ingest.write_batch(fresh.withColumn("month", ingest._month("created_date")), folder, 0, "month")
    assert ingest.read_batches(spark, folder).count() == 1
    assert ingest.new_rows(batch, 1, folder, "created_date").isEmpty()
