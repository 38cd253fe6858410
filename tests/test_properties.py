"""Properties and worked examples on small rows built here (all values are made up)."""

import datetime as dt
import io
import itertools
import math
import random
import zipfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberlake.functions import dates
from emberlake.operators import hierarchy, scd2, sequences
from emberlake.operators.dimdate import dim_date, with_special_rows
from emberlake.operators.running import TIES, RunningAgg, day_bucket, running_aggregates
from emberlake.sources import archives


def ts(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def test_salted_running_sum_equals_plain_sum_for_any_bucket(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])  # one key holds most rows
        rows.append((key, ts(rng.randint(0, 24 * 40)), rng.choice([None, float(rng.randint(0, 9))])))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    plain = df.withColumn(
        "want", F.sum("v").over(Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0))
    )
    for days in (0.25, 1, 7):
        got = running_aggregates(plain, ["k"], [F.col("t")], day_bucket(F.col("t"), days),
                                 [RunningAgg("got", "sum", F.col("v"), TIES)])
        bad = got.where(~F.col("got").eqNullSafe(F.col("want"))).count()
        assert bad == 0, days


def test_scd2_worked_example(spark):
    df = spark.createDataFrame([("k", dt.datetime(2024, 1, 1)), ("k", dt.datetime(2024, 1, 10))], "id string, changed timestamp_ntz")
    out = scd2.scd2_from_history(df, "id", "changed", []).orderBy("version_number").collect()
    assert [(r.effective_date, r.expiration_date, r.current_version) for r in out] == [
        (20240101, 20240109, 0), (20240110, 20991231, 1)
    ]


def test_salted_cumsum_worked_example(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, 3.0), (11, 4.0)], "ts long, v double").withColumn("k", F.lit("x"))
    out = running_aggregates(df, ["k"], [F.col("ts")], F.floor(F.col("ts") / 10), [RunningAgg("c", "sum", F.col("v"), TIES)])
    assert [r.c for r in out.orderBy("ts", "v").collect()] == [1.0, 6.0, 6.0, 10.0]


def test_sessions_worked_example(spark):
    df = spark.createDataFrame([("d", 1, ts(0)), ("d", 2, ts(24)), ("d", 3, ts(49))], "e string, id long, t timestamp_ntz")
    out = sequences.sessionize(df, "e", ["t", "id"], "t", day_bucket(F.col("t"))).orderBy("t").collect()
    assert [r.session_id for r in out] == [1, 1, 2]
    assert [r.sequence_flag for r in out] == [1, 1, 0]


def test_expanding_mean_worked_example(spark):
    df = spark.createDataFrame([("d", 1, ts(0), 2.0), ("d", 2, ts(1), 4.0), ("d", 3, ts(50), 9.0)],
                               "e string, id long, t timestamp_ntz, v double").withColumn("end", F.col("t"))
    out = sequences.step_features(df, "e", ["t", "id"], day_bucket(F.col("t")), "t", "end", "v").orderBy("t").collect()
    assert [r.expanding_mean for r in out] == [None, 2.0, 3.0]
    assert [r.step_number for r in out] == [1, 2, 3]


def test_hierarchy_diamond_counts_every_path(spark):
    e = spark.createDataFrame([("A", "B", 1), ("A", "C", 1), ("B", "D", 1), ("C", "D", 1), ("D", "E", 1), ("E", "A", 1)],
                              "source_id string, related_id string, quantity int").withColumns(
        {"substitutes": F.lit(0), "sort_order": F.lit(0)})
    out = hierarchy.explode_paths(e, F.col("__p") == "A").collect()
    by_level = sorted((r.level, r.child_id) for r in out)
    assert by_level == [(0, "B"), (0, "C"), (1, "D"), (1, "D"), (2, "E"), (2, "E")]


def test_calendar_labels(spark):
    row = spark.createDataFrame([(dt.date(2021, 10, 4),)], "d date").select(
        dates.fiscal_year_quarter(F.col("d")).alias("fq")).first()
    assert row.fq == "Q2FY22"
    dim = dim_date(spark, dt.date(2021, 10, 4), dt.date(2021, 10, 4)).first()
    assert dim.work_week_label == "21ww40.1" and dim.day_name == "Monday"


def test_date_dimension_default_range_and_special_rows(spark):
    dim = dim_date(spark)
    assert dim.count() == 31776
    full = with_special_rows(dim)
    assert full.count() == 31778
    assert {r.date_key for r in full.where("date_key <= 0").collect()} == {0, -9999}
    thanksgiving_friday = dim.where("date = DATE'2024-11-29'").first()
    assert thanksgiving_friday.is_holiday == 1


def test_merge_twice_equals_merge_once(spark):
    from emberlake.plans import resources as R

    dim = spark.createDataFrame(
        [("r1", 1, dt.datetime(2024, 1, 1), "n", "t", "c", "s", "live", None, "f", 20240101, 20991231, 1)],
        R.DIM_SCHEMA,
    )
    changes = spark.createDataFrame(
        [("r1", dt.datetime(2024, 7, 2), "n2", "t", "c", "s", "live", None, "g"),
         ("r2", dt.datetime(2024, 7, 3), "m", None, "c", "s", "live", None, "g")],
        "resource_id string, changed_date timestamp_ntz, resource_name string, tenant string, cluster string, "
        "sku_id string, lifecycle_state string, rack_position string, source_file string",
    )
    once = R.merge_month(dim, changes)
    twice = R.merge_month(scd2.conform(once, R.DIM_SCHEMA), changes)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where("current_version = 1").groupBy("resource_id").count().where("count != 1").count() == 0
    with pytest.raises(ValueError):
        R.merge_month(dim, changes.unionByName(changes))


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_archives_manifest_and_extract(spark):
    # Made-up archives: a good one, one without the metrics member, a truncated one.
    good = _zip([("20240101_metrics.csv", "device_id,metric,value,ts,firmware\nd1,temp,1.5,1700000000,v2\nd2,temp,,1700000001,\n"),
                 ("collector.log", "ok")])
    no_csv = _zip([("collector.log", "x")])
    rows = [("a/good.zip", dt.datetime(2024, 1, 1), len(good), good),
            ("a/nocsv.zip", dt.datetime(2024, 1, 1), len(no_csv), no_csv),
            ("a/bad.zip", dt.datetime(2024, 1, 1), 10, good[:10])]
    listing = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")
    man = archives.zip_manifest(listing)
    ok = sorted((r.archive_path, r.member_name, r.member_size) for r in man.where("status = 'ok'").collect())
    want = sorted(
        (path, i.filename, i.file_size)
        for path, _, _, content in rows[:2]
        for i in zipfile.ZipFile(io.BytesIO(content)).infolist()
    )
    assert ok == want
    assert [r.archive_path for r in man.where("status != 'ok'").collect()] == ["a/bad.zip"]
    ex = archives.zip_extract(listing).collect()
    good_rows = sorted((r.device_id, r.value, r.firmware) for r in ex if r.status == "ok")
    assert good_rows == [("d1", 1.5, "v2"), ("d2", None, None)]
    assert sorted(r.status for r in ex if r.status != "ok") == ["no_matching_member", "unreadable"]


def test_history_window_is_spread_over_buckets(spark, odd_root):
    """The per-device window runs per (device, day) and there is no Python in the plan."""
    from emberlake.plans import tickets

    plan = tickets.repair_sequence_features(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
    assert "__run_bucket" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_salted_running_minutes_independent_of_partitioning(spark, odd_root):
    from emberlake.plans import tickets

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        out = tickets.salted_running_minutes(spark, odd_root)
        return sorted(out.select(F.concat_ws("|", *out.columns).alias("r")).collect())

    try:
        assert run(3) == run(17)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_new_year_observed_on_the_last_day(spark):
    day = dim_date(spark, dt.date(2021, 12, 31), dt.date(2021, 12, 31), with_holidays=True).first()
    assert day["is_holiday"] == 1
