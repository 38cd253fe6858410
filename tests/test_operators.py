"""General operators on small rows built here (all values are made up)."""

import json
import math

import numpy as np
from pyspark.sql import functions as F

from emberlake.operators import relational as rel, timeseries as ts
from emberlake.sources import pages


def test_select_replace_recode_dedupe(spark):
    df = spark.createDataFrame(
        [(1, "a", "<missing>", 3.0), (1, "b", "x", 1.0), (2, None, "y", 2.0)], "k int, `c.d` string, e string, v double"
    )
    assert rel.select_columns(df, regex=r"^c\.").columns == ["c.d"]
    assert rel.select_columns(df, dtype="double", rename={"v": "w"}).columns == ["w"]
    cleaned = rel.replace_missing(df, {"e": ["<missing>"]})
    assert cleaned.where(F.col("e").isNull()).count() == 1
    rec = rel.recode(df, "e", {"x": "X"}, default="other", out="e2").orderBy("v").collect()
    assert [r.e2 for r in rec] == ["X", "other", "other"]
    first = rel.dedupe(df, ["k"], [F.col("v")]).orderBy("k").collect()
    assert [(r.k, r.v) for r in first] == [(1, 1.0), (2, 2.0)]
    last = rel.dedupe(df, ["k"], [F.col("v")], keep="last").orderBy("k").collect()
    assert [(r.k, r.v) for r in last] == [(1, 3.0), (2, 2.0)]


def test_groups_frequencies_and_key_sets(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 3), ("c", 9), ("c", None)], "g string, x int")
    kept = rel.filter_groups(df, ["g"], min_rows=2, require=F.col("x") == 9)
    assert {r.g for r in kept.collect()} == {"c"}
    freq = {r.x: (r["count"], r.share) for r in rel.value_frequencies(df, "x").collect()}
    assert freq[3] == (2, 2 / 5)
    assert rel.group_size_quantile(df, ["g"], None) == 3
    first = {r.g: r.x for r in rel.first_non_null(df, ["g"], "x", [-F.col("x")]).collect()}
    assert first == {"a": 2, "b": 3, "c": 9}
    sets = rel.key_set_ops(df, df.where("g != 'a'"), ["g"])
    assert [r.g for r in sets["left_only"].collect()] == ["a"]


def test_repeatable_sampling_splits_and_shuffle(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    s1 = rel.sample_rows(df, 0.25, F.col("k"))
    s2 = rel.sample_rows(df, 0.25, F.col("k"))
    assert sorted(r.k for r in s1.collect()) == sorted(r.k for r in s2.collect())
    assert 800 < s1.count() < 1200
    rep = rel.sample_rows(df, 2.5, F.col("k"), replace=True).count()
    assert 9000 < rep < 11000
    split = rel.entity_split(df, "k", {"train": 0.9, "test": 0.1})
    assert split.groupBy("k").agg(F.countDistinct("test_split").alias("n")).where("n > 1").count() == 0
    order1 = [r.k for r in rel.shuffle_rows(df, F.col("k")).limit(20).collect()]
    order2 = [r.k for r in rel.shuffle_rows(df, F.col("k")).limit(20).collect()]
    assert order1 == order2 and order1 != list(range(20))


def test_bucket_probability_and_regex_features(spark):
    df = spark.createDataFrame([(0.9, "Replace PSU id=17", None), (0.05, "ok", "k1")], "p double, t string, key string")
    out = df.select(rel.bucket_probability(F.col("p")).alias("b")).collect()
    assert [r.b for r in out] == ["high", None]
    feats = rel.regex_features(df, "t", {"replaced": "(?i)replace"}, ("key_or_id", r"id=(\d+)", "key")).collect()
    assert [(r.replaced, r.key_or_id) for r in feats] == [(1, "17"), (0, "k1")]


def test_arima_kernel_follows_a_trend():
    y = np.arange(1.0, 41.0)
    f = ts.forecast_kernel(y, "arima", {"p": 1, "d": 1}, 3)
    assert np.allclose(f, [41.0, 42.0, 43.0], atol=1e-6)


def test_flatten_metrics(spark):
    # A made-up metrics response.
    body = json.dumps({"value": [{"name": {"value": "cpu"}, "timeseries": [{"data": [
        {"timeStamp": "2024-01-01T00:00:00Z", "total": 2.0}, {"timeStamp": "2024-01-01T01:00:00Z", "total": 3.0}]}]}]})
    out = pages.flatten_metrics(spark.createDataFrame([(body,)], "body string")).collect()
    assert sorted(r.total for r in out) == [2.0, 3.0] and {r.grand_total for r in out} == {5.0}


def test_ces_kernel_tracks_a_level():
    y = np.full(60, 5.0)
    f = ts.forecast_kernel(y, "ces", {"a0": 1.2, "a1": 1.0}, 4)
    assert np.all(np.isfinite(f)) and np.allclose(f, 5.0, atol=0.5)


def test_damaged_archive_members_give_rejects(spark):
    """One damaged or empty member must not end the job. The archives are made up."""
    import io
    import zipfile

    from emberlake.sources import archives

    def packed(text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("20240101_metrics.csv", text)
        return bytearray(out.getvalue())

    good = packed("device_id,metric,value,ts\nd1,temp,1.5,0\n")
    damaged = packed("device_id,metric,value,ts\n" + "d1,temp,1.5,0\n" * 50)
    damaged[55:60] = b"\xff" * 5
    rows = [("good", bytes(good)), ("empty", bytes(packed(""))), ("damaged", bytes(damaged))]
    found = archives.zip_extract(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert {r.archive_path: r.error is None for r in found} == {"good": True, "empty": False, "damaged": False}


def test_draws_with_replacement_repeat_and_omit_rows(spark):
    df = spark.range(1000).withColumn("v", F.col("id") * 2)
    drawn = rel.draw_rows(df, 2000, [F.col("id")])
    times = {r["id"]: r["count"] for r in drawn.groupBy("id").count().collect()}
    assert sum(times.values()) == 2000 and drawn.where("v != id * 2").isEmpty()
    assert 80 < 1000 - len(times) < 200  # about 1000 / e^2 rows are never drawn
    assert max(times.values()) > 4
    assert rel.draw_rows(df.limit(0), 5, [F.col("id")]).isEmpty()
