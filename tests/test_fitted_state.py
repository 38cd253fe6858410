"""Fitted encodings and statistics: what they cover, and what must not change them."""

import pytest
from pyspark.sql import functions as F

import oracle
from emberlake.plans import tickets


def test_train_state_features_match_sql(spark, odd_root):
    oracle.assert_matches(tickets.repair_train_state_features(spark, odd_root), tickets.REPAIR_TRAIN_STATE_FEATURES_SQL, odd_root, float_tol=2e-6)


def test_other_splits_change_no_fitted_value(spark, small_root, tmp_path):
    rows = tickets.sequence_features(tickets.distinct_tickets(spark, small_root)).withColumn("device_age_hours", F.lit(1.0))
    split = F.when(F.crc32("resource_id") % 4 == 0, "test").otherwise("train")
    changed = rows.withColumn("ticket_agility", F.when(split == "test", 9.0).otherwise(F.col("ticket_agility")))
    for name, table in (("a", rows), ("b", changed)):
        tickets.fit_train_state(table.where(split == "train"), str(tmp_path / name))
    one, other = (spark.read.parquet(str(tmp_path / n / "technicians")).select("user_updated_by", F.round("mean_agility", 9)) for n in "ab")
    assert one.count() and one.exceptAll(other).isEmpty()
