"""Small cases, made up for the tests, of rules that the tables rarely exercise."""

import datetime

import pytest
from loadcast.plans import models


def test_true_ties_between_splits_go_to_month(spark, scratch):
    series = spark.createDataFrame([(1, "daily", None)], "series_id long, resolution string, floor_mw double")
    days = [(1, 1, datetime.datetime(2018, 1, 1), 1000.1), (2, 1, datetime.datetime(2018, 2, 6), 1300.7)]
    readings = spark.createDataFrame([(*d, d[2]) for d in days], "reading_id long, series_id long, reading_ts timestamp_ntz, load_mw double, ingested_at timestamp_ntz")
    series.write.parquet(f"{scratch}/load_series.parquet")
    readings.write.parquet(f"{scratch}/load_readings.parquet")
    assert {(r.feature, r.threshold) for r in models.single_split_fit(spark, scratch).collect()} == {("month", 1.0)}


def test_small_weekly_difference_of_a_large_load_decides_the_split(spark, scratch):
    start = datetime.datetime(2017, 1, 1)
    days = [start + datetime.timedelta(days=d) for d in range(700)]
    rows = [(k, 1, "AAA", t, 30_000.0 + 0.8 * (t.weekday() >= 5), t) for k, t in enumerate(days)]
    schema = "reading_id long, series_id long, zone_code string, reading_ts timestamp_ntz, load_mw double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/load_readings.parquet")
    series = "series_id long, series_code string, zone_code string, resolution string, floor_mw double"
    spark.createDataFrame([(1, "A", "AAA", "daily", None)], series).write.parquet(f"{scratch}/load_series.parquet")
    sides = {r.side: r for r in models.single_split_fit(spark, scratch).collect()}
    assert {(r.feature, r.threshold) for r in sides.values()} == {("dayofweek", 4.0)}
    assert (sides["left"].prediction, sides["right"].prediction) == (pytest.approx(30_000), pytest.approx(30_000.8))
