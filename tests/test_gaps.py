"""Filled series, forecast ranges, market hours and numbered lines on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.functions.clock import to_utc
from loadcast.operators.gaps import fill_gaps, gap_runs
from loadcast.plans.intervals import quantile


def at(text):
    return dt.datetime.fromisoformat(text)


def test_gaps_are_filled_on_a_straight_line_across_time_buckets(spark):
    rows = [(1, at("2018-03-11 01:00"), 10.0), (1, at("2018-03-11 03:00"), 20.0), (2, at("2018-01-01"), 5.0), (1, at("2018-06-01"), 20.0)]
    df = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, mw double").withColumn("step_s", F.lit(3600).cast("long"))
    got = {(r.series_id, r.slot_ts): r[2:] for r in fill_gaps(df, ["series_id"], "ts", "mw", "step_s").collect()}
    hours = int((at("2018-06-01") - at("2018-03-11 01:00")).total_seconds()) // 3600 + 1
    assert len(got) == hours + 1
    # The hour that the clock skips in spring is a slot too.
    assert got[1, at("2018-03-11 02:00")] == (15.0, True, 1)
    assert got[1, at("2018-03-11 03:00")] == (20.0, False, 0)
    assert got[1, at("2018-04-20 12:00")] == (20.0, True, hours - 4)
    assert got[2, at("2018-01-01")] == (5.0, False, 0)


def test_rows_between_slots_fill_none(spark):
    times = {1: ["01:00", "02:30", "04:00"], 2: ["01:00", "02:00", "04:30"], 3: ["01:00", "01:30"], 4: ["05:00"]}
    rows = [(s, at(f"2018-01-31 {t}")) for s, ts in times.items() for t in ts]
    df = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz").withColumn("step_s", F.lit(3600).cast("long"))
    got = sorted(map(tuple, gap_runs(df, ["series_id"], "ts", "step_s").collect()))
    assert got == [(1, at("2018-01-31 02:00"), at("2018-01-31 03:00"), 2), (2, at("2018-01-31 03:00"), at("2018-01-31 04:00"), 2)]


def test_repeated_local_hour_is_the_earlier_one_and_skipped_hour_is_none(spark):
    rows = [(at("2018-11-04 01:00"), "America/New_York"), (at("2018-03-11 02:00"), "America/New_York"), (at("2018-03-11 02:00"), "America/Phoenix")]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone string")
    assert [r[0] for r in df.select(to_utc("ts", "zone")).collect()] == [at("2018-11-04 05:00"), None, at("2018-03-11 09:00")]


@pytest.mark.parametrize("values,want", [([4.0], 4.0), ([0.0, 10.0], 1.0), ([float(i) for i in range(11)], 1.0)])
def test_quantile_is_linear_between_neighbours(spark, values, want):
    df = spark.createDataFrame([(values,)], "v array<double>")
    assert df.select(quantile("v", 0.1)).first()[0] == pytest.approx(want)
