"""Small hand-built cases with known answers: gaps, repeated timestamps,
calendar corners, cutoff boundaries, floors, NaN, metric guards, box and
histogram statistics, and a daylight-saving clock change."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import with_calendar
from loadcast.functions.parsing import cutoff_time
from loadcast.operators import curation, scoring, splits
from loadcast.operators.positions import over_rows, with_positions
from loadcast.plans import profiles

T0 = dt.datetime(2018, 1, 1)


def hours(h):
    return T0 + dt.timedelta(hours=h)


def gappy(spark):
    # Hour 3 is absent; hour 5 has no value.
    rows = [(1, hours(0), 10.0), (1, hours(1), 20.0), (1, hours(2), 40.0),
            (1, hours(4), 80.0), (1, hours(5), None), (1, hours(6), 60.0)]
    return spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, y double")


def by_ts(df):
    return {r["ts"]: r for r in df.collect()}


def test_windows_in_buckets_equal_whole_series_windows(spark):
    """Series 2 has a row every nine days, so its frames reach over many one-day buckets."""
    steps = (1, 5, 216)
    rows = [(s, hours(h * steps[s]), None if h % 17 == 5 else float((h * 37) % 11), h) for s in range(3) for h in range(200)]
    df = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, y double, h long")
    pos = with_positions(df, ["series_id"], "ts", bucket_days=1)
    frames = lambda w: {"s": F.sum("y").over(w.rowsBetween(-5, 0)), "back": F.lag("y", 5).over(w), "n": F.count("*").over(w.rowsBetween(-5, -1))}
    small = over_rows(pos, ["series_id"], "ts", "y", 5, frames, bucket_days=1)
    whole = df.withColumns(frames(Window.partitionBy("series_id").orderBy("ts"))).withColumn("position", F.col("h"))
    columns = ["series_id", "position", "h", "ts", "y", "s", "back", "n"]
    got, want = (sorted(map(tuple, x.select(columns).collect()), key=lambda r: r[:2]) for x in (small, whole))
    assert got == want


def test_latest_delivery_wins_and_counts_repeats(spark):
    rows = [
        (1, 1, "A", T0, 1.0, dt.datetime(2018, 1, 2)),
        (1, 1, "A", T0, 1.0, dt.datetime(2018, 1, 2)),  # verbatim repeat
        (2, 1, "a ", T0, 2.0, dt.datetime(2018, 1, 3)),
        (3, 1, "A", hours(1), float("nan"), dt.datetime(2018, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "reading_id long, series_id long, zone_code string, reading_ts timestamp_ntz, load_mw double, ingested_at timestamp_ntz")
    out = {r.reading_ts: r for r in curation.curated_readings(df, with_counts=True).collect()}
    assert out[T0].load_mw == 2.0 and out[T0].n_rows == 3
    assert out[hours(1)].load_mw is None


def test_calendar_corners(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1),), (dt.datetime(2002, 12, 31),)], "ts timestamp_ntz")
    out = {r.ts.year: r for r in with_calendar(df, "ts").collect()}
    assert (out[2016].year, out[2016].weekofyear, out[2016].dayofweek) == (2016, 53, 4)
    assert (out[2002].year, out[2002].weekofyear, out[2002].dayofweek) == (2002, 1, 1)
    twice = with_calendar(with_calendar(df, "ts"), "ts")
    assert twice.columns == with_calendar(df, "ts").columns


def test_clock_change_is_plain_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 3, 11, 2, 30),)], "ts timestamp_ntz")
    r = df.select(F.hour("ts").alias("h"), (F.col("ts") - F.make_dt_interval(days=F.lit(364))).alias("back")).first()
    assert r.h == 2 and r.back == dt.datetime(2017, 3, 12, 2, 30)


def test_cutoff_boundary_rules(spark):
    rows = [(hours(-1),), (hours(0),), (hours(1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    for boundary, sizes in (("test", (1, 2)), ("train", (2, 1))):
        train, test = splits.split_at(df, "ts", "2018-01-01 00:00:00", boundary)
        assert (train.count(), test.count()) == sizes


def test_cutoff_text_spellings(spark):
    texts = ["2018-01-08", "2018-01-08 06:00:00", "01-08-2018", "08-jan-2018", " 08-JAN-2018 ", "TBD", " ", None, "02-30-2018"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(cutoff_time(F.col("t")).alias("c")).collect()]
    jan8 = dt.datetime(2018, 1, 8)
    assert got == [jan8, dt.datetime(2018, 1, 8, 6), jan8, jan8, jan8, None, None, None, None]


def test_floor_threshold_and_nan(spark):
    rows = [(1, hours(i), v) for i, v in enumerate([18999.0, 19000.0, 19001.0, float("nan"), None])]
    df = spark.createDataFrame(rows, "series_id long, reading_ts timestamp_ntz, load_mw double")
    df = df.withColumn("load_mw", curation.nan_to_null("load_mw"))
    series = spark.createDataFrame([(1, 19000.0)], "series_id long, floor_mw double")
    kept = [r.load_mw for r in curation.clean_readings(df, series).collect()]
    assert kept == [19001.0]
    below = df.join(series, "series_id").filter(F.col("load_mw") < F.col("floor_mw"))
    assert [r.load_mw for r in below.collect()] == [18999.0]


def test_error_metrics_skip_zero_actuals(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0), (1, 0.0, 10.0)], "g long, y double, p double")
    r = scoring.error_metrics(df, ["g"], "y", "p").first()
    assert r.mse == pytest.approx(200.0)
    assert r.mae == pytest.approx(13.3333, abs=1e-4)
    assert r.mape == pytest.approx(10.0)
    assert r.n_zero_actual == 1 and r.rmse == pytest.approx(math.sqrt(200.0))


def test_expanding_fold_positions(spark):
    n = 145351
    params = spark.createDataFrame([(1, n, 5, 8760, 24)], "series_id long, n long, k long, test_size long, gap long")
    ranges = splits.fold_ranges(params, ["series_id"], "n", "k", "test_size", "gap")
    got = {(r.fold, r.role): (r.lo, r.hi) for r in ranges.collect()}
    assert got[(0, "train")] == (0, 101527) and got[(0, "test")] == (101551, 110311)
    assert got[(4, "train")] == (0, 136567) and got[(4, "test")] == (136591, 145351)


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_root):
    import os

    import numpy as np

    from loadcast.plans import profiles

    data_dir = os.path.join(data_root, "sf0.001")
    approx = profiles.approx_box_stats_by_hour(spark, data_dir).toPandas()
    exact = profiles.box_stats_by_hour(spark, data_dir).toPandas()
    from loadcast.plans import common

    values = common.curated(spark, data_dir).toPandas()
    values = values[values.load_mw.notna()]
    values["hour"] = values.reading_ts.dt.hour
    assert len(approx) == len(exact)
    for _, row in approx.iterrows():
        v = np.sort(values[(values.series_id == row.series_id) & (values.hour == row.hour)].load_mw.to_numpy())
        n = len(v)
        assert row.n == n
        for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            ranks = np.flatnonzero(v == q)
            assert ranks.size and np.min(np.abs(ranks + 1 - p * n)) <= 0.01 * n + 1
        lo, hi = row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
        inside = v[(v >= lo) & (v <= hi)]
        assert row.whisker_low == inside.min() and row.whisker_high == inside.max()
        assert row.n_outliers == n - inside.size


def test_take_rows_by_a_set_of_positions(spark):
    from loadcast.operators.positions import take_positions

    rows = [(s, hours(h), float(h)) for s in (1, 2) for h in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, y double")
    pos = with_positions(df, ["series_id"], "ts", bucket_days=1)
    wanted = spark.createDataFrame([(1, 0), (1, 5), (1, 5), (2, 12), (2, 99)], "series_id long, position long")
    got = sorted((r.series_id, r.position, r.y) for r in take_positions(pos, wanted, ["series_id"]).collect())
    assert got == [(1, 0, 0.0), (1, 5, 15.0), (2, 12, 36.0)]


def test_only_keys_delivered_more_than_once_reach_the_distinct_counts(spark, scratch):
    at = T0
    rows = [(1, 1, at, 5.0, at), (2, 1, at, float("nan"), at), (2, 1, at, float("nan"), at), (3, 2, at, 1.0, at), (4, None, at, 2.0, at), (5, None, at, 3.0, at)]
    columns = "reading_id long, series_id long, reading_ts timestamp_ntz, load_mw double, ingested_at timestamp_ntz"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/load_readings.parquet")
    report = profiles.duplicate_timestamp_report(spark, scratch)
    found = {r.series_id: (r.n_rows, r.n_ids, r.n_values, r.min_mw, r.max_mw) for r in report.collect()}
    assert found == {1: (3, 2, 1, 5.0, 5.0), None: (2, 2, 2, 2.0, 3.0)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Join LeftSemi")  # parents come first
