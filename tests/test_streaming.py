"""Streaming jobs stopped and restarted from saved progress give the batch
result: nothing skipped, nothing repeated."""

import os

from pyspark.sql import functions as F

from loadcast.plans import streams
from loadcast.sources import tables
from loadcast.streaming import ingest as streaming


def split_into_files(spark, data_dir, table, key, out_dir, parts):
    """Write one table as several Parquet files, whole groups of ``key`` per file."""
    df = tables.read_table(spark, data_dir, table)
    bucket = F.abs(F.hash(key)) % parts
    paths = []
    for i in range(parts):
        path = f"{out_dir}/{table}_{i}"
        df.filter(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(src, dest_dir, table, i):
    """Move one prepared file into the watched folder (the stream's arrival)."""
    (name,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.rename(f"{src}/{name}", f"{dest_dir}/{table}-{i}.parquet")


def test_export_lines_in_a_folder_of_files_are_streamed(spark, scratch):
    # Export lines made up for the test.
    lines = spark.range(6).selectExpr("id as line_id", "'a-1.csv' as file_name", "cast(id + 1 as int) as line_no", "concat('2018-01-01 0', id, ':00:00,', id) as line")
    lines.repartition(3).write.parquet(f"{scratch}/in/csv_lines.parquet")
    got = streams.stream_csv_ingest(spark, f"{scratch}/in").orderBy("line_no").collect()
    assert [(r.line_no, r.load_mw) for r in got] == [(k + 1, k) for k in range(6)]


def test_forecasts_in_a_folder_of_files_are_monitored(spark, scratch):
    hour = "timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(0, id)"
    readings = spark.range(6).selectExpr("id as reading_id", "1L as series_id", f"{hour} as reading_ts", "10D as load_mw", f"{hour} as ingested_at")
    readings.write.parquet(f"{scratch}/in/load_readings.parquet")
    issued = spark.range(6).selectExpr("id as forecast_id", "1L as series_id", f"{hour} as target_ts", "'m' as model_tag", "10D + id as predicted_mw", "timestamp_ntz'2017-12-31 00:00:00' as issued_at")
    issued.repartition(3).write.parquet(f"{scratch}/in/forecast_submissions.parquet")
    (day,) = streams.streaming_forecast_error_monitor(spark, f"{scratch}/in").collect()
    assert (day.n_pairs, day.mae) == (6, 2.5)


def test_a_table_of_several_files_in_a_folder_is_streamed(spark, scratch):
    row = "timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(0, id) as reading_ts"
    readings = spark.range(6).selectExpr("id as reading_id", "1L as series_id", row, "id * 1.5D as load_mw", "timestamp_ntz'2018-02-01 00:00:00' as ingested_at")
    readings.repartition(3).write.parquet(f"{scratch}/in/load_readings.parquet")
    for late in (False, True):
        if late:  # the next delivery is a single file beside the folder
            readings.selectExpr("reading_id + 6 as reading_id", "series_id", "reading_ts", "load_mw + 1 as load_mw", "ingested_at").coalesce(1).write.parquet(f"{scratch}/late")
            arrive(f"{scratch}/late", f"{scratch}/in", "load_readings", 1)
        streaming.curated_stream(streaming.table_stream(spark, f"{scratch}/in", "load_readings", files_per_batch=1), f"{scratch}/out", f"{scratch}/progress")
        series = spark.createDataFrame([(1, "A")], "series_id long, zone_code string")
        got = streaming.read_curated(spark, f"{scratch}/out", series).orderBy("reading_ts").collect()
        assert [(r.load_mw, r.n_rows) for r in got] == [(1.5 * k + late, 1 + late) for k in range(6)]
