"""Streaming jobs over the load tables: each reads its table as an
append-only stream, processes everything available, and returns the table it
maintains. Progress lives under the session's shared folder, so a stopped job
restarted with the same folders resumes without loss or repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans import common
from loadcast.session import work_path
from loadcast.sources import tables
from loadcast.streaming import ingest


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV export lines as they arrive; returns the accepted rows."""
    out = work_path(spark, "streams", "csv")
    ingest.csv_ingest_stream(ingest.table_stream(spark, data_dir, "csv_lines"), out)
    return ingest.read_parsed(spark, out)


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the curated load table from streamed deliveries."""
    base = work_path(spark, "streams", "readings")
    ingest.curated_stream(
        ingest.table_stream(spark, data_dir, "load_readings"), f"{base}/curated", f"{base}/_progress"
    )
    return ingest.read_curated(spark, f"{base}/curated", tables.series(spark, data_dir))


def streaming_forecast_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean absolute error per series and model, kept current as forecasts stream in."""
    base = work_path(spark, "streams", "monitor")
    ingest.forecast_monitor_stream(ingest.table_stream(spark, data_dir, "forecast_submissions"), f"{base}/latest", f"{base}/_progress")
    return ingest.read_daily_errors(spark, f"{base}/latest", common.curated(spark, data_dir))
