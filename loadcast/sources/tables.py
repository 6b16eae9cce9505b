"""Readers for the metered-load tables.

Tables are Parquet files named ``<table>.parquet`` in one folder. Readers
select only the columns a job needs, so the scan's ``ReadSchema`` stays narrow
and filters on time reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_COLUMNS = (
    "reading_id",
    "series_id",
    "zone_code",
    "reading_ts",
    "load_mw",
    "source_file",
    "file_row",
    "ingested_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries of load readings (may repeat keys and rows)."""
    return read_table(spark, data_dir, "load_readings")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series: code, zone, resolution, outlier floor."""
    return read_table(spark, data_dir, "load_series")


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued forecasts to be scored against readings."""
    return read_table(spark, data_dir, "forecast_submissions")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw physical lines of CSV export files."""
    return read_table(spark, data_dir, "csv_lines")


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff list used by the multi-condition searches."""
    return read_table(spark, data_dir, "people")


def split_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series evaluation plans: cutoff text, boundary side, horizon."""
    return read_table(spark, data_dir, "split_plans")
