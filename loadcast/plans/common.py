"""Inputs shared by the jobs: curated and clean series with their resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.clock import step_seconds
from loadcast.operators import curation
from loadcast.sources import tables

# SQL fragments shared by the plain-SQL statements of job results: the curated series and the
# clean rows, as DuckDB views over the tables.
CURATED_SQL = """
curated AS (
  SELECT series_id, reading_ts,
         CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END AS load_mw,
         ingested_at, reading_id, zone_code, n_rows
  FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, reading_ts
                                 ORDER BY ingested_at DESC, reading_id DESC) AS rk,
           count(*) OVER (PARTITION BY series_id, reading_ts) AS n_rows
    FROM load_readings) t
  WHERE rk = 1)"""

CLEAN_SQL = (
    CURATED_SQL
    + """,
clean AS (
  SELECT c.series_id, c.reading_ts, c.load_mw
  FROM curated c LEFT JOIN load_series s USING (series_id)
  WHERE c.load_mw IS NOT NULL AND (s.floor_mw IS NULL OR c.load_mw > s.floor_mw))"""
)


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series_id, reading_ts, load_mw) of the curated series."""
    return curation.curated_series(tables.readings(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series_id, reading_ts, load_mw) of clean rows."""
    return curation.clean_series(tables.readings(spark, data_dir), tables.series(spark, data_dir))


def curated_positioned(spark: SparkSession, data_dir: str, count_name: str | None = None) -> DataFrame:
    """Curated series with zero-based positions in time order (and optionally
    the series row count), from one exchange."""
    return curation.positioned_series(tables.readings(spark, data_dir), count_name=count_name)


def clean_positioned(spark: SparkSession, data_dir: str, count_name: str | None = None) -> DataFrame:
    """Clean rows with zero-based positions among clean rows (and optionally
    the series row count), from one exchange."""
    return curation.positioned_series(
        tables.readings(spark, data_dir), floors=tables.series(spark, data_dir), count_name=count_name
    )


def series_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """(series_id, resolution, step_s): step length of each series in seconds."""
    return tables.series(spark, data_dir).select(
        "series_id", "resolution", step_seconds("resolution").alias("step_s")
    )


def with_resolution(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach resolution and step_s to rows keyed by series_id."""
    return df.join(series_steps(spark, data_dir), "series_id")


def hourly_only(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    ids = tables.series(spark, data_dir).filter(F.col("resolution") == "hourly").select("series_id")
    return df.join(ids, "series_id", "left_semi")


def daily_only(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    ids = tables.series(spark, data_dir).filter(F.col("resolution") == "daily").select("series_id")
    return df.join(ids, "series_id", "left_semi")
