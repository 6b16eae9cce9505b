"""Curation of raw deliveries into one value per series and timestamp.

Raw readings repeat: verbatim re-deliveries (same ``reading_id``), re-deliveries
with a new id, and revisions that arrive later. The curated series keeps, per
``(series_id, reading_ts)``, the delivery with the latest ``ingested_at`` (ties
to the larger ``reading_id``), with NaN turned into NULL.

The winner is picked by a hash aggregation on the key. The order (arrival
time, then id) is packed into one exact decimal, so ``max_by`` keeps
fixed-width buffers and Spark combines copies of a key on the map side: even
a key whose copies make up a large share of all rows reaches the shuffle as
one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.clock import order_key
from loadcast.operators.positions import add_offsets, time_bucket

SERIES_KEY = ("series_id", "reading_ts")


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise (NaN compares greater than any number)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (pass descending columns
    for "latest wins"). With ``count_as``, add the number of rows of the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_rank", F.row_number().over(w))
    if count_as:
        out = out.withColumn(count_as, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out.filter(F.col("_rank") == 1).drop("_rank")


def winner_columns(with_counts: bool) -> list[Column]:
    """Aggregates picking the winning delivery: latest ingested_at, then larger
    reading_id. Every buffer is fixed-width, so Spark combines copies of a key
    on the map side before the shuffle: a key delivered millions of times
    still reaches its reducer as one partial row per map task."""
    rank = order_key("ingested_at", "reading_id")
    cols = [
        F.max_by("load_mw", rank).alias("load_mw"),
        F.max("ingested_at").alias("ingested_at"),
        F.max_by("reading_id", rank).alias("reading_id"),
    ]
    if with_counts:
        cols.append(F.count(F.lit(1)).alias("n_rows"))
    return cols


def curated_readings(readings: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per (series_id, reading_ts): load_mw (NaN as NULL), ingested_at
    and reading_id of the winning delivery; with ``with_counts`` also
    ``n_rows``, all deliveries of the key."""
    out = readings.groupBy(*SERIES_KEY).agg(*winner_columns(with_counts))
    return out.withColumn("load_mw", nan_to_null("load_mw"))


def positioned_series(
    readings: DataFrame,
    floors: DataFrame | None = None,
    count_name: str | None = None,
    name: str = "position",
) -> DataFrame:
    """(series_id, reading_ts, load_mw, position) of the curated series, or of
    clean rows when ``floors`` (series_id, floor_mw) is given, with zero-based
    positions in time order.

    The latest delivery per key comes from a hash aggregation with map-side
    combining (see ``winner_columns``); rows are then numbered inside
    (series_id, 31-day bucket), so every task is bounded by a time span of one
    series instead of a whole series.
    """
    src = readings.withColumn("_bucket", time_bucket("reading_ts"))
    cur = src.groupBy("series_id", "_bucket", "reading_ts").agg(*winner_columns(False)[:1])
    cur = cur.select("series_id", "reading_ts", nan_to_null("load_mw").alias("load_mw"), "_bucket")
    if floors is not None:
        cur = cur.join(floors.select("series_id", "floor_mw"), "series_id", "left")
        cur = cur.filter(above_floor(F.col("load_mw"), F.col("floor_mw"))).drop("floor_mw")
    local = cur.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("series_id", "_bucket").orderBy("reading_ts"))
    )
    return add_offsets(local, ["series_id"], name, count_name)


def above_floor(value: Column, floor: Column) -> Column:
    """Non-null value strictly above the floor; any non-null value when the floor is NULL."""
    return value.isNotNull() & (floor.isNull() | (value > floor))


def clean_readings(curated: DataFrame, series: DataFrame) -> DataFrame:
    """Curated rows whose value is non-null and strictly above the series' floor.

    ``series`` holds one row per series; the join lets the planner broadcast
    it when its measured size is under the broadcast threshold and shuffle
    otherwise.
    """
    floors = series.select("series_id", "floor_mw")
    return (
        curated.join(floors, "series_id", "left")
        .filter(above_floor(F.col("load_mw"), F.col("floor_mw")))
        .drop("floor_mw")
    )


def clean_series(readings: DataFrame, series: DataFrame) -> DataFrame:
    """(series_id, reading_ts, load_mw) of clean rows: curated, non-null, above floor."""
    return clean_readings(curated_readings(readings), series).select(
        "series_id", "reading_ts", "load_mw"
    )


def curated_series(readings: DataFrame) -> DataFrame:
    """(series_id, reading_ts, load_mw) of the curated series; load_mw may be NULL."""
    return curated_readings(readings).select("series_id", "reading_ts", "load_mw")


def zone_mismatches(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Deliveries whose zone spelling, trimmed and upper-cased, is not the series' zone."""
    zones = series.select("series_id", F.col("zone_code").alias("series_zone"))
    return (
        readings.select("reading_id", "series_id", "reading_ts", "zone_code")
        .join(zones, "series_id")
        .filter(F.upper(F.trim(F.col("zone_code"))) != F.col("series_zone"))
        .dropDuplicates(["reading_id"])
    )


def orphan_readings(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Deliveries whose series_id is not in the series table."""
    return readings.join(series.select("series_id"), "series_id", "left_anti")
