"""Jobs on whole markets: the load of their control areas together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.clock import to_utc
from loadcast.operators.profile import rank_within
from loadcast.plans.shared_forecasts import clean_area_load
from loadcast.sources import tables

PEAK_HOURS = 10


def market_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hours of each year in which a market's areas together drew the most load.

    Areas keep local time, so hours are matched in UTC: a local hour that occurs
    twice counts as the earlier one, one that the clock skips is left out, and
    so are readings between whole hours. Totals are ranked to a millionth of a
    MW, ties by time, so that rounding noise never orders them.
    """
    zones = tables.read_table(spark, data_dir, "grid_zones").select("zone_code", "market_area", "time_zone")
    areas = tables.read_table(spark, data_dir, "control_areas").select("area_id", "zone_code").join(zones, "zone_code")
    rows = clean_area_load(spark, data_dir).where("reading_ts = date_trunc('hour', reading_ts)").join(areas, "area_id")
    hours = (
        rows.withColumn("hour_utc", to_utc("reading_ts", "time_zone"))
        .where("hour_utc is not null")
        .groupBy("market_area", "hour_utc")
        .agg(F.sum("load_mw").alias("total_mw"), F.count(F.lit(1)).alias("n_areas"))
        .withColumn("year", F.year("hour_utc"))
    )
    top = rank_within(hours, ["market_area", "year"], [F.round("total_mw", 6).desc(), F.col("hour_utc")], PEAK_HOURS)
    return top.select("market_area", "year", F.col("rank").cast("int").alias("rank"), "hour_utc", "total_mw", "n_areas")


MARKET_PEAK_HOURS_SQL = """
WITH latest AS (
  SELECT area_id, reading_ts, arg_max(struct_pack(mw := load_mw), load_id).mw AS load_mw FROM area_load GROUP BY ALL),
clean AS (
  SELECT l.area_id, l.reading_ts, l.load_mw, z.market_area, z.time_zone AS tz,
         (l.reading_ts AT TIME ZONE z.time_zone) AT TIME ZONE 'UTC' AS utc
  FROM latest l JOIN control_areas a USING (area_id) JOIN grid_zones z USING (zone_code)
  WHERE NOT isnan(l.load_mw) AND (a.floor_mw IS NULL OR l.load_mw > a.floor_mw)
    AND epoch_us(l.reading_ts) % 3600000000 = 0),
candidates AS (
  SELECT *, unnest([utc - INTERVAL 1 HOUR, utc, utc + INTERVAL 1 HOUR]) AS hour_utc FROM clean),
placed AS (
  SELECT market_area, load_mw, min(hour_utc) AS hour_utc FROM candidates
  WHERE (hour_utc AT TIME ZONE 'UTC') AT TIME ZONE tz = reading_ts
  GROUP BY area_id, reading_ts, market_area, load_mw),
hours AS (
  SELECT market_area, hour_utc, sum(load_mw) AS total_mw, count(*) AS n_areas FROM placed GROUP BY ALL)
SELECT market_area, CAST(year(hour_utc) AS INT) AS year, CAST(rank AS INT) AS rank, hour_utc, total_mw, n_areas
FROM (SELECT *, row_number() OVER (PARTITION BY market_area, year(hour_utc)
                                   ORDER BY round(total_mw, 6) DESC, hour_utc) AS rank FROM hours) t
WHERE rank <= 10
"""
