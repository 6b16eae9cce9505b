"""Jobs on missing time slots: where they are, and series without any."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.clock import epoch_micros
from loadcast.operators import gaps
from loadcast.plans import common

KEYS = ["series_id"]


def hourly_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing slots of each curated series, so that row offsets are known not to be time offsets."""
    rows = common.with_resolution(common.curated(spark, data_dir), spark, data_dir)
    return gaps.gap_runs(rows, KEYS, "reading_ts", "step_s")


HOURLY_GAP_REPORT_SQL = (
    "WITH "
    + common.CURATED_SQL
    + """,
slots AS (
  SELECT series_id, step_s, unnest(generate_series(lo, hi, to_seconds(step_s))) AS slot_ts
  FROM (SELECT c.series_id, CASE s.resolution WHEN 'hourly' THEN 3600 ELSE 86400 END AS step_s,
               min(c.reading_ts) AS lo, max(c.reading_ts) AS hi
        FROM curated c JOIN load_series s USING (series_id) GROUP BY ALL) t),
missing AS (
  SELECT series_id, slot_ts,
         slot_ts - to_seconds(step_s * row_number() OVER (PARTITION BY series_id ORDER BY slot_ts)) AS run
  FROM slots ANTI JOIN curated ON curated.series_id = slots.series_id AND curated.reading_ts = slots.slot_ts)
SELECT series_id, min(slot_ts) AS gap_start, max(slot_ts) AS gap_end, count(*) AS missing_slots
FROM missing GROUP BY series_id, run
"""
)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean load without gaps, so that n rows back is always n time steps back.

    Slots are whole hours, or midnights for daily series; clean rows between
    slots are left out. Missing slots get the value on the straight line
    between their neighbours.
    """
    rows = common.with_resolution(common.clean(spark, data_dir), spark, data_dir)
    on_slot = epoch_micros("reading_ts") % (F.col("step_s") * 1000000) == 0
    return gaps.fill_gaps(rows.where(on_slot), KEYS, "reading_ts", "load_mw", "step_s")


FILL_SERIES_GAPS_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + """,
known AS (
  SELECT c.series_id, c.reading_ts, c.load_mw, CASE s.resolution WHEN 'hourly' THEN 3600 ELSE 86400 END AS step_s
  FROM clean c JOIN load_series s USING (series_id)
  WHERE epoch_us(c.reading_ts) % CASE s.resolution WHEN 'hourly' THEN 3600000000 ELSE 86400000000 END = 0),
grid AS (
  SELECT series_id, step_s, unnest(generate_series(lo, hi, to_seconds(step_s))) AS slot_ts
  FROM (SELECT series_id, step_s, min(reading_ts) AS lo, max(reading_ts) AS hi FROM known GROUP BY ALL) t),
near AS (
  SELECT g.series_id, g.step_s, g.slot_ts, k.load_mw,
         last_value(k.reading_ts IGNORE NULLS) OVER up_to AS lo_ts, last_value(k.load_mw IGNORE NULLS) OVER up_to AS lo_mw,
         first_value(k.reading_ts IGNORE NULLS) OVER onward AS hi_ts, first_value(k.load_mw IGNORE NULLS) OVER onward AS hi_mw
  FROM grid g LEFT JOIN known k ON k.series_id = g.series_id AND k.reading_ts = g.slot_ts
  WINDOW up_to AS (PARTITION BY g.series_id ORDER BY g.slot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         onward AS (PARTITION BY g.series_id ORDER BY g.slot_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT series_id, slot_ts,
       coalesce(load_mw, lo_mw + (hi_mw - lo_mw) * epoch(slot_ts - lo_ts) / epoch(hi_ts - lo_ts)) AS load_mw,
       load_mw IS NULL AS is_filled,
       CASE WHEN load_mw IS NULL THEN CAST(epoch(hi_ts - lo_ts) / step_s - 1 AS BIGINT) ELSE 0 END AS gap_slots
FROM near
"""
)
