"""Profiling jobs: extent, delivery quality, duplicate timestamps,
histograms and box statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import profile
from loadcast.operators.curation import nan_to_null
from loadcast.plans import common
from loadcast.sources import tables

KEYS = ("series_id",)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean timestamp, row count, expected slots and coverage."""
    steps = common.series_steps(spark, data_dir).select("series_id", "step_s")
    out = profile.extent(common.clean(spark, data_dir), KEYS, "reading_ts", steps)
    return out.select("series_id", "first_ts", "last_ts", "n_rows", "n_slots", "coverage")


SERIES_EXTENT_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + """
SELECT c.series_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts, count(*) AS n_rows,
       CAST(floor(epoch(max(reading_ts) - min(reading_ts))
            / CASE any_value(s.resolution) WHEN 'hourly' THEN 3600 ELSE 86400 END) + 1 AS BIGINT) AS n_slots,
       count(*) / (floor(epoch(max(reading_ts) - min(reading_ts))
            / CASE any_value(s.resolution) WHEN 'hourly' THEN 3600 ELSE 86400 END) + 1) AS coverage
FROM clean c JOIN load_series s USING (series_id)
GROUP BY c.series_id
"""
)


def _flag(c):
    return F.sum(F.when(c, 1).otherwise(0))


def series_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery profile of every series, including series without readings."""
    s = tables.series(spark, data_dir).select("series_id", "floor_mw")
    r = tables.readings(spark, data_dir).select(
        "series_id", "reading_ts", "load_mw", "ingested_at"
    )
    v = F.col("load_mw")
    valid = v.isNotNull() & ~F.isnan(v)
    floor = F.col("floor_mw")
    late = F.col("ingested_at") > F.col("reading_ts") + F.make_dt_interval(hours=F.lit(24))
    per_key = (
        r.join(s, "series_id", "left")
        .groupBy("series_id", "reading_ts")
        .agg(
            F.count(F.lit(1)).alias("k_rows"),
            _flag(v.isNull()).alias("k_null"),
            _flag(v.isNotNull() & F.isnan(v)).alias("k_nan"),
            _flag(valid & (v == 0)).alias("k_zero"),
            _flag(valid & floor.isNotNull() & (v <= floor)).alias("k_below"),
            _flag(late).alias("k_late"),
        )
    )
    per_series = per_key.groupBy("series_id").agg(
        F.sum("k_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(F.col("k_rows") > 1, 1).otherwise(0)).alias("n_repeated_keys"),
        F.sum("k_null").alias("n_null"),
        F.sum("k_nan").alias("n_nan"),
        F.sum("k_zero").alias("n_zero"),
        F.sum("k_below").alias("n_below_floor"),
        F.sum("k_late").alias("n_late"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
    )
    counts = [
        "n_rows", "n_keys", "n_repeated_keys", "n_null", "n_nan", "n_zero", "n_below_floor", "n_late",
    ]
    out = s.select("series_id").join(per_series, "series_id", "left")
    return out.select(
        "series_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "first_ts",
        "last_ts",
    )


SERIES_QUALITY_REPORT_SQL = """
WITH k AS (
  SELECT r.series_id, r.reading_ts, count(*) AS k_rows,
         count(*) FILTER (WHERE load_mw IS NULL) AS k_null,
         count(*) FILTER (WHERE isnan(load_mw)) AS k_nan,
         count(*) FILTER (WHERE NOT isnan(load_mw) AND load_mw = 0) AS k_zero,
         count(*) FILTER (WHERE NOT isnan(load_mw) AND load_mw <= s.floor_mw) AS k_below,
         count(*) FILTER (WHERE ingested_at > reading_ts + INTERVAL 24 HOUR) AS k_late
  FROM load_readings r LEFT JOIN load_series s USING (series_id)
  GROUP BY r.series_id, r.reading_ts)
SELECT s.series_id,
       CAST(coalesce(sum(k_rows), 0) AS BIGINT) AS n_rows, CAST(count(k.reading_ts) AS BIGINT) AS n_keys,
       CAST(coalesce(sum(CASE WHEN k_rows > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_repeated_keys,
       CAST(coalesce(sum(k_null), 0) AS BIGINT) AS n_null, CAST(coalesce(sum(k_nan), 0) AS BIGINT) AS n_nan,
       CAST(coalesce(sum(k_zero), 0) AS BIGINT) AS n_zero,
       CAST(coalesce(sum(k_below), 0) AS BIGINT) AS n_below_floor,
       CAST(coalesce(sum(k_late), 0) AS BIGINT) AS n_late,
       min(k.reading_ts) AS first_ts, max(k.reading_ts) AS last_ts
FROM load_series s LEFT JOIN k USING (series_id)
GROUP BY s.series_id
"""


def duplicate_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once, and whether the copies agree.

    Distinct counts shuffle every row several times, so rows of keys that were
    delivered once are left out before.
    """
    r = tables.readings(spark, data_dir)
    repeated = r.groupBy("series_id", "reading_ts").count().where("count > 1")
    same = r["series_id"].eqNullSafe(repeated["series_id"]) & r["reading_ts"].eqNullSafe(repeated["reading_ts"])
    r = r.join(repeated, same, "left_semi")
    v = nan_to_null("load_mw")
    return r.groupBy("series_id", "reading_ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("reading_id").alias("n_ids"),
        F.count_distinct(v).alias("n_values"),
        F.min(v).alias("min_mw"),
        F.max(v).alias("max_mw"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


DUPLICATE_TIMESTAMP_REPORT_SQL = """
SELECT series_id, reading_ts, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids,
       count(DISTINCT CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END) AS n_values,
       min(CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END) AS min_mw,
       max(CASE WHEN isnan(load_mw) THEN NULL ELSE load_mw END) AS max_mw,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM load_readings GROUP BY series_id, reading_ts HAVING count(*) > 1
"""


def load_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 equal-width bins of each series' curated load, empty bins included."""
    return profile.histogram(common.curated(spark, data_dir), KEYS, "load_mw", bins=500)


LOAD_HISTOGRAM_SQL = (
    "WITH "
    + common.CURATED_SQL
    + """,
v AS (SELECT series_id, load_mw FROM curated WHERE load_mw IS NOT NULL),
st AS (SELECT series_id, min(load_mw) AS lo, max(load_mw) AS hi FROM v GROUP BY series_id),
b AS (
  SELECT v.series_id,
         CAST(CASE WHEN hi > lo THEN least(floor((load_mw - lo) / (hi - lo) * 500), 499) ELSE 0 END AS INT) AS bin
  FROM v JOIN st USING (series_id)),
c AS (SELECT series_id, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT st.series_id, g.bin, lo + g.bin * (hi - lo) / 500 AS bin_lo, lo + (g.bin + 1) * (hi - lo) / 500 AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM st CROSS JOIN (SELECT CAST(range AS INT) AS bin FROM range(500)) g
LEFT JOIN c ON c.series_id = st.series_id AND c.bin = g.bin
"""
)


def _box(spark: SparkSession, data_dir: str, group: str, approx: bool) -> DataFrame:
    c = common.curated(spark, data_dir)
    c = c.withColumn(group, F.hour("reading_ts") if group == "hour" else F.month("reading_ts"))
    out = profile.box_stats(c, ["series_id", group], "load_mw", approx=approx)
    return out.select(
        "series_id", F.col(group).cast("int").alias(group), "n", "q1", "median", "q3",
        "whisker_low", "whisker_high", "n_outliers",
    )


def box_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box statistics of curated load per series and hour of day."""
    return _box(spark, data_dir, "hour", approx=False)


def box_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box statistics of curated load per series and calendar month."""
    return _box(spark, data_dir, "month", approx=False)


def approx_box_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per series and hour with bounded-memory approximate quartiles."""
    return _box(spark, data_dir, "hour", approx=True)


def _box_sql(part: str) -> str:
    return (
        "WITH "
        + common.CURATED_SQL
        + f""",
v AS (SELECT series_id, CAST({part}(reading_ts) AS INT) AS {part}, load_mw FROM curated WHERE load_mw IS NOT NULL),
q AS (
  SELECT series_id, {part}, count(*) AS n, quantile_cont(load_mw, 0.25) AS q1,
         quantile_cont(load_mw, 0.5) AS median, quantile_cont(load_mw, 0.75) AS q3
  FROM v GROUP BY ALL)
SELECT q.series_id, q.{part}, q.n, q.q1, q.median, q.q3,
       min(load_mw) FILTER (WHERE load_mw >= q1 - 1.5 * (q3 - q1) AND load_mw <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(load_mw) FILTER (WHERE load_mw >= q1 - 1.5 * (q3 - q1) AND load_mw <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE load_mw < q1 - 1.5 * (q3 - q1) OR load_mw > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (series_id, {part})
GROUP BY q.series_id, q.{part}, q.n, q.q1, q.median, q.q3
"""
    )


BOX_STATS_BY_HOUR_SQL = _box_sql("hour")
BOX_STATS_BY_MONTH_SQL = _box_sql("month")
