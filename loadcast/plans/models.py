"""The exact best single split of each daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import with_calendar
from loadcast.operators.profile import rank_within
from loadcast.plans import common

KEYS = ["series_id"]
SPLIT_FEATURES = ("month", "dayofweek")


def single_split_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best single split 'feature <= t' of each daily series on month or
    weekday, by total squared deviation, with its two leaf means.

    Exact and fully in Spark: per (series, feature, value) sums, running sums
    over the (at most 12) ordered values give every candidate's two sides, and
    the squared deviation of a side is sum(y^2) - sum(y)^2 / n.
    """
    c = common.daily_only(common.clean(spark, data_dir), spark, data_dir)
    # Deviations from the series' mean: squares of loads themselves would drown small differences between large loads.
    c = c.join(c.groupBy("series_id").agg(F.avg("load_mw").alias("center")), "series_id").withColumn("load_mw", F.col("load_mw") - F.col("center"))
    c = with_calendar(c, "reading_ts", SPLIT_FEATURES)
    order = F.create_map(*[x for i, f in enumerate(SPLIT_FEATURES) for x in (F.lit(f), F.lit(i))])
    long = c.select(
        "series_id",
        "center",
        "load_mw",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in SPLIT_FEATURES])).alias("x"),
    ).select("series_id", "center", "load_mw", "x.feature", "x.value")
    per_value = long.groupBy("series_id", "feature", "value").agg(
        F.first("center").alias("center"), F.count(F.lit(1)).alias("n"), F.sum("load_mw").alias("s"), F.sum(F.col("load_mw") ** 2).alias("ss")
    )
    upto = Window.partitionBy("series_id", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("series_id", "feature")
    cand = per_value.select(
        "series_id",
        "center",
        "feature",
        F.col("value").alias("t"),
        F.sum("n").over(upto).alias("nl"),
        F.sum("s").over(upto).alias("sl"),
        F.sum("ss").over(upto).alias("ssl"),
        F.sum("n").over(whole).alias("nt"),
        F.sum("s").over(whole).alias("st"),
        F.sum("ss").over(whole).alias("sst"),
    ).filter(F.col("nl") < F.col("nt"))
    nr, sr, ssr = F.col("nt") - F.col("nl"), F.col("st") - F.col("sl"), F.col("sst") - F.col("ssl")
    sse = (F.col("ssl") - F.col("sl") ** 2 / F.col("nl")) + (ssr - sr**2 / nr)
    # Sums of squares carry rounding noise, so true ties are found relative to the whole deviation.
    total = F.col("sst") - F.col("st") ** 2 / F.col("nt")
    sse = F.when(total > 1e-9 * F.col("sst"), F.round(sse / total, 9)).otherwise(0.0)
    cand = cand.withColumns({"sse": sse, "nr": nr, "sr": sr, "_order": order[F.col("feature")]})
    best = rank_within(cand, KEYS, [F.col("sse"), F.col("_order"), F.col("t")], 1)
    sides = F.array(
        F.struct(F.lit("left").alias("side"), F.col("nl").alias("n"), (F.col("center") + F.col("sl") / F.col("nl")).alias("prediction")),
        F.struct(F.lit("right").alias("side"), F.col("nr").alias("n"), (F.col("center") + F.col("sr") / F.col("nr")).alias("prediction")),
    )
    out = best.select("series_id", "feature", F.col("t").cast("double").alias("threshold"), F.explode(sides).alias("s"))
    return out.select("series_id", "s.side", "feature", "threshold", F.col("s.n").cast("long").alias("n"), "s.prediction")


SINGLE_SPLIT_FIT_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + """,
d AS (
  SELECT c.series_id, c.load_mw, CAST(month(c.reading_ts) AS INT) AS month, CAST(isodow(c.reading_ts) - 1 AS INT) AS dayofweek
  FROM clean c JOIN load_series s USING (series_id) WHERE s.resolution = 'daily'),
long AS (
  SELECT series_id, load_mw, 'month' AS feature, 0 AS ord, month AS value FROM d
  UNION ALL SELECT series_id, load_mw, 'dayofweek', 1, dayofweek FROM d),
cand AS (
  SELECT l.series_id, l.feature, l.ord, t.value AS t,
         count(*) FILTER (WHERE l.value <= t.value) AS nl, count(*) FILTER (WHERE l.value > t.value) AS nr,
         avg(load_mw) FILTER (WHERE l.value <= t.value) AS ml, avg(load_mw) FILTER (WHERE l.value > t.value) AS mr
  FROM long l JOIN (SELECT DISTINCT series_id, feature, value FROM long) t USING (series_id, feature)
  GROUP BY ALL),
scored AS (
  SELECT c.*, sum(CASE WHEN l.value <= c.t THEN (l.load_mw - c.ml) ^ 2 ELSE (l.load_mw - c.mr) ^ 2 END) AS sse
  FROM cand c JOIN long l USING (series_id, feature) WHERE c.nl > 0 AND c.nr > 0 GROUP BY ALL),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY round(sse, 4), ord, t) AS rk FROM scored) x
  WHERE rk = 1)
SELECT series_id, 'left' AS side, feature, CAST(t AS DOUBLE) AS threshold, nl AS n, ml AS prediction FROM best
UNION ALL
SELECT series_id, 'right', feature, CAST(t AS DOUBLE), nr, mr FROM best
"""
)
