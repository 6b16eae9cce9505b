"""Scoring jobs for issued forecasts: latest issues, error metrics, daily
errors, worst and best days, skill against the yearly-lag baseline, and
actual-versus-forecast views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import lags, scoring
from loadcast.operators.profile import rank_within
from loadcast.plans import common
from loadcast.sources import tables

TOP_DAYS = 10

LATEST_FORECAST_SQL = """
latest AS (
  SELECT forecast_id, series_id, target_ts, model_tag, issued_at,
         CASE WHEN isnan(predicted_mw) THEN NULL ELSE predicted_mw END AS predicted_mw
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, target_ts, model_tag
                                     ORDER BY issued_at DESC, forecast_id DESC) AS rk
        FROM forecast_submissions) t
  WHERE rk = 1)"""

PAIRS_SQL = (
    common.CURATED_SQL
    + ","
    + LATEST_FORECAST_SQL
    + """,
pairs AS (
  SELECT l.series_id, l.model_tag, c.reading_ts, c.load_mw, l.predicted_mw
  FROM latest l JOIN curated c ON c.series_id = l.series_id AND c.reading_ts = l.target_ts
  WHERE c.load_mw IS NOT NULL AND l.predicted_mw IS NOT NULL)"""
)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.latest_forecasts(tables.forecasts(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.forecast_pairs(_latest(spark, data_dir), common.curated(spark, data_dir))


def latest_forecast_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent forecast per series, target time and model, with issue counts."""
    out = scoring.latest_forecasts(tables.forecasts(spark, data_dir), with_issue_count=True)
    return out.select(
        "series_id", "target_ts", "model_tag", "forecast_id", "issued_at", "predicted_mw", "n_issues"
    )


LATEST_FORECAST_PER_TARGET_SQL = (
    "WITH "
    + LATEST_FORECAST_SQL
    + """,
issues AS (SELECT series_id, target_ts, model_tag, count(DISTINCT forecast_id) AS n_issues
           FROM forecast_submissions GROUP BY ALL)
SELECT l.series_id, l.target_ts, l.model_tag, l.forecast_id, l.issued_at, l.predicted_mw, i.n_issues
FROM latest l JOIN issues i USING (series_id, target_ts, model_tag)
"""
)


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and MAPE of the latest forecasts per series and model."""
    latest = _latest(spark, data_dir).withColumnRenamed("target_ts", "reading_ts")
    rows = latest.join(common.curated(spark, data_dir), ["series_id", "reading_ts"], "left")
    out = scoring.error_metrics(rows, ["series_id", "model_tag"], "load_mw", "predicted_mw")
    return out.select("series_id", "model_tag", "n_pairs", "mse", "rmse", "mae", "mape", "n_zero_actual")


FORECAST_ERROR_METRICS_SQL = (
    "WITH "
    + PAIRS_SQL
    + """,
m AS (
  SELECT series_id, model_tag, count(*) AS n_pairs, avg((load_mw - predicted_mw) ^ 2) AS mse,
         sqrt(avg((load_mw - predicted_mw) ^ 2)) AS rmse, avg(abs(load_mw - predicted_mw)) AS mae,
         100 * avg(abs((load_mw - predicted_mw) / load_mw)) FILTER (WHERE load_mw <> 0) AS mape,
         count(*) FILTER (WHERE load_mw = 0) AS n_zero_actual
  FROM pairs GROUP BY ALL)
SELECT g.series_id, g.model_tag, coalesce(m.n_pairs, 0) AS n_pairs, m.mse, m.rmse, m.mae, m.mape,
       coalesce(m.n_zero_actual, 0) AS n_zero_actual
FROM (SELECT DISTINCT series_id, model_tag FROM latest) g LEFT JOIN m USING (series_id, model_tag)
"""
)


def daily_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute forecast error per series, model and calendar day."""
    return scoring.daily_abs_error(
        _pairs(spark, data_dir), ["series_id", "model_tag"], "reading_ts", "load_mw", "predicted_mw"
    )


DAILY_ABS_ERROR_SQL = (
    "WITH "
    + PAIRS_SQL
    + """
SELECT series_id, model_tag, CAST(reading_ts AS DATE) AS date, count(*) AS n_pairs,
       avg(abs(load_mw - predicted_mw)) AS mae
FROM pairs GROUP BY ALL
"""
)


def _ranked_days(spark: SparkSession, data_dir: str, worst: bool) -> DataFrame:
    daily = daily_abs_error(spark, data_dir)
    order = [F.col("mae").desc() if worst else F.col("mae").asc(), F.col("date").asc()]
    out = rank_within(daily, ["series_id", "model_tag"], order, TOP_DAYS)
    return out.select("series_id", "model_tag", F.col("rank").cast("int"), "date", "mae")


def worst_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the highest mean absolute error per series and model."""
    return _ranked_days(spark, data_dir, worst=True)


def best_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the lowest mean absolute error per series and model."""
    return _ranked_days(spark, data_dir, worst=False)


def _ranked_days_sql(direction: str) -> str:
    return (
        DAILY_ABS_ERROR_SQL.replace("\nSELECT series_id, model_tag, CAST", ",\nd AS (SELECT series_id, model_tag, CAST", 1)
        + f""")
SELECT series_id, model_tag, CAST(rank AS INT) AS rank, date, mae FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, model_tag ORDER BY mae {direction}, date) AS rank
  FROM d) t WHERE rank <= 10
"""
    )


WORST_FORECAST_DAYS_SQL = _ranked_days_sql("DESC")
BEST_FORECAST_DAYS_SQL = _ranked_days_sql("ASC")


def forecast_skill_vs_lag_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each model and of the 364-day lag on the same clean targets, and skill."""
    clean = common.clean(spark, data_dir)
    latest = _latest(spark, data_dir).filter(F.col("predicted_mw").isNotNull())
    targets = latest.select(
        "series_id", "model_tag", F.col("target_ts").alias("reading_ts"), "predicted_mw"
    ).join(clean, ["series_id", "reading_ts"])
    with_lag = lags.time_offset_lags(
        targets, clean, ["series_id"], "reading_ts", "load_mw", days=(364,), names=("lag",)
    ).filter(F.col("lag").isNotNull())
    out = with_lag.groupBy("series_id", "model_tag").agg(
        F.count(F.lit(1)).alias("n"),
        scoring.rmse("load_mw", "predicted_mw").alias("rmse_model"),
        scoring.rmse("load_mw", "lag").alias("rmse_lag"),
    )
    skill = F.when(F.col("rmse_lag") != 0, 1 - F.col("rmse_model") / F.col("rmse_lag"))
    return out.withColumn("skill", skill)


FORECAST_SKILL_VS_LAG_BASELINE_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + ","
    + LATEST_FORECAST_SQL
    + """,
t AS (
  SELECT l.series_id, l.model_tag, c.load_mw, l.predicted_mw, p.load_mw AS lag
  FROM latest l
  JOIN clean c ON c.series_id = l.series_id AND c.reading_ts = l.target_ts
  JOIN clean p ON p.series_id = l.series_id AND p.reading_ts = l.target_ts - INTERVAL 364 DAY
  WHERE l.predicted_mw IS NOT NULL)
SELECT series_id, model_tag, count(*) AS n, sqrt(avg((load_mw - predicted_mw) ^ 2)) AS rmse_model,
       sqrt(avg((load_mw - lag) ^ 2)) AS rmse_lag,
       CASE WHEN sqrt(avg((load_mw - lag) ^ 2)) <> 0
            THEN 1 - sqrt(avg((load_mw - predicted_mw) ^ 2)) / sqrt(avg((load_mw - lag) ^ 2)) END AS skill
FROM t GROUP BY ALL
"""
)


def actual_vs_forecast(
    spark: SparkSession, data_dir: str, model_tag: str, lower, upper, inclusive: bool
) -> DataFrame:
    """Curated rows in a time slice with the latest forecast of one model attached."""
    c = common.curated(spark, data_dir)
    ts = F.col("reading_ts")
    lo = F.lit(lower).cast("timestamp_ntz")
    hi = F.lit(upper).cast("timestamp_ntz")
    c = c.filter((ts >= lo) & (ts <= hi) if inclusive else (ts > lo) & (ts < hi))
    f = (
        _latest(spark, data_dir)
        .filter(F.col("model_tag") == model_tag)
        .select("series_id", F.col("target_ts").alias("reading_ts"), "predicted_mw")
    )
    return c.join(f, ["series_id", "reading_ts"], "left").select(
        "series_id", "reading_ts", "load_mw", "predicted_mw"
    )


def week_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and 'calendar-v1' forecast load for 2018-04-01 to 2018-04-08, ends excluded."""
    return actual_vs_forecast(
        spark, data_dir, "calendar-v1", "2018-04-01 00:00:00", "2018-04-08 00:00:00", inclusive=False
    )


def month_view_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and 'lags-v2' forecast load for October 2018, ends included."""
    return actual_vs_forecast(
        spark, data_dir, "lags-v2", "2018-10-01 00:00:00", "2018-10-31 23:00:00", inclusive=True
    )


def _view_sql(tag: str, cond: str) -> str:
    return (
        "WITH "
        + common.CURATED_SQL
        + ","
        + LATEST_FORECAST_SQL
        + f"""
SELECT c.series_id, c.reading_ts, c.load_mw, l.predicted_mw
FROM curated c LEFT JOIN latest l
  ON l.series_id = c.series_id AND l.target_ts = c.reading_ts AND l.model_tag = '{tag}'
WHERE {cond}
"""
    )


WEEK_ACTUAL_VS_FORECAST_SQL = _view_sql(
    "calendar-v1",
    "c.reading_ts > TIMESTAMP '2018-04-01 00:00:00' AND c.reading_ts < TIMESTAMP '2018-04-08 00:00:00'",
)
MONTH_VIEW_ACTUAL_FORECAST_SQL = _view_sql(
    "lags-v2",
    "c.reading_ts >= TIMESTAMP '2018-10-01 00:00:00' AND c.reading_ts <= TIMESTAMP '2018-10-31 23:00:00'",
)


def attach_forecasts_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated row with its latest 'calendar-v1' forecast (or NULL), error and date."""
    c = common.curated(spark, data_dir)
    f = (
        _latest(spark, data_dir)
        .filter(F.col("model_tag") == "calendar-v1")
        .select("series_id", F.col("target_ts").alias("reading_ts"), "predicted_mw")
    )
    out = c.join(f, ["series_id", "reading_ts"], "left")
    return out.select(
        "series_id",
        "reading_ts",
        "load_mw",
        "predicted_mw",
        F.abs(F.col("load_mw") - F.col("predicted_mw")).alias("error"),
        F.to_date("reading_ts").alias("date"),
    )


ATTACH_FORECASTS_TO_HISTORY_SQL = (
    "WITH "
    + common.CURATED_SQL
    + ","
    + LATEST_FORECAST_SQL
    + """
SELECT c.series_id, c.reading_ts, c.load_mw, l.predicted_mw, abs(c.load_mw - l.predicted_mw) AS error,
       CAST(c.reading_ts AS DATE) AS date
FROM curated c LEFT JOIN latest l
  ON l.series_id = c.series_id AND l.target_ts = c.reading_ts AND l.model_tag = 'calendar-v1'
"""
)
