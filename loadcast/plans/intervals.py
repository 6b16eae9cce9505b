"""Likely ranges around issued forecasts, from the same model's recent errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.scoring import latest_forecasts
from loadcast.plans import common
from loadcast.plans.scoring import LATEST_FORECAST_SQL
from loadcast.session import cut_lineage
from loadcast.sources import tables

MODEL = ["series_id", "model_tag"]
PAST_DAYS = 28
LOW, HIGH = 0.1, 0.9


def quantile(ordered: str, share: float) -> Column:
    """Quantile of an ordered, non-empty array, linear between neighbours."""
    rank = F.lit(share) * (F.size(ordered) - 1)
    at = F.floor(rank).cast("int")
    low = F.element_at(ordered, at + 1)
    high = F.element_at(ordered, F.least(at + 2, F.size(ordered)))
    return low + (high - low) * (rank - at)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest forecast with the 10 % to 90 % range that the same model's errors
    of the 28 days before its day of issue suggest.

    A day's errors are gathered once and handed to the 28 days after it, so
    tasks hold four weeks of one series and model, never its whole history.
    """
    latest = latest_forecasts(tables.forecasts(spark, data_dir)).where("predicted_mw is not null")
    actual = common.clean(spark, data_dir).toDF("series_id", "target_ts", "actual_mw")
    scored = latest.join(actual, ["series_id", "target_ts"], "left").withColumn("issue_day", F.to_date("issued_at"))
    scored = cut_lineage(scored.drop("forecast_id"))

    error = F.col("actual_mw") - F.col("predicted_mw")
    days = scored.where("actual_mw is not null").groupBy(*MODEL, F.to_date("target_ts").alias("day")).agg(F.collect_list(error).alias("errors"))
    issue_days = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", PAST_DAYS)))
    past = days.select(*MODEL, issue_days.alias("issue_day"), "errors")
    past = past.join(scored.select(*MODEL, "issue_day").distinct(), [*MODEL, "issue_day"])
    past = past.groupBy(*MODEL, "issue_day").agg(F.sort_array(F.flatten(F.collect_list("errors"))).alias("errors"))
    ranges = past.select(*MODEL, "issue_day", F.size("errors").alias("n"), quantile("errors", LOW).alias("low"), quantile("errors", HIGH).alias("high"))
    return scored.join(ranges, [*MODEL, "issue_day"], "left").select(
        "series_id", "target_ts", "model_tag", "issued_at", "predicted_mw", "actual_mw",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_errors"),
        (F.col("predicted_mw") + F.col("low")).alias("lower_mw"),
        (F.col("predicted_mw") + F.col("high")).alias("upper_mw"),
    )


FORECAST_INTERVALS_SQL = (
    "WITH "
    + common.CLEAN_SQL
    + ","
    + LATEST_FORECAST_SQL
    + """,
scored AS (
  SELECT l.*, c.load_mw AS actual_mw, c.load_mw - l.predicted_mw AS error
  FROM latest l LEFT JOIN clean c ON c.series_id = l.series_id AND c.reading_ts = l.target_ts
  WHERE l.predicted_mw IS NOT NULL)
SELECT series_id, target_ts, model_tag, issued_at, predicted_mw, actual_mw, n_errors,
       predicted_mw + low AS lower_mw, predicted_mw + high AS upper_mw
FROM (
SELECT f.series_id, f.target_ts, f.model_tag, f.issued_at, f.predicted_mw, f.actual_mw, count(e.error) AS n_errors,
       quantile_cont(e.error, 0.1) AS low, quantile_cont(e.error, 0.9) AS high
FROM scored f LEFT JOIN scored e
  ON e.series_id = f.series_id AND e.model_tag = f.model_tag AND e.error IS NOT NULL
 AND CAST(e.target_ts AS DATE) BETWEEN CAST(f.issued_at AS DATE) - 28 AND CAST(f.issued_at AS DATE) - 1
GROUP BY ALL) t
"""
)
