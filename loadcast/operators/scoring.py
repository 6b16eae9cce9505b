"""Forecast scoring: latest issue per target, pairs with actuals, error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.clock import order_key
from loadcast.operators.curation import nan_to_null

FORECAST_KEY = ("series_id", "target_ts", "model_tag")


def latest_forecasts(forecasts: DataFrame, with_issue_count: bool = False) -> DataFrame:
    """One row per (series_id, target_ts, model_tag): the latest issue (ties to
    the larger forecast_id), predicted_mw with NaN as NULL. With
    ``with_issue_count``, also ``n_issues``, the distinct forecast ids of the key."""
    cols = ["forecast_id", *FORECAST_KEY, "issued_at", "predicted_mw"]
    src = forecasts.select(*cols)
    rank = order_key("issued_at", "forecast_id")
    latest = [F.max("issued_at").alias("issued_at"), F.max_by("predicted_mw", rank).alias("predicted_mw")]
    count = []
    if with_issue_count:  # one row per issue first, so that rows are issues
        src = src.groupBy(*FORECAST_KEY, "forecast_id").agg(*latest)
        count = [F.count(F.lit(1)).alias("n_issues")]
    out = src.groupBy(*FORECAST_KEY).agg(F.max_by("forecast_id", rank).alias("forecast_id"), *latest, *count)
    return out.withColumn("predicted_mw", nan_to_null("predicted_mw"))


def forecast_pairs(latest: DataFrame, actuals: DataFrame) -> DataFrame:
    """Latest forecasts joined to actual rows at target_ts = reading_ts, kept
    when both values are non-null: (series_id, model_tag, reading_ts, load_mw,
    predicted_mw)."""
    f = latest.select("series_id", "model_tag", F.col("target_ts").alias("reading_ts"), "predicted_mw")
    a = actuals.select("series_id", "reading_ts", "load_mw")
    return f.join(a, ["series_id", "reading_ts"]).filter(
        F.col("load_mw").isNotNull() & F.col("predicted_mw").isNotNull()
    )


def error_metrics(
    pairs: DataFrame, groups: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """n_pairs, mse, rmse, mae and mape (percent) per group, in one aggregation.

    Rows without an actual or a predicted value are no pairs; a group of only
    such rows has 0 pairs and null errors. MAPE skips zero actuals, which would divide by zero, and reports how many
    it skipped as ``n_zero_actual``.
    """
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    nonzero = a != 0
    out = pairs.groupBy(*groups).agg(
        F.count(err).alias("n_pairs"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(nonzero, F.abs(err / a))) * 100).alias("mape"),
        F.count(F.when(~nonzero, err)).alias("n_zero_actual"),
    )
    return out.withColumn("rmse", F.sqrt("mse"))


def rmse(actual: str | Column, predicted: str | Column) -> Column:
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.sqrt(F.avg((a - p) * (a - p)))


def daily_abs_error(
    rows: DataFrame, groups: Sequence[str], ts: str, actual: str, predicted: str
) -> DataFrame:
    """Mean absolute error per group and calendar date: (groups..., date, n_pairs, mae)."""
    return (
        rows.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
        .groupBy(*groups, F.to_date(ts).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mae"),
        )
    )
