"""Streaming ingestion and monitoring with Structured Streaming.

All three jobs read append-only Parquet sources, keep their progress in a
checkpoint folder, and write through ``foreachBatch`` in ways that are safe to
replay: a batch that is re-run after a failure produces the same files or the
same rows again, never extra ones.

* CSV exports: each micro-batch is parsed with the batch rules and written,
  accepted rows and quarantine together, to a folder named by its batch id
  (overwritten on replay).
* Curated readings: each micro-batch is reduced to the winning delivery and the
  delivery count per (series, time) and stored by itself; readers combine the
  batches, so a delivery of any lateness counts and no state is kept.
* Forecast error monitor: the latest issue per target is kept in the same way,
  and the daily errors are computed when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.clock import order_key
from loadcast.operators.curation import nan_to_null, winner_columns
from loadcast.sources import csv_exports, store

READING_KEY = ["series_id", "reading_ts"]
FORECAST_KEY = ["series_id", "target_ts", "model_tag"]


def table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one table in a folder, with the schema of the files already there.

    Both files named ``<table>*.parquet`` and the files in folders of such names belong to the table.
    """
    files = f"{folder.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def _run(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process what is there and stop."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


# ---------------------------------------------------------------- CSV exports


def csv_ingest_stream(
    lines: DataFrame, out_dir: str, available_now: bool = True
):
    """Parse a stream of CSV export lines into ``out_dir/lines``, one folder per
    micro-batch holding the ``parsed`` and ``quarantine`` outcomes; progress is
    kept in ``out_dir/_progress``. A replayed batch overwrites its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = csv_exports.classify_lines(batch).filter(F.col("status") != "skip")
        rows = classified.select(
            *csv_exports.PARSED_SCHEMA.fieldNames(),
            "line",
            F.when(F.col("status") != "ok", F.col("status")).alias("reason"),
            F.when(F.col("status") == "ok", "parsed").otherwise("quarantine").alias("outcome"),
        )
        rows.write.mode("overwrite").partitionBy("outcome").parquet(
            f"{out_dir}/lines/batch_id={batch_id}"
        )

    writer = lines.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{out_dir}/_progress"
    )
    return _run(writer, available_now)


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted rows of every processed batch."""
    rows = spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "parsed")
    return rows.select(*csv_exports.PARSED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines of every processed batch, with the reason."""
    rows = spark.read.parquet(f"{out_dir}/lines").filter(F.col("outcome") == "quarantine")
    return rows.select("file_name", "line_no", "line", "reason")


# ---------------------------------------------------------------- readings


def _batches(stream: DataFrame, combine, path: str, progress: str, available_now: bool):
    """Store what ``combine`` makes of each micro-batch; a replayed batch replaces itself.

    A batch reads its own rows only, so its cost does not grow with history.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, number: store.write_batch(combine(batch), path, number))
    return _run(writer.option("checkpointLocation", progress), available_now)


def curated_stream(readings: DataFrame, table_path: str, progress: str, available_now: bool = True):
    """Maintain the curated table at ``table_path`` from a stream of deliveries."""
    combine = lambda batch: batch.groupBy(*READING_KEY).agg(*winner_columns(with_counts=True))
    return _batches(readings, combine, table_path, progress, available_now)


def read_curated(spark: SparkSession, table_path: str, series: DataFrame) -> DataFrame:
    """The streamed curated table with each series' zone: per key the winner of all batches."""
    rows = store.read_batches(spark, table_path)
    table = rows.groupBy(*READING_KEY).agg(*winner_columns(with_counts=False), F.sum("n_rows").alias("n_rows"))
    zones = series.select("series_id", "zone_code")
    return table.withColumn("load_mw", nan_to_null("load_mw")).join(zones, "series_id", "left").select(
        "series_id", "zone_code", "reading_ts", "load_mw", "ingested_at", "n_rows"
    )


# ---------------------------------------------------------------- forecast monitor


def _latest_issue(rows: DataFrame) -> DataFrame:
    rank = order_key("issued_at", "forecast_id")
    picked = [F.max_by(c, rank).alias(c) for c in ("predicted_mw", "forecast_id")]
    return rows.groupBy(*FORECAST_KEY).agg(*picked, F.max("issued_at").alias("issued_at"))


def forecast_monitor_stream(forecasts: DataFrame, latest_path: str, progress: str, available_now: bool = True):
    """Keep the latest issue of every forecast while forecasts stream in."""
    return _batches(forecasts, _latest_issue, latest_path, progress, available_now)


def read_daily_errors(spark: SparkSession, latest_path: str, actuals: DataFrame) -> DataFrame:
    """Mean absolute error per series, model and day, over days with at least one scored forecast.

    ``actuals`` holds (series_id, reading_ts, load_mw) of the curated series.
    """
    latest = _latest_issue(store.read_batches(spark, latest_path)).withColumn("predicted_mw", nan_to_null("predicted_mw"))
    pairs = latest.join(actuals.withColumnRenamed("reading_ts", "target_ts"), ["series_id", "target_ts"])
    pairs = pairs.filter(F.col("load_mw").isNotNull() & F.col("predicted_mw").isNotNull())
    return pairs.groupBy("series_id", "model_tag", F.to_date("target_ts").alias("date")).agg(
        F.count("*").alias("n_pairs"), F.avg(F.abs(F.col("load_mw") - F.col("predicted_mw"))).alias("mae")
    )
