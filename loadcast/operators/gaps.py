"""Missing time slots of series: finding their runs, and filling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.clock import epoch_micros, epoch_seconds, plus_seconds
from loadcast.operators.positions import with_previous


def _missing(ts: str, step_col: str):
    """Slots after the row before, which lies on one, and before this row."""
    return (F.ceil((epoch_seconds(ts) - epoch_seconds(f"_prev.{ts}")) / F.col(step_col)) - 1).cast("long")


def gap_runs(df: DataFrame, keys: Sequence[str], ts: str, step_col: str) -> DataFrame:
    """Maximal runs of missing slots of each series: (keys..., gap_start, gap_end, missing_slots).

    Slots are every step from the first row of a series to its last. A row between
    slots fills none.
    """
    ends = df.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    on_slot = (epoch_micros(ts) - epoch_micros("_first")) % (F.col(step_col) * 1000000) == 0
    rows = df.join(ends, list(keys)).where(on_slot | (F.col(ts) == F.col("_last")))
    rows = with_previous(rows, keys, ts, [ts], "_prev").where("_prev is not null")
    gaps = rows.withColumn("missing_slots", _missing(ts, step_col)).where("missing_slots > 0")
    return gaps.select(
        *keys,
        plus_seconds(f"_prev.{ts}", F.col(step_col)).alias("gap_start"),
        plus_seconds(f"_prev.{ts}", F.col(step_col) * F.col("missing_slots")).alias("gap_end"),
        "missing_slots",
    )


def fill_gaps(df: DataFrame, keys: Sequence[str], ts: str, value: str, step_col: str) -> DataFrame:
    """Every slot of each series from its first to its last row: (keys..., slot_ts,
    value, is_filled, gap_slots).

    Rows must lie on slots, one per slot, with a value. Each row brings the
    missing slots before it, with values on the straight line from the row
    before; ``gap_slots`` is the length of their run, and 0 for given rows.
    """
    rows = with_previous(df, keys, ts, [ts, value], "_prev")
    rows = rows.withColumn("_n", F.coalesce(_missing(ts, step_col), F.lit(0)))
    slots = rows.withColumn("_back", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n"))))
    filled = F.col("_back") > 0
    share = F.col("_back") / (F.col("_n") + 1)
    on_line = F.col(value) + (F.col(f"_prev.{value}") - F.col(value)) * share
    return slots.select(
        *keys,
        plus_seconds(ts, -F.col("_back") * F.col(step_col)).alias("slot_ts"),
        F.when(filled, on_line).otherwise(F.col(value)).alias(value),
        filled.alias("is_filled"),
        F.when(filled, F.col("_n")).otherwise(0).alias("gap_slots"),
    )
