"""Row positions and row-count windows that never put a whole series in one task.

A window partitioned only by the series key runs each series in a single task,
so one very long series would serialise the job. Instead:

1. ``with_positions`` numbers rows inside (series, time bucket) partitions,
   counts the rows of each bucket, and turns those counts into per-bucket
   offsets with a window over the small bucket table. ``position`` is the
   offset plus the local row number: the exact zero-based position of the row
   in its series, computed by tasks that each hold one bucket.
2. ``over_rows`` runs row-frame windows inside the same buckets. Each bucket
   first takes in the last ``lookback`` rows before it, from however many
   earlier buckets hold them, so results equal a window over the whole series.
   These rows come from a small table of bucket ends: the rows themselves are
   shuffled once.

Buckets bound the rows per task by time span, not by how many rows a series has
in total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.clock import epoch_day

# Days of wall-clock time per numbering bucket (at most 744 hourly rows).
BUCKET_DAYS = 31


def add_offsets(
    local: DataFrame,
    keys: Sequence[str],
    name: str = "position",
    count_name: str | None = None,
) -> DataFrame:
    """Turn local row numbers ``_rn`` within (keys, ``_bucket``) into positions
    within ``keys``: the row counts of earlier buckets are summed on the small
    per-bucket table and joined back."""
    keys = list(keys)
    counts = local.groupBy(*keys, "_bucket").agg(F.max("_rn").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if count_name:
        offsets = offsets.withColumn(
            count_name, F.sum("_cnt").over(Window.partitionBy(*keys)).cast("long")
        )
    offsets = offsets.drop("_cnt")
    out = local.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("long")).drop(
        "_bucket", "_rn", "_off"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
    count_name: str | None = None,
) -> DataFrame:
    """Add the zero-based position of each row within ``keys`` by ``order``.

    ``bucket`` must be non-decreasing along ``order`` (a coarse version of its
    leading column); rows are numbered inside (keys, bucket) and shifted by the
    row counts of earlier buckets. With ``count_name``, also add the number of
    rows per key.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bucket", bucket)
    local = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    )
    return add_offsets(local, keys, name, count_name)


def time_bucket(ts: str, bucket_days: int = BUCKET_DAYS) -> Column:
    """Bucket number of a wall-clock timestamp: spans of ``bucket_days`` days."""
    return F.floor(epoch_day(ts) / F.lit(bucket_days))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    name: str = "position",
    count_name: str | None = None,
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Add the zero-based position of each row in its series, ordered by ``ts``.

    ``ts`` must be unique within a series. Buckets are spans of
    ``bucket_days`` calendar days.
    """
    return number_rows(df, keys, [F.col(ts)], time_bucket(ts, bucket_days), name, count_name)


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, columns: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, a struct of ``columns`` from the row before in time order,
    NULL for the first row of a series.

    ``ts`` must be unique within a series. Rows look back inside (series, time
    bucket); the first row of a bucket takes the last row of the bucket before
    it from the small table of last rows.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    local = df.withColumn("_bucket", time_bucket(ts)).withColumn(name, F.lag(F.struct(*columns)).over(inside))
    last = local.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(*columns), ts).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    joined = local.join(last.select(*keys, "_bucket", before.alias("_before")), [*keys, "_bucket"])
    return joined.withColumn(name, F.coalesce(name, "_before")).drop("_bucket", "_before")


def over_rows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    lookback: int,
    columns: Callable[[Window], dict[str, Column]],
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Add row-frame window columns over ``value`` per series, without a whole-series task.

    ``columns(w)`` receives the window (partitioned by series and bucket, ordered
    by ``ts``) and returns the new columns. Frames may reach at most ``lookback``
    rows before the current row and must not reach beyond it. ``ts`` must be
    unique within a series.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    local = df.withColumn("_bucket", time_bucket(ts, bucket_days))

    # The last rows of each bucket; every bucket has a row, so ``lookback`` buckets hold enough.
    last = local.withColumn("_later", F.lead(ts, max(lookback, 1)).over(inside)).where("_later is null")
    tails = last.groupBy(*keys, "_bucket").agg(F.sort_array(F.collect_list(F.struct(ts, value))).alias("_tail"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-max(lookback, 1), -1)
    newest_first = F.reverse(F.flatten(F.collect_list("_tail").over(earlier)))
    named = {k: f"_key{i}" for i, k in enumerate((*keys, "_bucket"))}
    before = tails.select(*(F.col(k).alias(n) for k, n in named.items()), F.slice(newest_first, 1, lookback).alias("_before"))

    # Only the first row of a bucket brings them along.
    rows = local.withColumn("_opens", F.row_number().over(inside) == 1)
    same = reduce(Column.__and__, (F.col(k) == F.col(n) for k, n in named.items()))
    rows = rows.join(before, same & F.col("_opens"), "left")
    own = F.array(F.struct(ts, value))
    rows = rows.withColumn("_row", F.explode(F.when(F.col("_before").isNull(), own).otherwise(F.concat("_before", own))))
    rows = rows.withColumns({"_context": F.col(f"_row.{ts}") != F.col(ts), ts: F.col(f"_row.{ts}"), value: F.col(f"_row.{value}")})
    rows = rows.drop("_opens", "_before", "_row", *named.values())
    return rows.withColumns(columns(inside)).where("not _context").drop("_bucket", "_context")


def take_positions(
    positioned: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """Rows whose (keys, position) appear in ``wanted``: a left semi join, so
    each row is kept at most once however often its position is listed."""
    return positioned.join(wanted.select(*keys, position), [*list(keys), position], "left_semi")
