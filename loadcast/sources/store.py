"""Parquet tables: partitioned by month when written once, or added to batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "month"
BATCH = "batch"


def month_of(ts: str | Column) -> Column:
    """Partition value: 'yyyy-MM' of a wall-clock timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyy-MM")


def clustered(df: DataFrame, sort: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows by month and the sort keys, sorted within tasks.

    Each task then holds a contiguous slice of months, so a partitioned write
    produces a few files per month instead of one per task and month, and the
    range bounds come from a sample, so a hot series or month is split across
    tasks rather than landing in one.
    """
    return df.repartitionByRange(PARTITION, *sort).sortWithinPartitions(PARTITION, *sort)


def write_table(df: DataFrame, path: str, sort: Sequence[str] = (), ranged: bool = False) -> None:
    """Write a new month-partitioned table, rows sorted within files so
    Parquet statistics prune scans on the sort keys. With ``ranged``, ``df`` is
    already range-partitioned by time and only needs sorting."""
    out = df.sortWithinPartitions(PARTITION, *sort) if ranged else clustered(df, sort)
    out.write.mode("errorifexists").partitionBy(PARTITION).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add ``rows`` to a table of batches.

    A batch has a folder of its own, so nothing that is already stored is read or
    touched, and a batch that runs again after a failure replaces itself.
    Readers combine the batches by key.
    """
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows of all batches, with their number in the column ``batch``."""
    return spark.read.parquet(path)
