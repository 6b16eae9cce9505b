"""Time splits: cutoff splits with either boundary rule, and expanding-window
folds counted in rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parsing import cutoff_time


def parse_plans(plans: DataFrame) -> DataFrame:
    """Add ``cutoff_ts`` parsed from ``cutoff_text`` (NULL when blank or unparseable)."""
    return plans.withColumn("cutoff_ts", cutoff_time(F.col("cutoff_text")))


def split_role(ts: str | Column, cutoff: str | Column, boundary: str | Column) -> Column:
    """'train' or 'test' for a timestamp. With boundary 'test' the cutoff instant
    is test (train is ts < cutoff); with 'train' it is train (ts <= cutoff)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    c = F.col(cutoff) if isinstance(cutoff, str) else cutoff
    b = F.col(boundary) if isinstance(boundary, str) else boundary
    is_train = F.when(b == "train", t <= c).otherwise(t < c)
    return F.when(c.isNotNull(), F.when(is_train, "train").otherwise("test"))


def split_at(df: DataFrame, ts: str, cutoff, boundary: str = "test") -> tuple[DataFrame, DataFrame]:
    """Split one frame at a fixed cutoff into (train, test)."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    t = F.col(ts)
    train_cond = t <= c if boundary == "train" else t < c
    return df.filter(train_cond), df.filter(~train_cond)


def fold_bounds(n: Column, k: Column, test_size: Column, gap: Column, fold: Column) -> dict[str, Column]:
    """Start of fold ``fold`` of ``k`` and its train/test position ranges (half open)."""
    s = n - (k - fold) * test_size
    return {
        "train_lo": F.lit(0).cast("long"),
        "train_hi": (s - gap).cast("long"),
        "test_lo": s.cast("long"),
        "test_hi": (s + test_size).cast("long"),
    }


def has_folds(n: Column, k: Column, test_size: Column, gap: Column) -> Column:
    """True when a series of n rows is long enough for k folds."""
    return (n - gap - k * test_size) > 0


def fold_role(position: Column, bounds: dict[str, Column]) -> Column:
    return (
        F.when((position >= bounds["train_lo"]) & (position < bounds["train_hi"]), "train")
        .when((position >= bounds["test_lo"]) & (position < bounds["test_hi"]), "test")
    )


def expanding_folds(
    positioned: DataFrame,
    position: str,
    n: str,
    k: str,
    test_size: str,
    gap: str,
) -> DataFrame:
    """One row per input row and fold it belongs to, with ``fold`` and ``role``.

    Input rows carry their zero-based position, the series row count ``n`` and
    the fold parameters as columns. Gap rows belong to no fold; series that are
    too short give no rows.
    """
    p = F.col(position)
    src = positioned.filter(has_folds(F.col(n), F.col(k), F.col(test_size), F.col(gap)))
    src = src.withColumn("fold", F.explode(F.sequence(F.lit(0), F.col(k) - 1)))
    b = fold_bounds(F.col(n), F.col(k), F.col(test_size), F.col(gap), F.col("fold"))
    return src.withColumn("role", fold_role(p, b)).filter(F.col("role").isNotNull())


def test_fold_of(position: Column, n: Column, k: Column, test_size: Column) -> Column:
    """The fold whose test range holds a position (test ranges are consecutive
    and disjoint), or NULL. Avoids replicating rows once per fold."""
    first = n - k * test_size
    return F.when(position >= first, F.floor((position - first) / test_size).cast("int"))


def fold_ranges(series_params: DataFrame, keys: Sequence[str], n: str, k: str, test_size: str, gap: str) -> DataFrame:
    """Per series, fold and role: the half-open position range [lo, hi)."""
    src = series_params.filter(has_folds(F.col(n), F.col(k), F.col(test_size), F.col(gap)))
    src = src.withColumn("fold", F.explode(F.sequence(F.lit(0), F.col(k) - 1)))
    b = fold_bounds(F.col(n), F.col(k), F.col(test_size), F.col(gap), F.col("fold"))
    roles = F.array(
        F.struct(F.lit("train").alias("role"), b["train_lo"].alias("lo"), b["train_hi"].alias("hi")),
        F.struct(F.lit("test").alias("role"), b["test_lo"].alias("lo"), b["test_hi"].alias("hi")),
    )
    out = src.select(*keys, F.col("fold").cast("int"), F.explode(roles).alias("r"))
    return out.select(*keys, "fold", "r.role", "r.lo", "r.hi").filter(F.col("hi") > F.col("lo"))
