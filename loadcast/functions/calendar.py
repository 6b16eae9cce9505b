"""Calendar features of a wall-clock timestamp.

All fields are read from a ``TIMESTAMP_NTZ`` value, so they never depend on the
session time zone. The day of week counts Monday as 0 (``weekday``, not
``dayofweek``), and the week is the ISO-8601 week paired with the calendar
year: 2016-01-01 is week 53 of 2016.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight calendar features, in the order the feature tables list them.
CALENDAR_FEATURES = (
    "hour",
    "dayofweek",
    "quarter",
    "month",
    "year",
    "dayofyear",
    "dayofmonth",
    "weekofyear",
)

# The six calendar features the calendar and yearly-lag models train on.
MODEL_CALENDAR_FEATURES = ("hour", "dayofweek", "quarter", "month", "year", "dayofyear")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Expressions for every calendar feature of ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour": F.hour(t),
        "dayofweek": F.weekday(t),
        "quarter": F.quarter(t),
        "month": F.month(t),
        "year": F.year(t),
        "dayofyear": F.dayofyear(t),
        "dayofmonth": F.dayofmonth(t),
        "weekofyear": F.weekofyear(t),
    }


def with_calendar(
    df: DataFrame, ts: str = "reading_ts", names: Sequence[str] = CALENDAR_FEATURES
) -> DataFrame:
    """Add (or overwrite) calendar feature columns; applying it twice is harmless."""
    cols = calendar_columns(ts)
    return df.withColumns({n: cols[n].cast("int") for n in names})
