"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

Intervals added to a timestamp without zone are plain calendar arithmetic, so a
daylight-saving change never shifts them. Steps are expressed in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Step length of each series resolution, in seconds.
RESOLUTION_SECONDS = {"hourly": HOUR_SECONDS, "daily": DAY_SECONDS}


def step_seconds(resolution: str | Column) -> Column:
    """Seconds per step for a resolution column ('hourly' or 'daily')."""
    r = F.col(resolution) if isinstance(resolution, str) else resolution
    expr = None
    for name, secs in RESOLUTION_SECONDS.items():
        expr = (F.when(r == name, F.lit(secs)) if expr is None else expr.when(r == name, F.lit(secs)))
    return expr.cast("long")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a wall-clock timestamp.

    Built from the calendar date and the clock fields, which are read from a
    timestamp without zone as is; differences of timestamps would pass through
    the session zone and shift times inside a daylight-saving gap.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(t)).cast("long") * DAY_SECONDS
        + F.hour(t) * HOUR_SECONDS
        + F.minute(t) * 60
        + F.second(t)
    )


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, as an
    exact DECIMAL(38,0), zone free."""
    t = F.col(ts) if isinstance(ts, str) else ts
    whole = (epoch_seconds(t) - F.second(t)).cast("decimal(38,0)") * 1000000
    return whole + (F.date_part(F.lit("SECOND"), t) * 1000000).cast("decimal(38,0)")


def order_key(ts: str | Column, tiebreak: str | Column) -> Column:
    """One DECIMAL(38,0) that orders rows by (ts, tiebreak) for non-negative
    64-bit ``tiebreak`` values: microseconds * 10^19 + tiebreak.

    A fixed-width key lets ``max_by`` run as a hash aggregation with map-side
    partial aggregation, instead of sorting on a struct.
    """
    b = F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak
    shift = F.lit("10000000000000000000").cast("decimal(38,0)")
    return epoch_micros(ts) * shift + b.cast("decimal(38,0)")


def plus_seconds(ts: str | Column, seconds: Column | int) -> Column:
    """Wall-clock timestamp moved by a number of seconds."""
    t = F.col(ts) if isinstance(ts, str) else ts
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return t + F.make_dt_interval(secs=s.cast("decimal(18,6)"))


def to_utc(ts: str, zone: str) -> Column:
    """UTC time of a wall-clock time in the zone that column ``zone`` names: the
    earlier one where the clock shows the time twice, NULL where it skips it."""
    utc = F.convert_timezone(F.col(zone), F.lit("UTC"), F.col(ts))
    return F.when(F.convert_timezone(F.lit("UTC"), F.col(zone), utc) == F.col(ts), utc)


def minus_days(ts: str | Column, days: int) -> Column:
    """Wall-clock timestamp ``days`` earlier: same clock time, and for multiples
    of 7, the same weekday."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return t - F.make_dt_interval(days=F.lit(days))


def epoch_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the timestamp's calendar date, zone free."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(t))
