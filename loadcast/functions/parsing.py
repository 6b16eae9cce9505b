"""Tolerant, zone-free parsing of date and time text.

Parsing goes through ``try_to_date`` and ``try_make_timestamp_ntz`` so that
invalid text gives NULL instead of failing the job, and no session time zone
is consulted (a zoned parser would move times that fall in a daylight-saving
gap).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of a cutoff date, tried in this order:
# ISO date, ISO date and time, month-first date, day-month-abbreviation-year.
CUTOFF_DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "dd-MMM-yyyy")

_ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
_MONTH_FIRST_DATETIME = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})$"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def iso_datetime(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as TIMESTAMP_NTZ, NULL when not a valid time.

    One regular expression checks the shape; fields are then cut by position.
    """
    ts = F.try_make_timestamp_ntz(
        _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
        _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2),
    )
    return F.when(text.rlike(_ISO_DATETIME), ts)


def month_first_datetime(text: Column) -> Column:
    """'MM-dd-yyyy HH:mm' as TIMESTAMP_NTZ, NULL when not a valid time."""
    ts = F.try_make_timestamp_ntz(
        _part(text, 7, 4), _part(text, 1, 2), _part(text, 4, 2),
        _part(text, 12, 2), _part(text, 15, 2), F.lit(0),
    )
    return F.when(text.rlike(_MONTH_FIRST_DATETIME), ts)


def reading_time(text: Column) -> Column:
    """A CSV export time stamp in either accepted spelling."""
    return F.coalesce(iso_datetime(text), month_first_datetime(text))


def cutoff_time(text: Column) -> Column:
    """A cutoff given as text: trimmed, then 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss',
    'MM-dd-yyyy' or 'dd-MMM-yyyy' (month abbreviation in any case). Dates mean
    midnight. NULL for blank or unparseable text."""
    t = F.trim(text)
    dates = [F.try_to_date(t, fmt) for fmt in CUTOFF_DATE_FORMATS]
    # try_to_date accepts a prefix-free exact match only; guard the shapes so a
    # date-time string is never read as a bare date.
    date_ts = F.when(
        t.rlike(r"^(\d{4}-\d{2}-\d{2}|\d{2}-\d{2}-\d{4}|\d{2}-[A-Za-z]{3}-\d{4})$"),
        F.coalesce(*dates).cast("timestamp_ntz"),
    )
    return F.coalesce(date_ts, iso_datetime(t))
