"""Time expressions.

Feed times are wall-clock text with an offset that is not a real zone, so the offset is
cut off, never applied, and every result is a zone-free ``TIMESTAMP_NTZ`` or ``DATE``.
Nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
BUSINESS_OFFSET = dt.timedelta(hours=9)  # business days are those of Seoul, which has no daylight saving


def wall_clock(c: Column) -> Column:
    """First 19 characters of ISO text as wall-clock time; NULL when unparseable."""
    return F.substring(c, 1, 19).try_cast("timestamp_ntz")


def iso_day(c: Column) -> Column:
    """First 10 characters of ISO text (the yyyy-MM-dd date)."""
    return F.substring(c, 1, 10)


def time_text(c: Column) -> Column:
    """Time of day of a wall-clock timestamp as HH:mm:ss text.

    Taken from the timestamp's own text, not through ``date_format``, which would pass
    through the session zone and shift times that fall in a daylight-saving gap.
    """
    return F.substring(c.cast("string"), 12, 8)


def day_text(c: Column) -> Column:
    """Date of a wall-clock timestamp as yyyy-MM-dd text, independent of the session zone."""
    return c.cast("date").cast("string")


def epoch_day(c: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def business_day(run_ts: Column) -> Column:
    """The business day of a UTC wall-clock timestamp: its calendar date in Seoul."""
    return F.to_date(run_ts + F.lit(BUSINESS_OFFSET))


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_bounds(day: str | dt.date) -> tuple[Column, Column]:
    """[start, end) of a calendar day as TIMESTAMP_NTZ literals."""
    d = _as_date(day)
    nxt = d + dt.timedelta(days=1)
    return (F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz"),
            F.lit(f"{nxt.isoformat()} 00:00:00").cast("timestamp_ntz"))


def on_day(c: Column, day: str | dt.date) -> Column:
    """True when timestamp ``c`` falls on ``day``.

    Written as a range on the column itself rather than ``to_date(c) = day``, so that
    the comparison is pushed into the scan as a data filter.
    """
    lo, hi = day_bounds(day)
    return (c >= lo) & (c < hi)
