"""Calendar parts of UTC instants, independent of the session time zone.

Timestamps are instants. ``to_date`` and ``date_trunc`` follow the session
time zone, so these helpers derive UTC dates and hours from epoch
microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (null stays null)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_date(ts), "month")


def month_of(day: Column) -> Column:
    """The first day of the month of a date."""
    return F.trunc(day, "month")


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour of an instant, as a timestamp."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))
