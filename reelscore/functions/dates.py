"""Date expressions on epoch seconds, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of an SQL date.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_day(ts: Column) -> Column:
    """Return the days since 1970-01-01, rounded down so that second -1 maps to day -1."""
    return F.floor(ts / SECONDS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Return the UTC date, or null for a timestamp outside the years 1 to 9999."""
    day = F.when(ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_day(ts))
    return F.date_from_unix_date(day.cast("int"))


def utc_year(ts: Column) -> Column:
    """Return the UTC calendar year."""
    return F.year(utc_date(ts))


def utc_week_start(ts: Column) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_date(ts), "week")
