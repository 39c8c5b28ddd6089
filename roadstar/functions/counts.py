"""Expressions over count rows: vehicle sums and count times."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.schemas import HGV_COLUMNS, MOTOR_COLUMNS, VEHICLE_COLUMNS

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def null_skipping_sum(columns: list[str]) -> Column:
    """Row-wise sum of ``columns`` as bigint, NULLs counted as 0."""
    return reduce(add, [F.coalesce(F.col(c).cast("bigint"), F.lit(0)) for c in columns])


def strict_sum(columns: list[str]) -> Column:
    """Row-wise sum of ``columns`` as bigint; NULL if any part is NULL."""
    return reduce(add, [F.col(c).cast("bigint") for c in columns])


def vehicles() -> Column:
    """Vehicles of a count row: the eleven class counts, NULLs skipped."""
    return null_skipping_sum(VEHICLE_COLUMNS)


def hgvs() -> Column:
    return null_skipping_sum(HGV_COLUMNS)


def motor_vehicles() -> Column:
    return null_skipping_sum(MOTOR_COLUMNS)


def count_day(count_date: str = "count_date") -> Column:
    """The ``yyyy-MM-dd`` day in the first ten characters of ``count_date``.

    NULL when the text is NULL or not a valid date (``2015-02-31`` is not).  A cast reads
    dates in half the time of a format, but takes other forms too, so the form is checked first.
    """
    day = F.substring(F.col(count_date), 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))


def day_time(day: Column, hour: Column) -> Column:
    """Epoch seconds of ``day`` at 00:00 UTC plus ``hour`` hours.

    Plain arithmetic on the day number, so hour 24 rolls into the next day and
    the result does not depend on the session time zone.
    """
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour.cast("bigint") * SECONDS_PER_HOUR


def count_time(count_date: str = "count_date", hour: str = "hour") -> Column:
    """Count time of a row in epoch seconds, NULL if date or hour is unusable."""
    return day_time(count_day(count_date), F.col(hour))


def utc_date(epoch_seconds: Column) -> Column:
    """Calendar date of an epoch second in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def sunday_zero_weekday(date: Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return F.dayofweek(date) - 1
