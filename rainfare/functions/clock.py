"""Wall-clock date and time arithmetic that is independent of the session time zone.

``unix_timestamp``, ``timestampdiff`` and ``date_trunc`` interpret ``TIMESTAMP_NTZ`` values in the
session time zone, which shifts trips around DST transitions. These helpers avoid those functions.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfare.schemas import DROPOFF, PICKUP

SUNDAY, SATURDAY = 1, 7


def date_literal(day: dt.date) -> Column:
    """Convert a Python date to a literal date column."""
    return F.lit(day.isoformat()).cast("date")


def to_whole_seconds(time_col: str) -> Column:
    """Return the seconds elapsed since 0001-01-01, truncating fractional seconds."""
    return (F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )


def duration_seconds() -> Column:
    """Return dropoff minus pickup time, each truncated to seconds. The result may be negative."""
    return to_whole_seconds(DROPOFF) - to_whole_seconds(PICKUP)


def duration_minutes() -> Column:
    """Return the trip duration in minutes."""
    return duration_seconds() / 60


def pickup_date() -> Column:
    """Return the calendar date of the pickup, aliased as ``pickup_date``."""
    return F.to_date(PICKUP).alias("pickup_date")


def pickup_hour() -> Column:
    """Return the hour of the pickup (0 to 23), aliased as ``pickup_hour``."""
    return F.hour(PICKUP).alias("pickup_hour")


def day_start(time_col: str) -> Column:
    """Truncate a date or timestamp to midnight, as a ``TIMESTAMP_NTZ``."""
    return F.to_date(time_col).cast("timestamp_ntz")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time_col), "month")


def is_weekend(day_of_week: Column) -> Column:
    """Check whether a day of the week (1 = Sunday, 7 = Saturday) falls on the weekend."""
    return day_of_week.isin(SUNDAY, SATURDAY)


def dates_between(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )
