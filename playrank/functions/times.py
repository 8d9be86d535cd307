"""Date and time expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, hour, lit, unix_date, weekday

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_hours(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(timestamp.cast("date")).cast("long") * 24 + hour(timestamp)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return (end - start).cast("decimal(20,6)").cast("double") / SECONDS_PER_DAY
