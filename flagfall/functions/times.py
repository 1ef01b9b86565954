"""Date, duration and time window expressions for wall-clock (`timestamp_ntz`) timestamps.

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone, which
shifts these timestamps during DST transitions. The helpers here avoid that conversion.
"""

from calendar import SATURDAY
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.schema import DROPOFF_TIME, PICKUP_TIME

HOUR_SECONDS = 3600


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return F.col(PICKUP_TIME).cast("date")


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= int(SATURDAY)


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def picked_up_between(start_date: date, end_date: date) -> Column:
    """Check whether the pickup is on or after `start_date` and before `end_date`.

    A range filter on the raw column is pushed down to the Parquet scan; one on its date may not be.
    """
    pickup = F.col(PICKUP_TIME)
    return (pickup >= midnight(start_date)) & (pickup < midnight(end_date))


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first day of the month containing `day` and the first day of the next month."""
    return day.replace(day=1), date(day.year + day.month // 12, day.month % 12 + 1, 1)


def ends_after_start() -> Column:
    """Check whether the drop-off is strictly after the pickup."""
    return F.col(DROPOFF_TIME) > F.col(PICKUP_TIME)


def trip_seconds() -> Column:
    """Return the duration from pickup to drop-off, truncated to whole seconds."""
    return (F.col(DROPOFF_TIME) - F.col(PICKUP_TIME)).cast("bigint")


def interval_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, preserving the fractional part."""
    return interval.cast("decimal(18,6)").cast("double")


def slot_start(time_column: Column | str, window_seconds: int) -> Column:
    """Return the start of the tumbling window of `window_seconds` that contains the timestamp.

    As with any Spark time window, rows with a null timestamp are dropped.
    """
    return F.window(time_column, f"{window_seconds} seconds")["start"]
