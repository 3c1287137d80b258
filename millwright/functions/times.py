"""Helpers for timezone-naive timestamps and the hourly calendar.

Loggers report wall-clock times. Spark's formatting, truncation and difference functions convert them through the
session time zone, which shifts times that fall in a daylight saving gap, so this module uses plain arithmetic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    dayofmonth,
    lit,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
)

from millwright.functions.columns import ColumnOrName, as_column
from millwright.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)

# Standard calendar range (end exclusive). Logger timestamps outside it come from clock resets.
CALENDAR_START = datetime(2020, 1, 1)
CALENDAR_END = datetime(2027, 1, 1)

# Feeds without timestamps get synthetic ones that start here and advance one step per row.
SYNTHETIC_CLOCK_START = datetime(2024, 1, 1)

# Inclusive hour ranges of the two day shifts.
MORNING_HOURS = (6, 13)
AFTERNOON_HOURS = (14, 21)

_LOGGER_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(_LOGGER_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def in_calendar(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp is within the standard calendar range."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(CALENDAR_START)) & (
        timestamp < timestamp_ntz_literal(CALENDAR_END)
    )


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a numeric yyyyMM key."""
    return F.year(timestamp).cast("long") * 100 + F.month(timestamp)


def time_key(timestamp: ColumnOrName) -> Column:
    """Return the hour as a numeric yyyyMMddHH key, using a 24-hour clock."""
    return (
        month_key(timestamp) * 10_000 + dayofmonth(timestamp) * 100 + F.hour(timestamp)
    )


def calendar_hour(key: ColumnOrName) -> Column:
    """Convert a yyyyMMddHH key to a timestamp, or null if it is invalid or outside the standard calendar."""
    key = as_column(key)
    year = integer_divide(key, 1_000_000)
    month = integer_divide(key, 10_000) % 100
    day = integer_divide(key, 100) % 100
    in_range = (key >= CALENDAR_START.year * 1_000_000) & (
        key < CALENDAR_END.year * 1_000_000
    )
    parts = [part.try_cast("int") for part in (year, month, day, key % 100)]
    return when(in_range, try_make_timestamp_ntz(*parts, lit(0), lit(0)))


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract the date, year, month, day and hour, keyed by calendar column name."""
    return {
        "calendar_date": as_column(timestamp).cast("date"),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": F.hour(timestamp),
    }


def shift_of(hour: ColumnOrName) -> Column:
    """Map an hour of the day to its work shift."""
    hour = as_column(hour)
    is_morning = hour.between(*MORNING_HOURS)
    is_afternoon = hour.between(*AFTERNOON_HOURS)
    return (
        when(is_morning, "Morning").when(is_afternoon, "Afternoon").otherwise("Night")
    )


def synthetic_timestamp(row_index: ColumnOrName, step: timedelta) -> Column:
    """Generate a timestamp from a zero-based row index, for feeds without timestamps."""
    seconds = as_column(row_index).cast("long") * int(step.total_seconds())
    return timestamp_add(
        "SECOND", seconds, timestamp_ntz_literal(SYNTHETIC_CLOCK_START)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_second(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp after the Unix epoch to whole epoch seconds."""
    return seconds_between(timestamp_ntz_literal(EPOCH), timestamp)


def ceil_epoch_second(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds, rounding up."""
    return ceil(
        (as_column(timestamp) - timestamp_ntz_literal(EPOCH)).cast("decimal(20,6)")
    ).cast("long")


def from_epoch_second(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``epoch_second``."""
    return timestamp_add("SECOND", as_column(seconds), timestamp_ntz_literal(EPOCH))
