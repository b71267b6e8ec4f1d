"""Wall-clock time arithmetic on `timestamp_ntz`.

`date_trunc`, `date_format` and `timestamp_diff` convert their input through the session time zone, which shifts
timestamps that fall in a DST gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    concat,
    convert_timezone,
    dayofmonth,
    floor,
    hour,
    lit,
    pmod,
    sequence,
    substring_index,
    timestamp_add,
    transform,
    try_reflect,
    weekday,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

_EPOCH = datetime(1970, 1, 1)
_DATETIME_PREFIX_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d"
_CALENDAR_PARTS = {"year": F.year, "month": F.month, "day": dayofmonth, "hour": hour}


def time_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Plain `lit` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_ride_time(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` with 1 to 9 optional fractional digits, truncated to microseconds.

    Returns null for any other format or an invalid date or time.
    """
    return when(
        text.rlike(_DATETIME_PREFIX_PATTERN + r":\d\d(?:\.\d{1,9})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_minute(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm`. Returns null for any other format or an invalid date or time."""
    return when(
        text.rlike(_DATETIME_PREFIX_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    )


def pad_fraction(text: Column) -> Column:
    """Append `.000000` to timestamp strings without fractional seconds, for consumers that need a single format."""
    return when(text.contains("."), text).otherwise(concat(text, lit(".000000")))


def format_to_second(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return substring_index(time.cast("string"), ".", 1)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC wall-clock timestamp."""
    return timestamp_add("SECOND", seconds, time_literal(_EPOCH))


def to_epoch(time: Column) -> Column:
    """Convert a wall-clock timestamp to whole seconds since 1970-01-01 00:00."""
    return (time - time_literal(_EPOCH)).cast("long")


def floor_to_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock duration from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed wall-clock duration from `start` to `end` in fractional minutes."""
    return seconds_between(start, end) / 60


def calendar_parts(
    time: Column, parts: Sequence[str] = tuple(_CALENDAR_PARTS), prefix: str = ""
) -> dict[str, Column]:
    """Extract the year, month, day and hour of a timestamp, or a subset of them, as columns for `withColumns`."""
    return {prefix + part: _CALENDAR_PARTS[part](time) for part in parts}


def is_weekend(time: Column) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(time) >= 5


def to_month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def from_month_index(month_index: Column) -> dict[str, Column]:
    """Invert `to_month_index`, returning `year` and `month` columns for `withColumns`."""
    return {
        "year": floor(month_index / 12).cast("int"),
        "month": (pmod(month_index, lit(12)) + 1).cast("int"),
    }


def grid_slots(start: Column, end: Column, step: Column) -> Column:
    """Count the grid slots from `start` (inclusive) to `end` (exclusive), in epoch seconds, spaced by `step`.

    Returns null if a bound is null or the step is not positive. Decimal arithmetic avoids overflow on extreme bounds.
    """
    span = end.cast("decimal(20,0)") - start.cast("decimal(20,0)")
    n_slots = when(span <= 0, 0).otherwise(ceil(span / step).try_cast("long"))
    return when(step > 0, n_slots)


def grid_time(start: Column, step: Column, slot: Column) -> Column:
    """Return the UTC timestamp of a zero-based grid slot."""
    return from_epoch(start + slot.cast("long") * step)


def time_grid(start: Column, end: Column, step: Column) -> Column:
    """Return a grid's UTC timestamps as an array: empty if `end` <= `start`, null if `grid_slots` is null."""
    n_slots = grid_slots(start, end, step)
    timestamps = transform(
        sequence(lit(0), n_slots - 1), lambda slot: grid_time(start, step, slot)
    )
    return when(n_slots > 0, timestamps).when(n_slots == 0, array())


def valid_timezone_or_null(zone: Column) -> Column:
    """Return the time zone ID if the JVM recognizes it, else null. Converting with an unknown zone would raise."""
    return try_reflect(lit("java.time.ZoneId"), lit("of"), zone)


def local_to_utc(time: Column, zone: Column) -> Column:
    """Convert a local timestamp to UTC. Times in a DST overlap or gap use the offset before the transition."""
    return convert_timezone(zone, lit("UTC"), time)


def utc_to_local(time: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    return convert_timezone(lit("UTC"), zone, time)
