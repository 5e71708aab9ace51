"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `timestampdiff` and `date_format` convert these values through the session time zone,
which shifts those near a daylight saving transition. This module uses only subtraction and casts,
which are unaffected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, substring_index, weekday, when

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`; null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE}(?:[ T]{_TIME_OF_DAY})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return substring_index(time.cast("string"), ".", 1)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(19,6)")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / _SECONDS_PER_HOUR


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods, rounded down: 23:00 to 01:00 gives 0, and minus two hours gives -1."""
    return floor(elapsed_seconds(start, end) / _SECONDS_PER_DAY).cast("int")


def late_flag(delivered: Column, estimated: Column) -> Column:
    """Return whether delivery was strictly after the estimate; false if either is null."""
    return coalesce(delivered > estimated, lit(False))


def iso_weekday(time: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(time.cast("date")) + 1
