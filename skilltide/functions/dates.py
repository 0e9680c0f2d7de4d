"""Timestamp and date helpers. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    datediff,
    expr,
    lit,
    replace,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_to_timestamp(text: Column) -> Column:
    """Parse integer Unix seconds as a timestamp; null if malformed or outside years 1 to 9999."""
    seconds = text.try_cast("bigint")
    is_integer = text.rlike(r"\A *[+-]?[0-9]+ *\z")
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(is_integer & in_range, timestamp_seconds(seconds))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_wall_time(timestamp).cast("date")


def iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    utc_string = _to_utc_wall_time(timestamp).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))


def minute_stamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM UTC`` for reports."""
    utc_string = _to_utc_wall_time(timestamp).cast("string")
    return concat(substring_index(utc_string, ":", 2), lit(" UTC"))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def week_end(day: Column) -> Column:
    """Return the Sunday of the week containing ``day``."""
    return date_add(week_start(day), 6)


def days_spanned(start_date: Column, end_date: Column) -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(end_date, start_date) + 1


def _to_utc_wall_time(timestamp: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)
