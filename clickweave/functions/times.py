"""Action time parsing and time arithmetic on zone-free timestamps.

The log writes times as ``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock in UTC
wall-clock time. Only that exact shape names a time: fractional seconds, an
unpadded hour, a ``T`` separator, empty text and impossible calendar values
give null. Parsed values are ``timestamp_ntz``, so no session time zone can
shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Digits in the exact positions of yyyy-MM-dd HH:mm:ss, seconds 00 to 59.
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_action_time(text: Column) -> Column:
    """The ``timestamp_ntz`` a log time string names, or null.

    The shape check runs first; the calendar check (month 1-12, a real day,
    hour 0-23, minute 0-59) is ``try_make_timestamp_ntz`` on the digit groups.
    """
    return F.when(
        text.rlike(ACTION_TIME_SHAPE),
        F.try_make_timestamp_ntz(
            _part(text, 1, 4),
            _part(text, 6, 2),
            _part(text, 9, 2),
            _part(text, 12, 2),
            _part(text, 15, 2),
            _part(text, 18, 2),
        ),
    )


def epoch_millis(ts_ntz: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00, reading the wall-clock value as UTC."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts_ntz)


def ntz_from_instant(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``; no
    session time zone takes part."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def epoch_micros(ts_ntz: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), ts_ntz)


def floor_seconds(micros: Column) -> Column:
    """Whole seconds in a microsecond count, rounded down (also below zero)."""
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; both are whole-second values."""
    return F.timestamp_diff("SECOND", start, end)


def hour_start(ts_ntz: Column) -> Column:
    """The hour-aligned ``timestamp_ntz`` holding ``ts_ntz``."""
    return F.window(ts_ntz, "1 hour").start


def date_hour_label(ts_ntz: Column) -> Column:
    """``yyyy-MM-dd HH`` on a 24-hour clock."""
    return F.date_format(ts_ntz, "yyyy-MM-dd HH")
