"""Strict date and time parsing in UTC, regardless of the session time zone.

Strings that do not fully match the expected format, or contain an invalid date or time, yield null.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    convert_timezone,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_millis,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and of 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_OFFSET = rf"(?:Z|[+-]{_HOUR}:{_MINUTE_OR_SECOND})"


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date."""
    return regexp_substr(text, lit(rf"\A{_DATE}\z")).try_cast("date")


def parse_clock_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm` timestamp with optional `:ss`."""
    matched = regexp_substr(
        text, lit(rf"\A{_DATE} {_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND})?\z")
    )
    return concat(rpad(matched, 19, ":00"), lit("Z")).try_cast("timestamp")


def parse_compact_time(text: Column) -> Column:
    """Parse a `yyyyMMddHHmm` timestamp with optional `ss`."""
    matched = regexp_substr(
        text, lit(rf"\A{_YEAR}\d{{4}}{_HOUR}(?:{_MINUTE_OR_SECOND}){{1,2}}\z")
    )
    formatted = regexp_replace(
        rpad(matched, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6Z"
    )
    return formatted.try_cast("timestamp")


def iso_to_epoch_ms(text: Column, honor_offset: bool = False) -> Column:
    """Convert an ISO date or datetime (with seconds) to epoch millis, dropping fractional seconds.

    By default the offset is ignored and the time is read as UTC, so local midnight keeps its date.
    """
    time_pattern = (
        rf"T{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.\d+)?{_OFFSET}?"
    )
    matched = regexp_substr(text, lit(rf"\A{_DATE}(?:{time_pattern})?\z"))
    offset = lit("Z")
    if honor_offset:
        offset = coalesce(regexp_substr(text, lit(rf"{_OFFSET}\z")), offset)
    return unix_millis(
        concat(rpad(matched, 19, "T00:00:00"), offset).try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def to_local_time(timestamp: Column, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in `zone`, as a `timestamp_ntz`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return substring_index(to_local_time(timestamp).cast("string"), ".", 1)


def truncate_to_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_local_time(timestamp).cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(truncate_to_day(timestamp), "month")


def elapsed(start: Column, end: Column, unit_seconds: int = 1) -> Column:
    """Return the whole units elapsed from `start` to `end`, rounded toward negative infinity."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    unit_micros = lit(unit_seconds * MICROS_PER_SECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
    )


def start_of_day(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of `day`."""
    return dt.datetime.combine(day, dt.time.min, dt.timezone.utc)


def parse_date_argument(day: dt.date | str) -> dt.date:
    """Parse a job's date argument, raising ValueError for strings that are not `yyyy-MM-dd`."""
    if isinstance(day, dt.date):
        return day
    parsed = dt.date.fromisoformat(day)
    if parsed.isoformat() != day:
        raise ValueError(f"{day!r} is not a yyyy-MM-dd date")
    return parsed
