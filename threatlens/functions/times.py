"""Parse timestamps and extract their UTC year, date and hour.

Results are independent of the session time zone and ANSI mode. Unparseable strings return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    pmod,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
    year,
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_LOCAL_TIME_PATTERN = rf"\A *{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d+)?)? *\z"
_ZONED_TIME_PATTERN = (
    rf"\A *{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?{_ZONE_PATTERN} *\z"
)
_FEED_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"


def usable_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with optional time, fractional seconds and zone (default UTC).

    Spark's cast also accepts a bare year or time of day, so the format is validated first.
    """
    trimmed = trim(text)
    utc_text = concat(trimmed, when(length(trimmed) == 10, "T00:00:00Z").otherwise("Z"))
    zoned_text = when(text.rlike(_LOCAL_TIME_PATTERN), utc_text).when(
        text.rlike(_ZONED_TIME_PATTERN), trimmed
    )
    return zoned_text.try_cast("timestamp")


def event_year(text: Column) -> Column:
    """Return the UTC year of :func:`usable_time`. Strings without a zone skip the expensive zone lookup."""
    local_year = year(text.try_cast("timestamp_ntz"))
    zoned_year = utc_year(text.try_cast("timestamp"))
    return when(text.rlike(_LOCAL_TIME_PATTERN), local_year).when(
        text.rlike(_ZONED_TIME_PATTERN), zoned_year
    )


def feed_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, the live feed's only timestamp format, as UTC."""
    return when(text.rlike(_FEED_TIME_PATTERN), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def truncate_to_second(timestamp: Column) -> Column:
    """Drop fractional seconds from the timestamp."""
    return timestamp_seconds(unix_seconds(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, 3600))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year."""
    return year(utc_day(timestamp))


def format_utc_time(timestamp: Column) -> Column:
    """Format the UTC time of day as ``HH:mm:ss``."""
    seconds = pmod(unix_seconds(timestamp), 86400)
    formatted = format_string(
        "%02d:%02d:%02d", floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    )
    return when(timestamp.isNotNull(), formatted)
