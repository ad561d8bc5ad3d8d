"""RFC 3339 parsing and formatting, and UTC date arithmetic. Nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    upper,
    when,
    zeroifnull,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_RFC_3339 = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def from_micros(epoch_micros: int | None) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp literal. `None` gives a null timestamp."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. A naive datetime is treated as UTC."""
    return from_micros(to_micros(dt.replace(tzinfo=dt.tzinfo or timezone.utc) - EPOCH))


def parse_time(text: Column) -> Column:
    """Parse an RFC 3339 string as a timestamp truncated to microseconds. Other formats and invalid dates give null.

    A leap second is valid only at the end of a UTC day, and maps to that day's last microsecond.
    """
    return when(
        text.rlike(_RFC_3339),
        coalesce(upper(text).try_cast("timestamp_ltz"), _parse_time_fallback(text)),
    )


def format_time(timestamp: Column, precision: int) -> Column:
    """Format a timestamp as RFC 3339 in UTC, with fractional seconds truncated or padded to `precision` digits."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    text = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
    fraction = rpad(text.substr(21, 6), precision, "0")
    return concat(
        text.substr(1, 10), lit("T"), text.substr(12, 8), lit("."), fraction, lit("Z")
    )


def floor_time(timestamp: Column, window_size: timedelta | Column) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window. A Column `window_size` is in microseconds."""
    window_micros = (
        lit(to_micros(window_size))
        if isinstance(window_size, timedelta)
        else window_size
    )
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, window_micros))


def later(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp. Adding an interval would count its days in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def _parse_time_fallback(text: Column) -> Column:
    """Parse valid timestamps that Spark's cast rejects: those with a leap second, or an offset beyond 18 hours."""
    text_as_utc = regexp_replace(upper(text), r"(?:Z|[+-]\d\d:\d\d)\z", "Z")
    local_time = regexp_replace(text_as_utc, r":60(?:\.\d+)?Z", ":59.999999Z").try_cast(
        "timestamp_ltz"
    )
    offset_minutes = (
        regexp_extract(text, r"[+-]\d\d:\d\d\z", 0)
        .try_cast("interval hour to minute")
        .cast("bigint")
    )
    epoch_micros = unix_micros(local_time) - zeroifnull(offset_minutes) * to_micros(
        MINUTE
    )
    return when(
        (text.substr(18, 2) != "60") | ((epoch_micros + 1) % to_micros(DAY) == 0),
        timestamp_micros(epoch_micros),
    )
