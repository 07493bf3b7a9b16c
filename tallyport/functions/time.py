"""Timestamp parsing and bucketing. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from tallyport.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The export timestamp format is yyyy-MM-dd'T'HH:mm:ssZ, e.g. 2024-12-31T22:05:09-0300.
_STRICT_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}\z"
_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?([+-]\d\d):?(\d\d)\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp string in the export format, returning null for any other input.

    The regex validates the format and the cast rejects invalid dates, times and offsets. This is
    faster than parsing with a format string and is not affected by the legacy parser setting.
    """
    text = as_column(text)
    return when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in the export format, in UTC, preserving fractional seconds."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return concat(translate(utc_string, " ", "T"), lit("+0000"))


def parse_timestamp_lenient(text: Column | str) -> Column:
    """Parse a timestamp string, allowing unambiguous format deviations; null if unparseable.

    Accepts surrounding spaces, a space in place of ``T``, fractional seconds (truncated), ``Z``
    and a colon in the offset. A timestamp without an offset is ambiguous and returns null.
    """
    with_offset = regexp_replace(trim(text), r"Z\z", "+0000")
    return parse_timestamp(
        regexp_replace(with_offset, _LENIENT_TIMESTAMP_PATTERN, "$1T$2$3$4")
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (SECONDS_PER_HOUR * 1e6)
