"""Publication timestamp helpers. Days and months are UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from platesift.functions.arithmetic import floored_quotient, truncated_quotient

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Feed format for publishedAt: fractional seconds and Z are required, zero-padding is optional.
_FEED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\.\d{1,6}[Zz]\z"
)

# Other unambiguous formats: a date only, or a timestamp with Z or a UTC offset.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
    r"(Z|[+-](0\d|1[0-3]):[0-5]\d|[+-]14:00)\z"
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def instant(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit((timestamp - _EPOCH) // timedelta(microseconds=1)))


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def parse_feed_timestamp(published_at: Column) -> Column:
    """Parse a timestamp in the feed format, returning null for an invalid date or time."""
    with_upper_t = F.replace(published_at, F.lit("t"), F.lit("T"))
    return F.replace(with_upper_t, F.lit("z"), F.lit("Z")).try_cast("timestamp")


def is_feed_timestamp(published_at: Column) -> Column:
    """Check whether a string is a valid timestamp in the feed format."""
    return (
        published_at.rlike(_FEED_TIMESTAMP_PATTERN)
        & parse_feed_timestamp(published_at).isNotNull()
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date (as midnight UTC) or zoned timestamp, returning null otherwise."""
    return (
        F.when(text.rlike(_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text)
        .try_cast("timestamp")
    )


def format_feed_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the feed format, with six fractional digits."""
    micros = F.unix_micros(timestamp)
    time_parts = [
        truncated_quotient(F.pmod(micros, F.lit(modulus)), F.lit(unit))
        for modulus, unit in (
            (DAY, HOUR),
            (HOUR, MINUTE),
            (MINUTE, SECOND),
            (SECOND, 1),
        )
    ]
    time_of_day = F.format_string("T%02d:%02d:%02d.%06dZ", *time_parts)
    return F.concat(utc_day(timestamp).cast("string"), time_of_day)


def age_days(published_ts: Column, now: Column) -> Column:
    """Count full 24-hour periods from ``published_ts`` to ``now``; negative for future dates."""
    return truncated_quotient(
        F.unix_micros(now) - F.unix_micros(published_ts), F.lit(DAY)
    )


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        floored_quotient(F.unix_micros(timestamp), DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
