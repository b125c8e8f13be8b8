"""Arithmetic on `timestamp_ntz` values. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp stored rows."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null for invalid input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds from `start` to `end`, with microsecond precision.

    `timestamp_diff` would convert through the session time zone and shift values in a DST gap.
    """
    return (end - start).cast("decimal(18,6)").cast("double")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the 24-hour days from `start` to `end`, floored so that -1 second gives -1."""
    return F.floor((end - start).cast("bigint") / 86400).cast("int")


def rounded_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, rounded half away from zero."""
    hours = (end - start).cast("bigint") / 3600
    return (hours + F.signum(hours) / 2).cast("int")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def ntz_to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp`, the type that streaming watermarks require."""
    epoch_seconds = (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return F.timestamp_seconds(epoch_seconds)


def instant_to_ntz_sql(instant: str) -> str:
    """Build SQL converting an instant to a UTC `timestamp_ntz`, exact even in a DST overlap."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
