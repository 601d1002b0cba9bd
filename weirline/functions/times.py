"""Date and time expressions.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Nothing here depends on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    timestamp_seconds,
    unix_micros,
    weekday,
)

from weirline.functions.forms import as_datetime

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with the other timestamps here."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: date | datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (time - timestamp_ntz_literal(EPOCH)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, with both truncated to whole seconds."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 3600


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional number of minutes from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def to_zoned_timestamp(time: Column) -> Column:
    """Convert to a time-zone-aware timestamp with second precision. Watermarks only accept this type."""
    return timestamp_seconds(epoch_seconds(time))


def from_zoned_timestamp(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )


def at_time_of_day(day: Column, time_of_day: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` string into a timestamp, returning null if the time is invalid."""
    return as_datetime(concat(day.cast("string"), lit(" "), time_of_day))


def in_time_range(time: Column, start: date, end: date) -> Column:
    """Build a ``start <= time < end`` predicate that can be pushed down to Parquet and databases."""
    return (time >= timestamp_ntz_literal(start)) & (time < timestamp_ntz_literal(end))


def on_day(time: Column, day: date) -> Column:
    """Return whether ``time`` falls on ``day``."""
    return in_time_range(time, day, day + timedelta(days=1))


def in_month(time: Column, year: int, month: int) -> Column:
    """Return whether ``time`` falls in the given calendar month."""
    return in_time_range(
        time, date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
    )


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5
