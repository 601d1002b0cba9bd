"""Strict parsers for integer, numeric and timestamp strings.

Spark's casts are lenient: they trim whitespace and accept exponents, ``NaN`` and partial dates.
Each parser here accepts a single format and returns null for any other input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, octet_length, regexp_replace, substring, when

INTEGER = r"-?[0-9]{1,18}"
NUMBER = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIME_OF_DAY = rf"{HOURS_MINUTES}:[0-5][0-9]"
ZONE = rf"(?:Z| UTC|[+-]{HOURS_MINUTES})"
TIMESTAMP = rf"{DATE}(?:[ T]{TIME_OF_DAY}(?:\.[0-9]{{1,6}})?{ZONE}?)?"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def as_integer(text: Column) -> Column:
    """Parse an optional minus sign and up to 18 digits as a bigint."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def as_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number in plain decimal notation. A decimal ``data_type`` rounds half away from zero."""
    return when(matches(text, NUMBER), text.try_cast(data_type))


def as_datetime(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(matches(text, f"{DATE} {TIME_OF_DAY}"), text.try_cast("timestamp_ntz"))


def as_time(text: Column) -> Column:
    """Parse a date with optional time, fractional seconds and time zone as a UTC ``timestamp_ntz``."""
    local_ts = regexp_replace(text, rf"{ZONE}\z", "").try_cast("timestamp_ntz")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    utc_ts = (
        when(
            octet_length(text) <= len("yyyy-MM-dd HH:mm:ss"),
            text.try_cast("timestamp_ntz"),
        )
        .when(substring(text, -6, 1).isin("+", "-"), local_ts - offset)
        .otherwise(local_ts)
    )
    return when(matches(text, TIMESTAMP), utc_ts)


PARSERS = {
    "integer": as_integer,
    "number": as_number,
    "time": as_time,
    "text": lambda text: text,
}
SPARK_TYPES = {
    "integer": "bigint",
    "number": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def parse_as(text: Column, format_name: str) -> Column:
    """Parse a string using the named format: ``integer``, ``number``, ``time`` or ``text``."""
    return PARSERS[format_name](text)


def matches_format(text: Column, format_name: str) -> Column:
    """Return whether a field matches the named format. Null is valid for every format except ``integer``."""
    if format_name == "integer":
        return text.isNotNull() & matches(text, INTEGER)
    if format_name == "number":
        return text.isNull() | matches(text, NUMBER)
    if format_name == "time":
        return text.isNull() | (
            matches(text, TIMESTAMP) & text.try_cast("date").isNotNull()
        )
    return lit(True)
