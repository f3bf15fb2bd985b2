"""Date and time expressions. Timestamps are `timestamp_ntz` in UTC, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_format,
    dayofmonth,
    lit,
    make_date,
    month,
    rtrim,
    substring,
    to_date,
    unix_timestamp,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Date range covered by the calendar dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# A timestamp string is a date, optionally followed by a time with optional fractional seconds and UTC offset.
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_TIMESTAMP_PATTERN = rf"^ *{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *\z"
_OFFSET_TIMESTAMP_PATTERN = rf"^ *{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d *\z"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would interpret the value in the system time zone."""
    return lit(None if timestamp is None else timestamp.isoformat()).cast(
        "timestamp_ntz"
    )


def date_literal(day: date) -> Column:
    """Build a date literal. A plain `lit` fails on dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp. Unsupported formats and invalid timestamps return null.

    A cast alone would accept partial values such as `2024` and would discard the offset.
    """
    text = _to_column(text)
    parsed_ts = text.try_cast("timestamp_ntz")
    utc_ts = convert_timezone(substring(rtrim(text), -6, 6), lit("UTC"), parsed_ts)
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), parsed_ts).when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), utc_ts
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, truncating each timestamp to whole seconds first."""
    return unix_timestamp(end) - unix_timestamp(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional hours, without rounding."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in days, rounded half away from zero to two decimal places."""
    # Round in hundredths of a day so that ties end in .5, which a double represents exactly.
    return F.round(seconds_between(start, end) / (SECONDS_PER_DAY // 100)) / 100


def date_key(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd key."""
    day = to_date(timestamp)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def in_calendar(key: Column | str = "date_key", since: date = CALENDAR_START) -> Column:
    """Check that a yyyyMMdd key is in the calendar range, on or after `since`. Supports Parquet predicate pushdown."""
    min_key, max_key = (
        int(f"{day:%Y%m%d}") for day in (max(since, CALENDAR_START), CALENDAR_END)
    )
    return _to_column(key).between(min_key, max_key)


def date_from_key(key: Column | str = "date_key") -> Column:
    """Convert a yyyyMMdd key to a date, or null if it is outside the calendar dimension's range."""
    key_col = _to_column(key)
    day = make_date(
        (key_col / 10_000).cast("int"), (key_col / 100).cast("int") % 100, key_col % 100
    )
    return when(in_calendar(key_col), day)


def day_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return date_format(day, "EEEE")


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
