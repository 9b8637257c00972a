"""Helpers for version timestamps, stored as TIMESTAMP_NTZ values in UTC.

These functions avoid casting to Spark's time-zone-aware timestamp type, as `date_trunc` and
`timestamp_diff` would, so results do not depend on the session time zone or its DST gaps.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    nullif,
    regexp_extract,
    regexp_substr,
    second,
    substring,
    unix_micros,
    when,
)

# A valid timestamp is an ISO date with an optional time of day, which may end in a UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,6}})?)?"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|{_TIME_PATTERN}))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
)


def parse_moment(text: Column | str) -> Column:
    """Parse a string such as `2024-03-05` or `2024-03-05T07:15+05:00` to UTC; null if invalid.

    Strings without an offset are treated as UTC. Whitespace is not trimmed and no other formats
    are inferred.
    """
    local_time = nullif(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit(""))
    suffix = substring(text, -6, 6)
    offset = when(suffix.like("+__:__") | suffix.like("-__:__"), suffix).otherwise(
        "00:00"
    )
    return local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )


def parse_date(text: Column | str) -> Column:
    """Parse a strict `YYYY-MM-DD` string to a date; null if invalid."""
    return regexp_substr(text, lit(rf"\A{_DATE_PATTERN}\z")).try_cast("date")


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal in UTC. Naive datetimes are treated as UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def current_timestamp_literal() -> Column:
    """Return the current time as a literal, so it stays constant when a query is re-evaluated."""
    return timestamp_literal(datetime.now(timezone.utc))


def to_utc_timestamp_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(ts)
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def floor_to_second(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    time_of_day = make_dt_interval(lit(0), hour(ts), minute(ts), second(ts))
    return ts.cast("date").cast("timestamp_ntz") + time_of_day


def floor_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, rounded down; negative if `end` is earlier."""
    return floor((end - start).cast("decimal(24,6)")).cast("bigint")
