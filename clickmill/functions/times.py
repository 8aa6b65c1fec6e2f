"""Timestamp parsing and calendar helpers. All take column names and use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators by 1-based position in the only accepted format, "2019-10-01 14:51:49 UTC".
_SEPARATORS = {5: "-", 8: "-", 11: " ", 14: ":", 17: ":", 20: " UTC"}
_CLOCK_LENGTH, _LENGTH = 19, 23

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def event_timestamp(column: str = "event_time") -> Column:
    """Parse an event time string as a timestamp, returning null for an invalid format, date or time.

    Nearly every job runs this on every row, and a cast is several times faster than pattern-based parsing.
    The cast validates the digits and the date but also accepts looser formats and year 0. Checking
    the separators and both ends of the datetime portion rejects those cases.
    """
    bytes_sql = f"binary({column})"
    format_checks = [
        f"octet_length({column}) = {_LENGTH} AND {column} >= '0001'",
        f"substr({bytes_sql}, {_CLOCK_LENGTH}, 1) >= binary('0') AND substr({bytes_sql}, {_CLOCK_LENGTH}, 1) <= binary('9')",
        *[
            f"substr({bytes_sql}, {pos}, {len(sep)}) = binary('{sep}')"
            for pos, sep in _SEPARATORS.items()
        ],
    ]
    cast_sql = (
        f"try_cast(string(substr({bytes_sql}, 1, {_CLOCK_LENGTH})) AS timestamp_ntz)"
    )
    return F.expr(
        f"timestamp_seconds(unix_timestamp(if({' AND '.join(format_checks)}, {cast_sql}, NULL)))"
    )


def utc_date(ts_column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_column}) / {_SECONDS_PER_DAY})))"
    )


def hour_of_day(ts_column: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(
        f"int(pmod(unix_seconds({ts_column}), {_SECONDS_PER_DAY}) div {_SECONDS_PER_HOUR})"
    )


def hour_start(ts_column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts_column}) - pmod(unix_seconds({ts_column}), {_SECONDS_PER_HOUR}))"
    )


def iso_week(date_column: str) -> Column:
    """Format a date as its ISO week-based year and week, e.g. 2019-12-30 becomes ``2020-W01``."""
    return F.expr(
        f"concat(lpad(extract(YEAROFWEEK FROM {date_column}), 4, '0'), '-W', lpad(weekofyear({date_column}), 2, '0'))"
    )


def year_month(date_column: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.expr(f"left(string({date_column}), 7)")
