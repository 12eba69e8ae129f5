"""UTC date arithmetic on epoch milliseconds. Arguments are SQL expressions, usually column names.

Loggers can emit zero, negative and microsecond timestamps. Integer arithmetic handles all of them
without overflow and is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Start of the years 1 and 10000, in epoch milliseconds.
YEAR_1_MS = -62_135_596_800_000
YEAR_10000_MS = 253_402_300_800_000

INVALID_TIME_TEXT = "Invalid timestamp"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_WEEKDAY = 3


def epoch_micros(timestamp: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return F.expr(_epoch_micros_sql(timestamp))


def epoch_millis(timestamp: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch milliseconds, rounding down."""
    return F.expr(_floor_div(_epoch_micros_sql(timestamp), 1_000))


def epoch_day(millis: str) -> Column:
    """Return the number of days since the epoch, rounded down."""
    return F.expr(_floor_div(millis, DAY_MS))


def utc_date(millis: str) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    day = _floor_div(millis, DAY_MS)
    return F.expr(
        f"CASE WHEN {_is_in_date_range(millis)} THEN date_from_unix_date(int({day})) END"
    )


def time_parts(millis: str) -> dict[str, Column]:
    """Extract ``hour``, ``minute``, ``second`` and ``weekday`` (Monday is 0)."""
    return {
        "hour": F.expr(f"int(pmod({millis}, {DAY_MS}) div {HOUR_MS})"),
        "minute": F.expr(f"int(pmod({millis}, {HOUR_MS}) div {MINUTE_MS})"),
        "second": F.expr(f"int(pmod({millis}, {MINUTE_MS}) div {SECOND_MS})"),
        "weekday": F.expr(
            f"int((pmod({millis}, {WEEK_MS}) div {DAY_MS} + {_EPOCH_WEEKDAY}) % 7)"
        ),
    }


def format_timestamp(millis: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` for reports, or ``INVALID_TIME_TEXT`` if out of range."""
    timestamp = f"timestampadd(SECOND, {_floor_div(millis, SECOND_MS)}, {_EPOCH})"
    return F.expr(
        f"if({_is_in_date_range(millis)}, string({timestamp}), '{INVALID_TIME_TEXT}')"
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"
    )


def _epoch_micros_sql(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) div INTERVAL '0.000001' SECOND)"


def _floor_div(value: str, divisor: int) -> str:
    return f"({value} div {divisor} - int({value} % {divisor} < 0))"


def _is_in_date_range(millis: str) -> str:
    return f"{millis} >= {YEAR_1_MS} AND {millis} < {YEAR_10000_MS}"
