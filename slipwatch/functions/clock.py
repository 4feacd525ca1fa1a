"""Date and time arithmetic on wall-clock (``timestamp_ntz``) columns.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert these values using the session time
zone, so they are off by an hour around daylight-saving transitions. These helpers use only
intervals and date fields, which are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    make_dt_interval,
    timestamp_micros,
    trunc,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Precedes every record, so offsets are non-negative and integer division rounds down.
_ORIGIN = date.min


def _column(ts: Column | str) -> Column:
    return col(ts) if isinstance(ts, str) else ts


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value}'")


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add ``offset``, which may be negative, to the timestamp."""
    return _column(ts) + interval_literal(offset)


def time_bucket_index(ts: Column | str, unit: timedelta) -> Column:
    """Return the index of the ``unit``-sized time bucket containing the timestamp."""
    return call_function(
        "div", _column(ts) - timestamp_ntz_literal(_ORIGIN), interval_literal(unit)
    )


def count_minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:11:00 is 11."""
    return time_bucket_index(end, MINUTE) - time_bucket_index(start, MINUTE)


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of hour boundaries crossed: 10:59 to 11:01 is 1."""
    return time_bucket_index(end, HOUR) - time_bucket_index(start, HOUR)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (
        call_function(
            "div", _column(end) - _column(start), interval_literal(MICROSECOND)
        )
        / 1e6
    )


def calendar_date(ts: Column | str) -> Column:
    """Return the date part of the timestamp."""
    return _column(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(calendar_date(ts), "month")


def hour_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return calendar_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def as_utc_timestamp(ts: Column | str) -> Column:
    """Interpret a wall-clock time as UTC. Watermarks require time-zone-aware timestamps."""
    since_epoch = _column(ts) - timestamp_ntz_literal(date(1970, 1, 1))
    return timestamp_micros(
        call_function("div", since_epoch, interval_literal(MICROSECOND))
    )
