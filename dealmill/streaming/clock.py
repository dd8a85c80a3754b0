"""Convert ``timestamp_ntz`` values and durations for watermarks and windows, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    timestamp_seconds,
    unix_micros,
)

from dealmill.functions.dates import timestamp_ntz_or_now

# Watermarks start at the Unix epoch and drop older rows, so event times are shifted forward by 2,000 years.
# As a result, Spark reports 2025 as 4025.
_EVENT_TIME_OFFSET = timedelta(days=5 * 146_097)


def to_event_time(time_column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to a shifted timestamp for watermarks, ignoring the session time zone."""
    epoch_seconds = (
        col(time_column) - timestamp_ntz_or_now(datetime(1970, 1, 1))
    ).cast("decimal(18, 6)")
    return timestamp_seconds(epoch_seconds + int(_EVENT_TIME_OFFSET.total_seconds()))


def period_index(event_time_column: str, days: int) -> Column:
    """Return the index of the tumbling window containing the event time. Windows last ``days`` days (minimum 1)."""
    return call_function(
        "div",
        unix_micros(event_time_column),
        lit(microseconds(timedelta(max(days, 1)))),
    )


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as a Spark interval string. Avoids days, whose length depends on the session time zone."""
    return f"{microseconds(duration)} microseconds"
