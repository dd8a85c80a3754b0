"""Date and time expressions that don't depend on the session time zone."""

import os
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, localtimestamp, trunc

AS_OF_ENV_VAR = "DEALMILL_AS_OF"


def resolve_snapshot_time(as_of: datetime | None = None) -> datetime:
    """Return ``as_of``, falling back to ``DEALMILL_AS_OF`` (set per run by a scheduler), then the current time."""
    if as_of is None and os.environ.get(AS_OF_ENV_VAR):
        return datetime.fromisoformat(os.environ[AS_OF_ENV_VAR])
    return as_of or datetime.now()


def timestamp_ntz_or_now(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal (``lit`` would add a time zone), or the query or micro-batch time if None."""
    return (
        localtimestamp()
        if value is None
        else lit(value.isoformat()).cast("timestamp_ntz")
    )


def day(value: date) -> Column:
    """Convert a date or datetime to a date literal. Plain ``lit`` fails on years before 1000."""
    return lit(date.isoformat(value)).cast("date")


def descending_time_key(column: str) -> Column:
    """Return a key that reverses the order of a ``timestamp_ntz`` column, for use in an ascending struct sort key."""
    return timestamp_ntz_or_now(datetime(1970, 1, 1)) - col(column)


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def quarter_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return trunc(col(column).cast("date"), "quarter")


def quarter_start(value: date, offset: int = 0) -> date:
    """Return the first day of the quarter containing ``value``, shifted forward by ``offset`` quarters."""
    year, quarter = divmod(value.year * 4 + (value.month - 1) // 3 + offset, 4)
    return date(year, quarter * 3 + 1, 1)
