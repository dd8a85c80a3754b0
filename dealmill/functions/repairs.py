"""Column expressions for cleaning individual values. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def clamp(column: str, low: float, high: float | None = None) -> Column:
    """Clamp a number to a range. Spark orders NaN above every number, so it becomes ``high``."""
    value = col(column)
    clamped = when(value < low, low)
    if high is not None:
        clamped = clamped.when(value > high, high)
    return clamped.otherwise(value)


def email_or_null(column: str) -> Column:
    """Return the email address unchanged if it contains ``@``, otherwise null."""
    return when(col(column).contains("@"), col(column))
