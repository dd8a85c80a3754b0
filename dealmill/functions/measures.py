"""Aggregates and ratios with the null semantics that the reports depend on."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    try_divide,
    when,
)


def count_rows() -> Column:
    return count(lit(1))


def count_by_label(column: str, labels: Mapping[str, str]) -> dict[str, Column]:
    """Map each measure name to a count of the rows where ``column`` equals that measure's label."""
    return {
        measure: count_if(col(column) == label) for measure, label in labels.items()
    }


def count_distinct_low_cardinality(column: str) -> Column:
    """Return the exact distinct count of a column with low per-group cardinality, without an extra shuffle."""
    return size(collect_set(column)).cast("bigint")


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column``, treating non-matching rows as 0. Null only if every row matches and all values are null."""
    return F.sum(when(condition, col(column)).otherwise(0))


def mean_where(condition: Column, column: str) -> Column:
    """Average ``column`` over matching rows, or return null if they have no non-null values."""
    return avg(when(condition, col(column)))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null if ``old`` is null or 0."""
    return try_divide(new - old, old)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the exact ratio of two non-negative integers, rounded half up, or null if the denominator is 0.

    Integer division avoids floating-point error, which could round a tie in either direction.
    """
    scale = 10**decimals
    integer_part = call_function("div", numerator, denominator)
    scaled_fraction = call_function(
        "div", numerator % denominator * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, (integer_part * scale + scaled_fraction) / scale)


def rounded_mean(column: str, decimals: int) -> Column:
    """Return the exact mean of a non-negative integer column, rounded half up."""
    return rounded_ratio(F.sum(column), count(column), decimals)
