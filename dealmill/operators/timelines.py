"""As-of joins and time interval aggregations that avoid a range join.

Both sides are unioned and sorted into one timeline per key, and a running aggregate supplies each row
with the nearest match so far or a cumulative sum. The cost is one sort, however many rows precede a row
or fall inside its interval, and a hot key's timeline is range-partitioned across the cluster.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import coalesce_zero
from dealmill.operators.joins import splittable_join
from dealmill.operators.sequences import (
    MAX_WINDOW_ROWS,
    with_running_extreme,
    with_running_sums,
)
from dealmill.sources.scratch import pin


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    forwards: bool = False,
    allow_same_time: bool = True,
    tolerance: timedelta | float | None = None,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Each left row appears once, with nulls if unmatched. Among right rows with the same time, the last
    when sorted by their columns is used. A null key or time matches nothing. The inputs must not share
    any column name except the key, and all their columns must be sortable.

    Args:
        time_cols: The names of the left and right time columns.
        forwards: Match the earliest right row at or after the left row's time instead, and the first of a tie.
        allow_same_time: Whether a right row at exactly the left row's time can match.
        tolerance: The maximum time difference between matched rows.
    """
    left_time_col, right_time_col = time_cols
    has_key_and_time = isnotnull(key) & isnotnull(left_time_col)
    left_events = left.filter(has_key_and_time).select(
        *named(key=key, time=left_time_col, row=struct("*"))
    )
    right_struct = struct(*named(time=right_time_col, columns=struct("*")))
    right_events = right.dropna(subset=[key, right_time_col]).select(
        *named(key=key, time=right_time_col, partner=right_struct)
    )

    # Right rows have a null ``row``, so the null ordering decides whether they precede left rows with the same time.
    tie_break = asc_nulls_first("row") if allow_same_time else asc_nulls_last("row")
    order = [desc("time") if forwards else asc("time"), tie_break, "partner"]
    timeline = left_events.unionByName(right_events, allowMissingColumns=True)
    filled = with_running_extreme(
        timeline,
        "key",
        order,
        "partner",
        lowest=forwards,
        max_window_rows=max_window_rows,
    )

    right_match = col("partner.columns")
    if tolerance is not None:
        right_match = when(
            F.abs(col("partner.time") - col("time")) <= lit(tolerance), right_match
        )
    right_cols = (
        right_match[name].alias(name) for name in right.columns if name != key
    )
    joined = filled.filter(isnotnull("row")).select("row.*", *right_cols)
    return joined.unionByName(left.filter(~has_key_and_time), allowMissingColumns=True)


def sum_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    time_col: str,
    interval_cols: tuple[str, str],
    measures: Mapping[str, Column],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Sum each measure over the points with the same key in each interval, preserving duplicate intervals.

    Intervals include their start but not their end, and a null end is unbounded. An interval with a null key
    or start, or without points, gets zeros. Points with a null key or time, and null measures, are ignored.

    Args:
        time_col: The time column of ``points``. Points with the same time are pre-aggregated before the shuffle.
        interval_cols: The start and end columns of ``intervals``.
        measures: Integer or decimal expressions by name. Totals are differences of running sums, so floats would lose precision.
    """
    start, end = map(col, interval_cols)
    valid_intervals = intervals.dropna(subset=[key, interval_cols[0]]).filter(
        end.isNull() | (start < end)
    )
    boundaries = array(
        *(
            struct(*named(_time=boundary_col, _sign=lit(sign)))
            for boundary_col, sign in zip(interval_cols, (-1, 1))
        )
    )
    boundary_events = (
        valid_intervals.select(key, *interval_cols)
        .distinct()
        .select("*", inline(boundaries))
    )
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    point_totals = (
        points.dropna(subset=[key, time_col])
        .groupBy(key, col(time_col).alias("_time"))
        .agg(*sums)
    )

    # Interval boundaries sort before points with the same time.
    order = [asc_nulls_last("_time"), asc_nulls_last("_sign"), *interval_cols]
    timeline = pin(boundary_events.unionByName(point_totals, allowMissingColumns=True))
    boundary_sums = with_running_sums(
        timeline, key, order, list(measures), max_window_rows
    ).filter(isnotnull("_sign"))
    differences = (F.sum(col("_sign") * col(name)).alias(name) for name in measures)
    totals = boundary_sums.groupBy(key, *interval_cols).agg(*differences)
    joined = splittable_join(intervals, totals, [key, *interval_cols], "left")
    return joined.withColumns({name: coalesce_zero(name) for name in measures})
