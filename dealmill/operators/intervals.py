"""Point-in-interval range join whose cost scales with the output size.

Joining on the key alone compares every point of a key with every interval. Fixed-duration buckets
don't help with open-ended intervals or bursts of points. Instead, each key's points are numbered in
time order along with its interval boundaries, and each bucket holds ``bucket_points`` consecutive
points. An interval is replicated to the buckets where it contains a point, so the exact range predicate
can only fail in its first and last bucket. A hot key is distributed across all its buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    call_function,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
)

from dealmill.functions.columns import named
from dealmill.operators.joins import splittable_join
from dealmill.operators.sequences import MAX_WINDOW_ROWS, with_running_sums
from dealmill.sources.scratch import pin

POINTS_PER_BUCKET = 128


def point_in_interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    bound_columns: tuple[str, str],
    bucket_points: int = POINTS_PER_BUCKET,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Left join each point to every interval that has the same key and contains it.

    Intervals are half-open: [start, end). A null end is unbounded, a null start matches nothing, and
    duplicate intervals count once. A point with a null key or time never matches. The result adds
    ``covering``, the point's number of matching intervals, and ``number``, its 1-based position in the
    interval, ordered by time and then by its columns in order. The key must be the only shared column name.

    Args:
        time_column: Timestamp column of ``points``.
        bound_columns: Start and end columns of ``intervals``.
    """
    start, end = map(col, bound_columns)
    has_key_and_time = isnotnull(key) & isnotnull(time_column)
    valid_intervals = pin(
        intervals.dropna(subset=[key, bound_columns[0]])
        .filter(end.isNull() | (start < end))
        .distinct()
    )
    timeline = pin(
        _build_timeline(
            points.filter(has_key_and_time),
            valid_intervals,
            key,
            time_column,
            bound_columns,
            max_window_rows,
        )
    )

    # The running point counts at an interval's start and end delimit the positions it contains.
    boundaries = timeline.filter(isnotnull("interval")).groupBy(key, "interval")
    position_ranges = boundaries.agg(
        *named(before=F.min("position"), last=F.max("position"))
    ).filter("before < last")

    def get_bucket(position: Column) -> Column:
        return call_function("div", position, lit(bucket_points))

    offset = col("before")
    last_position = col("last")
    position = col("position")
    bucketed_intervals = position_ranges.withColumn(
        "bucket", explode(sequence(get_bucket(offset + 1), get_bucket(last_position)))
    )
    numbered_points = timeline.filter(isnull("interval")).select(
        key, "point", "position", "covering"
    )
    bucketed_points = numbered_points.filter("covering > 0").withColumn(
        "bucket", get_bucket(position)
    )
    pairs = splittable_join(
        bucketed_points, bucketed_intervals, [key, "bucket"]
    ).filter(position.between(offset + 1, last_position))

    interval_columns = (
        col("interval")[name].alias(name) for name in intervals.columns if name != key
    )
    matched = pairs.select(
        "point.*", *interval_columns, "covering", (position - offset).alias("number")
    )
    unmatched = (
        numbered_points.filter("covering = 0")
        .select("point.*")
        .unionByName(points.filter(~has_key_and_time))
    )
    return matched.unionByName(
        unmatched.withColumn("covering", lit(0)), allowMissingColumns=True
    )


def _build_timeline(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_column: str,
    bound_columns: tuple[str, str],
    max_window_rows: int,
) -> DataFrame:
    """Union points and interval boundaries, with running counts of points (``position``) and active intervals (``covering``)."""
    boundaries = array(
        *(
            struct(*named(time=bound, covering=lit(delta)))
            for bound, delta in zip(bound_columns, (1, -1))
        )
    )
    boundary_events = intervals.select(
        key, *named(interval=struct("*"), position=lit(0)), inline(boundaries)
    )
    point_events = points.select(
        key,
        *named(point=struct("*"), position=lit(1), time=time_column, covering=lit(0))
    )
    # On equal timestamps, interval boundaries sort before points.
    order_by = [asc_nulls_last("time"), asc_nulls_first("point"), "interval"]
    events = point_events.unionByName(boundary_events, allowMissingColumns=True)
    return with_running_sums(
        events, key, order_by, ["position", "covering"], max_window_rows
    )
