"""Daily, weekly and monthly active users per feature, estimated with mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows

WINDOW_DAYS = (1, 7, 30)

# Each sketch retains 2^12 hashes. Counts are exact up to that many users, with a 1.6% standard error above it.
_HLL_LG_CONFIG_K = 12


def approx_active_users(
    events: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return exact event counts and approximate active users in each trailing window, per feature and event date.

    The cleaned events are scanned once, and only one sketch per task, feature and day is shuffled.
    A theta sketch retains the smallest hashes, so row order and duplicates don't affect the estimates.
    """
    event_date = col("event_timestamp").cast("date").alias("event_date")
    by_day = events.dropna(subset="feature").groupBy("feature", event_date)
    daily = by_day.agg(
        *named(
            events=count_rows(),
            users=theta_sketch_agg("product_user_id", _HLL_LG_CONFIG_K),
        )
    )

    def estimate_rolling_users(days: int) -> Column:
        # There is one row per feature and day, so window partitions stay small regardless of event volume.
        window = (
            Window.partitionBy("feature")
            .orderBy(unix_date("event_date"))
            .rangeBetween(1 - days, 0)
        )
        return theta_sketch_estimate(
            theta_union_agg("users", _HLL_LG_CONFIG_K).over(window)
        )

    return daily.withColumns(
        {f"users_{days}d": estimate_rolling_users(days) for days in window_days}
    ).drop("users")
