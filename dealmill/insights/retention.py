"""Account retention and seat utilization."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, months_between

from dealmill.functions.columns import named
from dealmill.functions.dates import timestamp_ntz_or_now
from dealmill.functions.measures import count_rows


def retention_cohorts(usage: DataFrame) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by first active month.

    ``usage`` has one row per account and month with events. Cohort months with no active accounts are omitted.
    """
    first_month = F.min("usage_month").over(Window.partitionBy("account_id"))
    cohort_usage = usage.dropna(subset="account_id").withColumn(
        "cohort_month", first_month
    )
    month_offset = (
        months_between("usage_month", "cohort_month")
        .cast("bigint")
        .alias("months_later")
    )
    active_counts = cohort_usage.groupBy("cohort_month", month_offset).agg(
        count_rows().alias("active_accounts")
    )
    # Every account is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {
            "cohort_accounts": cohort_size,
            "retention": col("active_accounts") / cohort_size,
        }
    )


def seat_usage(
    users: DataFrame, events: DataFrame, as_of: datetime, days: int = 90
) -> DataFrame:
    """Count each account's total seats, seats flagged as active, and seats with an event in the last ``days``.

    Seats that are flagged active but idle are at risk at renewal. Inputs are staging views.
    """
    recent_events = events.filter(
        col("event_timestamp") > timestamp_ntz_or_now(as_of - timedelta(days))
    )
    recent_users = recent_events.select(
        "product_user_id", lit(True).alias("seen")
    ).distinct()
    has_recent_event = isnotnull("seen")
    measures = named(
        seats=count_rows(),
        flagged_active=count_if("is_active"),
        recently_used=count_if(has_recent_event),
        active_but_idle=count_if(col("is_active") & ~has_recent_event),
        used_share=count_if(has_recent_event) / count_rows(),
    )
    return (
        users.join(recent_users, "product_user_id", "left")
        .groupBy("account_id")
        .agg(*measures)
    )
