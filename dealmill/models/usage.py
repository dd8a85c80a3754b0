"""Monthly product usage facts. Inputs are staging views; null account IDs are grouped as one account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from dealmill.functions.columns import named
from dealmill.functions.dates import month_of
from dealmill.functions.labels import first_matching_label, size_segment
from dealmill.functions.measures import (
    count_by_label,
    count_rows,
    relative_change,
    sum_where,
)
from dealmill.models.accounts import select_account_attributes
from dealmill.vocabulary import TRACKED_ACTIONS, TRACKED_FEATURES

USAGE_KEY = ["account_id", "usage_month"]
PARTIAL_COUNT_KEY = [*USAGE_KEY, "product_user_id", "feature"]
USAGE_COLUMNS = f"""
    account_id account_name industry account_arr account_segment usage_month
    active_users total_events unique_features_used {" ".join(TRACKED_FEATURES)} {" ".join(TRACKED_ACTIONS)}
    prev_month_events usage_trend_pct engagement_tier
""".split()


def usage_tallies(events: DataFrame) -> DataFrame:
    """Count events per account-month and user, and (with a null user) per account-month and feature.

    Shuffling by user and by feature reduces skew from a dominant account. Unlike distinct counts,
    these partial counts are additive across sets of events.
    """
    with_month = events.withColumn("usage_month", month_of("event_timestamp"))
    grouped = with_month.groupingSets(
        [[*USAGE_KEY, "product_user_id"], [*USAGE_KEY, "feature"]], *PARTIAL_COUNT_KEY
    )
    return grouped.agg(
        *named(events=count_rows(), **count_by_label("action", TRACKED_ACTIONS))
    )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the unioned partial counts of several batches into one row per key."""
    return partial_counts.groupBy(*PARTIAL_COUNT_KEY).agg(
        *(F.sum(name).alias(name) for name in ("events", *TRACKED_ACTIONS))
    )


def aggregate_monthly_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into ``account_monthly_usage`` rows."""
    is_feature_row = col("product_user_id").isNull()
    return partial_counts.groupBy(*USAGE_KEY).agg(
        *named(
            active_users=count("product_user_id"),
            total_events=sum_where(is_feature_row, "events"),
            unique_features_used=count("feature"),
            **{
                name: sum_where(col("feature") == label, "events")
                for name, label in TRACKED_FEATURES.items()
            },
            **{name: sum_where(is_feature_row, name) for name in TRACKED_ACTIONS},
        )
    )


def account_monthly_usage(events: DataFrame) -> DataFrame:
    """Count active users and events (total, by feature and by action) for each account-month with events."""
    return aggregate_monthly_counts(usage_tallies(events))


def monthly_feature_events(events: DataFrame) -> DataFrame:
    """Count monthly events per tracked feature across all accounts. No distinct count is needed."""
    return events.groupBy(month_of("event_timestamp")).agg(
        *named(**count_by_label("feature", TRACKED_FEATURES))
    )


def with_trend(monthly_usage: DataFrame) -> DataFrame:
    """Compare each month with the account's previous active month, regardless of any gap.

    The input has one row per account and calendar month, so window partitions are always small.
    """
    prev_events = lag("total_events").over(
        Window.partitionBy("account_id").orderBy("usage_month")
    )
    return monthly_usage.withColumn("prev_month_events", prev_events).withColumn(
        "usage_trend_pct", _usage_trend()
    )


def engagement_tier() -> Column:
    """Classify an account-month by its event count and number of features used."""
    event_count = col("total_events")
    feature_count = col("unique_features_used")
    rules = {
        "Power User": (event_count >= 100) & (feature_count >= 5),
        "Regular": event_count >= 30,
        "Occasional": event_count >= 5,
    }
    return first_matching_label(rules, "Rare")


def rated_usage(monthly_usage: DataFrame) -> DataFrame:
    """Add the usage trend and engagement tier to each account-month."""
    return with_trend(monthly_usage).withColumn("engagement_tier", engagement_tier())


def build_usage_mart_rows(monthly_usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build mart rows from account-months that already have ``prev_month_events``."""
    derived = {
        "usage_trend_pct": _usage_trend(),
        "engagement_tier": engagement_tier(),
        "account_segment": size_segment(),
    }
    joined = monthly_usage.join(
        select_account_attributes(accounts), "account_id", "left"
    )
    return joined.withColumns(derived).selectExpr(*USAGE_COLUMNS)


def fct_product_usage(monthly_usage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich ``account_monthly_usage`` with the usage trend, engagement tier and account attributes."""
    return build_usage_mart_rows(with_trend(monthly_usage), accounts)


def _usage_trend() -> Column:
    return relative_change(col("total_events"), col("prev_month_events"))
