"""Reports for the adoption page: depth and breadth of product usage. ``usage`` is ``fct_product_usage``.

Averages are taken over account-months, so each account is weighted by its number of active months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc

from dealmill.functions.columns import named
from dealmill.functions.labels import label_sort_key
from dealmill.functions.measures import rounded_mean
from dealmill.vocabulary import TIERS, TRACKED_FEATURES


def usage_overview(usage: DataFrame) -> DataFrame:
    """Return a single row of KPIs: active accounts, usage totals and averages per account-month."""
    return usage.agg(
        *named(
            active_accounts=count_distinct("account_id"),
            total_events=F.sum("total_events"),
            total_user_months=F.sum("active_users"),
            avg_events_per_account_month=rounded_mean("total_events", 1),
            avg_users_per_account_month=rounded_mean("active_users", 1),
            avg_features_used=rounded_mean("unique_features_used", 1),
        )
    )


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Aggregate active accounts, active users and events by month."""
    measures = named(
        active_accounts=count("account_id"),
        active_users=F.sum("active_users"),
        total_events=F.sum("total_events"),
    )
    return usage.groupBy("usage_month").agg(*measures).orderBy("usage_month")


def segment_usage(usage: DataFrame) -> DataFrame:
    """Aggregate usage by account segment, ordered by average events descending."""
    measures = named(
        **_monthly_average_measures(),
        total_api_events=F.sum("api_events"),
        total_automation_events=F.sum("automation_events")
    )
    return (
        usage.groupBy("account_segment")
        .agg(*measures)
        .orderBy(desc("avg_events"), "account_segment")
    )


def feature_adoption(usage: DataFrame) -> DataFrame:
    """Rank the six tracked features by event count."""
    totals = usage.agg(
        *(
            F.sum(measure).alias(feature)
            for measure, feature in TRACKED_FEATURES.items()
        )
    )
    return totals.unpivot([], None, "feature", "events").orderBy(
        desc("events"), "feature"
    )


def engagement_tiers(usage: DataFrame) -> DataFrame:
    """Count the accounts that ever reached each engagement tier, with their average monthly usage in that tier."""
    tiers = usage.groupBy("engagement_tier").agg(*named(**_monthly_average_measures()))
    return tiers.orderBy(label_sort_key("engagement_tier", TIERS))


def usage_vs_arr(usage: DataFrame) -> DataFrame:
    """Return the average ARR and events of paying accounts by segment and engagement tier."""
    measures = named(
        accounts=count_distinct("account_id"),
        avg_arr=rounded_mean("account_arr", 0),
        avg_events=rounded_mean("total_events", 0),
    )
    by_segment_and_tier = usage.filter(col("account_arr") > 0).groupBy(
        "account_segment", "engagement_tier"
    )
    return by_segment_and_tier.agg(*measures).orderBy(
        "account_segment", desc("avg_arr"), "engagement_tier"
    )


def top_accounts(usage: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` accounts by total events, combining accounts with the same name, segment and ARR.

    ``latest_tier`` is the alphabetically last tier, not the most recent, to match the page's existing behavior.
    """
    group_keys = ("account_name", "account_segment", "account_arr")
    measures = named(
        total_events=F.sum("total_events"),
        peak_users=F.max("active_users"),
        avg_features=rounded_mean("unique_features_used", 0),
        latest_tier=F.max("engagement_tier"),
    )
    totals = usage.dropna(subset="account_name").groupBy(*group_keys).agg(*measures)
    return totals.orderBy(desc("total_events"), *map(asc_nulls_last, group_keys)).limit(
        k
    )


def _monthly_average_measures() -> dict[str, Column]:
    return {
        "accounts": count_distinct("account_id"),
        "avg_events": rounded_mean("total_events", 0),
        "avg_users": rounded_mean("active_users", 1),
        "avg_features": rounded_mean("unique_features_used", 1),
    }
