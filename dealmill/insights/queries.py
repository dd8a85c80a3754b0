"""Entry points that run each analysis directly on a directory of Parquet feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.insights import (
    active_users,
    attribution,
    backtest,
    call_usage,
    duplicates,
    health,
    retention,
    routing,
    stages,
)
from dealmill.insights.survival import close_curves
from dealmill.models.snapshot import Snapshot
from dealmill.sources.scratch import frees_scratch


def account_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each paying account's usage change, call signals and open amount, to spot churn and expansion."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return health.account_health(
        snapshot.dim_accounts,
        snapshot.monthly_usage,
        snapshot.fct_calls,
        snapshot.as_of,
    )


def campaign_return(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare each campaign's cost with its first-touch leads and their revenue, counting each deal once."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return attribution.campaign_return(
        snapshot.staged("campaigns"), snapshot.fct_funnel
    )


@frees_scratch
def channel_removal_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Attribute conversions to channels by removal effect: the drop in conversion without each channel."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return attribution.channel_removal_attribution(
        *map(snapshot.staged, ("leads", "lead_activities", "campaigns"))
    )


def stage_duration_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the median and 90th percentile time in each stage by account segment, to find bottlenecks."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return stages.stage_duration_percentiles(
        snapshot.staged("stage_history"), snapshot.placed_deals
    )


def stage_moves(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count stage transitions by account segment, including skips, regressions and closes."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return stages.stage_moves(snapshot.staged("stage_history"), snapshot.placed_deals)


def stage_win_probability(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate each stage's win probability and the expected value of its open deals."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return stages.stage_win_probability(
        snapshot.staged("stage_history"), snapshot.placed_deals
    )


@frees_scratch
def similar_account_names(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Fuzzy match each lead company name to its top three accounts, to catch misspellings."""
    snapshot = Snapshot.in_small_tasks(spark, data_dir, as_of)
    return duplicates.similar_account_names(
        snapshot.staged("leads"), snapshot.staged("accounts")
    )


@frees_scratch
def related_account_groups(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Group accounts by shared names and emails, to find duplicates before outreach."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return duplicates.related_account_groups(
        *map(snapshot.staged, ("accounts", "contacts", "product_users"))
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per feature and day."""
    return active_users.approx_active_users(
        Snapshot.from_folder(spark, data_dir, as_of).staged("product_events")
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by first active month."""
    return retention.retention_cohorts(
        Snapshot.from_folder(spark, data_dir, as_of).monthly_usage
    )


def seat_usage(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each account's seat utilization over the last 90 days, to find idle seats."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return retention.seat_usage(
        snapshot.staged("product_users"),
        snapshot.staged("product_events"),
        snapshot.as_of,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Backtest a stage-weighted forecast from the start of each past quarter against that quarter's wins."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return backtest.forecast_backtest(
        *map(snapshot.staged, ("opportunities", "stage_history")), snapshot.as_of
    )


@frees_scratch
def route_leads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Match each unconverted lead to an existing account and rep by email, email domain or company name."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return routing.route_leads(
        *map(snapshot.staged, ("leads", "accounts", "contacts", "product_users"))
    )


def deal_close_curves(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate won, lost and open probabilities by segment and deal age, treating open deals as censored."""
    return close_curves(Snapshot.from_folder(spark, data_dir, as_of).placed_deals)


@frees_scratch
def last_use_before_calls(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the account's latest product event as of each sales call, and the days between them."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return call_usage.last_use_before_calls(
        *map(snapshot.staged, ("calls", "opportunities", "product_events"))
    )


@frees_scratch
def usage_around_calls(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the account's product events in the two weeks before and after each sales call."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    staging_views = map(snapshot.staged, ("calls", "opportunities", "product_events"))
    return call_usage.usage_around_calls(*staging_views, snapshot.as_of)
