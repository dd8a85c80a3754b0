"""Entry points that compute each report directly from a directory of Parquet feeds, without a persisted warehouse.

Each report receives only the part of its mart that it needs, which avoids scanning or joining other feeds.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.models.snapshot import Snapshot
from dealmill.models.usage import monthly_feature_events
from dealmill.reports import adoption, forecast, marketing, outcomes, overview
from dealmill.vocabulary import FORECAST_WEIGHTS


def deal_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return summary sales KPIs."""
    return overview.deal_summary(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def stage_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return open deal count and amount by stage."""
    return overview.stage_distribution(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def monthly_deals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return deal counts and amounts by creation month."""
    return overview.monthly_deals(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def segment_deals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return open amount, won revenue and average won deal size by account segment."""
    return overview.segment_deals(
        Snapshot.from_folder(spark, data_dir, as_of).placed_deals
    )


def region_deals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return open amount and won revenue by sales region."""
    return overview.region_deals(
        Snapshot.from_folder(spark, data_dir, as_of).placed_deals
    )


def win_loss(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return deal metrics by outcome (won, lost or open)."""
    return outcomes.win_loss(Snapshot.from_folder(spark, data_dir, as_of).active_deals)


def win_rate_segment(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the win rate by account segment."""
    return outcomes.win_rate_segment(
        Snapshot.from_folder(spark, data_dir, as_of).placed_deals
    )


def loss_reasons(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return lost deal count and amount by loss reason."""
    return outcomes.loss_reasons(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def competitor_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return win/loss metrics by competitor."""
    return outcomes.competitor_analysis(
        Snapshot.from_folder(spark, data_dir, as_of).active_deals
    )


def call_insights(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return average call metrics for won and lost deals."""
    return outcomes.call_insights(
        Snapshot.from_folder(spark, data_dir, as_of).active_deals
    )


def stage_conversion(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the fraction of deals reaching each stage that were eventually won."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return outcomes.stage_conversion(
        snapshot.staged("stage_history"), snapshot.staged("opportunities")
    )


def filtered_deals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    segment: str = "%",
    k: int = 50,
) -> DataFrame:
    """Return the ``k`` largest deals whose account segment matches a LIKE pattern."""
    return outcomes.filtered_deals(
        Snapshot.from_folder(spark, data_dir, as_of).fct_opportunities, segment, k
    )


def forecast_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return a summary of open and booked deals by forecast category."""
    return forecast.forecast_summary(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def weighted_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    weights: Mapping[str, float] = FORECAST_WEIGHTS,
) -> DataFrame:
    """Return expected revenue from open deals, weighted by forecast category."""
    return forecast.weighted_forecast(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals, weights
    )


def quarterly_trends(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return won, open and lost amounts by close quarter."""
    return forecast.quarterly_trends(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def rep_performance(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return sales reps ranked by won revenue."""
    return forecast.rep_performance(
        Snapshot.from_folder(spark, data_dir, as_of).dim_reps
    )


def rep_commit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return commit and best-case amounts by sales rep."""
    return forecast.rep_commit(Snapshot.from_folder(spark, data_dir, as_of).dim_reps)


def source_win_rate(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return win rate, revenue and time to win by deal source."""
    return forecast.source_win_rate(
        Snapshot.from_folder(spark, data_dir, as_of).timed_deals
    )


def velocity_by_segment(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the sales cycle length of won and lost deals by account segment."""
    return forecast.velocity_by_segment(
        Snapshot.from_folder(spark, data_dir, as_of).placed_deals
    )


def funnel_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return lead counts per funnel stage and stage-to-stage conversion rates."""
    return marketing.funnel_summary(
        Snapshot.from_folder(spark, data_dir, as_of).lead_outcomes
    )


def conversion_rates(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the four funnel conversion rates as labelled percentages."""
    return marketing.conversion_rates(
        Snapshot.from_folder(spark, data_dir, as_of).lead_outcomes
    )


def source_performance(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return lead volume, conversions and won revenue by lead source."""
    return marketing.source_performance(
        Snapshot.from_folder(spark, data_dir, as_of).lead_outcomes
    )


def channel_roi(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return leads, conversions and revenue by first-touch channel."""
    return marketing.channel_roi(
        Snapshot.from_folder(spark, data_dir, as_of).fct_funnel
    )


def monthly_leads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return new, qualified and converted lead counts by creation month."""
    return marketing.monthly_leads(
        Snapshot.from_folder(spark, data_dir, as_of).flagged_leads
    )


def engagement_vs_conversion(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the conversion rate of leads bucketed by marketing activity count."""
    return marketing.engagement_vs_conversion(
        Snapshot.from_folder(spark, data_dir, as_of).touched_leads
    )


def campaign_type_perf(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return leads and revenue by first-touch campaign type."""
    return marketing.campaign_type_perf(
        Snapshot.from_folder(spark, data_dir, as_of).fct_funnel
    )


def usage_overview(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return summary product adoption KPIs."""
    return adoption.usage_overview(
        Snapshot.from_folder(spark, data_dir, as_of).rated_usage
    )


def monthly_usage(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return active accounts, users and events by month."""
    return adoption.monthly_usage(
        Snapshot.from_folder(spark, data_dir, as_of).rated_usage
    )


def segment_usage(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return product usage by account segment."""
    return adoption.segment_usage(
        Snapshot.from_folder(spark, data_dir, as_of).fct_product_usage
    )


def feature_adoption(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return tracked features ranked by event count."""
    events = Snapshot.from_folder(spark, data_dir, as_of).staged("product_events")
    return adoption.feature_adoption(monthly_feature_events(events))


def engagement_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return account counts and average monthly usage by engagement tier."""
    return adoption.engagement_tiers(
        Snapshot.from_folder(spark, data_dir, as_of).rated_usage
    )


def usage_vs_arr(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the ARR of paying accounts by segment and engagement tier."""
    return adoption.usage_vs_arr(
        Snapshot.from_folder(spark, data_dir, as_of).fct_product_usage
    )


def top_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 25
) -> DataFrame:
    """Return the top ``k`` accounts by product usage."""
    return adoption.top_accounts(
        Snapshot.from_folder(spark, data_dir, as_of).fct_product_usage, k
    )
