"""Entry points that compute each staging view, rollup and mart directly from a directory of Parquet feeds.

Marts are also materialized, overwriting the previous build at ``location`` (a scratch directory by default).
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.models import (
    accounts,
    calls,
    deal_history,
    deals,
    funnel,
    people,
    reps,
    stage_calls,
    usage,
)
from dealmill.models.snapshot import Snapshot
from dealmill.sources.feeds import parquet_feeds
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import open_store
from dealmill.streaming.usage import build_usage
from dealmill.vocabulary import PLACEHOLDER_EMAILS


def stg_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return accounts with negative employee counts and revenue corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("accounts")


def stg_opportunities(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest valid record for each deal, with its amount and days in stage corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("opportunities")


def stg_stage_history(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return complete stage history records, with negative durations clamped to 0."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("stage_history")


def stg_contacts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return contacts that have an account, with malformed emails cleared."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("contacts")


def stg_contact_roles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return contact roles deduplicated by contact and deal, keeping the earliest entry."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("contact_roles")


def stg_leads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return leads with malformed emails cleared and negative scores corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("leads")


def stg_calls(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return calls up to the snapshot time, with durations and talk ratios corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("calls")


def stg_call_trackers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return topic detections that have a name, with negative mention counts corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("call_trackers")


def stg_campaigns(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return campaigns with negative costs corrected."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("campaigns")


def stg_lead_activities(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return marketing touches that have a lead, up to the snapshot time."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("lead_activities")


def stg_product_users(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest sign-up for each product user, with malformed emails cleared."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("product_users")


def stg_product_events(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return product events that have a user, up to the snapshot time."""
    return Snapshot.from_folder(spark, data_dir, as_of).staged("product_events")


def account_deal_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return deal counts, amounts, and first and last deal dates per account."""
    return accounts.account_deal_stats(
        Snapshot.from_folder(spark, data_dir, as_of).staged("opportunities")
    )


def account_contact_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return contact, champion and economic buyer counts per account."""
    return accounts.account_contact_stats(
        Snapshot.from_folder(spark, data_dir, as_of).staged("contacts")
    )


def rep_deal_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return deal totals, forecast amounts and win rate per owner, including owners not on the roster."""
    return reps.rep_deal_metrics(
        Snapshot.from_folder(spark, data_dir, as_of).staged("opportunities")
    )


def rep_call_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return call counts and completed-call averages per owner, including owners not on the roster."""
    return reps.rep_call_metrics(
        Snapshot.from_folder(spark, data_dir, as_of).staged("calls")
    )


def call_topic_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return topic and mention counts per call."""
    return calls.call_topic_summary(
        Snapshot.from_folder(spark, data_dir, as_of).staged("call_trackers")
    )


def deal_call_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return call counts, duration, talk ratio, and first and last call dates per deal."""
    return calls.deal_call_stats(
        Snapshot.from_folder(spark, data_dir, as_of).staged("calls")
    )


def deal_topic_mentions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return topic mention counts by category across each deal's calls."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return calls.deal_topic_mentions(
        snapshot.staged("calls"), snapshot.staged("call_trackers")
    )


def deal_stakeholders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return stakeholder counts by role per deal, to help identify deals that depend on a single contact."""
    return deals.deal_stakeholders(
        Snapshot.from_folder(spark, data_dir, as_of).staged("contact_roles")
    )


def deal_lead_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the attributed lead and lead source per deal."""
    return deals.deal_lead_attribution(
        Snapshot.from_folder(spark, data_dir, as_of).staged("leads")
    )


def lead_engagement(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return marketing touch counts, in total and by type, and first and last activity dates per lead."""
    return funnel.lead_engagement(
        Snapshot.from_folder(spark, data_dir, as_of).staged("lead_activities")
    )


def first_touch_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the first-touch campaign per lead, ignoring unknown campaigns."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return funnel.first_touch_attribution(
        snapshot.staged("lead_activities"), snapshot.staged("campaigns")
    )


def account_monthly_usage(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return user, event and feature metrics per account and active month."""
    return Snapshot.from_folder(spark, data_dir, as_of).monthly_usage


def usage_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's monthly usage compared with its previous active month."""
    return usage.with_trend(Snapshot.from_folder(spark, data_dir, as_of).monthly_usage)


def dim_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the account dimension: deal totals, contact counts and size segment."""
    return _materialize_mart(
        spark, "dim_accounts", Snapshot.from_folder(spark, data_dir, as_of), location
    )


def dim_reps(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Build the rep dimension: deal totals, forecast amounts, win rate and call metrics."""
    return _materialize_mart(
        spark,
        "dim_reps",
        Snapshot(parquet_feeds(spark, data_dir), as_of, roster),
        location,
    )


def fct_calls(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the call fact table: each call with its deal, account and topics."""
    return _materialize_mart(
        spark, "fct_calls", Snapshot.from_folder(spark, data_dir, as_of), location
    )


def fct_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the funnel fact table: each lead with its engagement, first-touch campaign, outcome and funnel flags."""
    return _materialize_mart(
        spark, "fct_funnel", Snapshot.from_folder(spark, data_dir, as_of), location
    )


def fct_opportunities(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the deal fact table: each deal with its account, calls, topics, stakeholders, lead and cycle length."""
    return _materialize_mart(
        spark,
        "fct_opportunities",
        Snapshot.from_folder(spark, data_dir, as_of),
        location,
    )


def fct_product_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the usage fact table: each account's monthly activity, trend and engagement tier."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    return build_usage(
        open_store(spark, location),
        snapshot.staged("product_events"),
        snapshot.staged("accounts"),
    )


def dim_people(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    ignored_emails: Collection[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Build the person dimension: contacts, leads and product users matched by email, with activity metrics."""
    staging = Snapshot.from_folder(spark, data_dir, as_of).staging()
    return open_store(spark, location).replace(
        "dim_people", people.dim_people(staging, ignored_emails)
    )


def fct_deal_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the deal snapshot fact table: open deals and their stages at the start of each month."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    mart = deal_history.fct_deal_snapshots(
        snapshot.placed_deals, snapshot.staged("stage_history"), snapshot.as_of
    )
    return open_store(spark, location).replace("fct_deal_snapshots", mart)


def fct_stage_calls(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Build the stage call fact table: each call and its position in every deal stage interval that contains it."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    store = open_store(spark, location)
    with scratch_scope(spark):
        mart = stage_calls.fct_stage_calls(
            snapshot.staged("calls"), snapshot.staged("stage_history")
        )
        return store.replace("fct_stage_calls", mart)


def _materialize_mart(
    spark: SparkSession, name: str, snapshot: Snapshot, location: str | None
) -> DataFrame:
    return open_store(spark, location).replace(name, snapshot.marts()[name])
