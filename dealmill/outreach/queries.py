"""Briefings and email drafts for all accounts in a folder of Parquet feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.models.snapshot import Snapshot
from dealmill.outreach import context
from dealmill.outreach.batch import (
    publish_search_briefings,
    summarize_search_briefings,
    draft_emails_for_searches,
)
from dealmill.outreach.drafts import DEFAULT_TEMPLATES, Templates, draft
from dealmill.search.resolution import prepare_snapshot
from dealmill.sources.feeds import feed_session
from dealmill.sources.scratch import frees_scratch, scratch_scope
from dealmill.sources.store import open_store


def context_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's briefing summary: its attributes, deal totals and contact counts."""
    return context.account_summary(Snapshot.from_folder(spark, data_dir, as_of).marts())


def context_deals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's deals in briefing order: open deals first, then by close date descending."""
    return context.build_ordered_list(
        context.DEALS, Snapshot.from_folder(spark, data_dir, as_of).marts()
    )


def context_calls(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's calls, newest first, with their signal mention counts."""
    return context.build_ordered_list(
        context.CALLS, Snapshot.from_folder(spark, data_dir, as_of).marts()
    )


def context_leads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's converted leads, highest score first, with their engagement metrics."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    marts = {
        "dim_accounts": snapshot.dim_accounts,
        "fct_funnel": snapshot.touched_leads,
    }
    return context.build_ordered_list(context.LEADS, marts)


def context_usage(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each account's latest month of product usage, regardless of its age."""
    return context.latest_usage(Snapshot.from_folder(spark, data_dir, as_of).marts())


def account_context(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Store the nested briefing of every account, or of those in ``ids``, and return its non-list columns.

    The table ``briefings`` is published at ``location``, by default in a scratch folder.
    """
    store = open_store(spark, location)
    with scratch_scope(spark):
        marts = Snapshot.from_folder(spark, data_dir, as_of).marts()
        stored_briefings = store.replace("briefings", context.briefings(marts, ids))
    return stored_briefings.drop("deals", "calls", "leads")


def draft_emails(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    templates: Templates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Draft an outreach email for every account."""
    return draft(
        context.account_highlights(
            Snapshot.from_folder(spark, data_dir, as_of).marts()
        ),
        templates,
    )


def search_briefings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    searches: DataFrame | None = None,
    location: str | None = None,
) -> DataFrame:
    """Store each search's best match and that account's nested briefing, and return a summary of both.

    The tables ``matches`` and ``briefings`` are published at ``location``, by default in a scratch folder.
    """
    store = open_store(feed_session(spark, data_dir), location)
    with scratch_scope(spark):
        snapshot = Snapshot.from_folder(store.spark, data_dir, as_of).pin_deals()
        prepared_searches, resolver = prepare_snapshot(spark, snapshot, searches)
        release = publish_search_briefings(prepared_searches, resolver, store)
    return summarize_search_briefings(
        open_store(spark, store.location).release(release.number)
    )


@frees_scratch
def outreach_batch(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    searches: DataFrame | None = None,
    templates: Templates = DEFAULT_TEMPLATES,
) -> DataFrame:
    """Resolve each search to an account and draft an email. Searches default to user-entered company names and sign-up emails."""
    snapshot = Snapshot.in_small_tasks(spark, data_dir, as_of).pin_deals()
    prepared_searches, resolver = prepare_snapshot(spark, snapshot, searches)
    return draft_emails_for_searches(
        prepared_searches, resolver, templates, draft_all=searches is None
    )
