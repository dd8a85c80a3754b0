"""Batch generation of a briefing or an email draft for each string in a table of searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, size, when

from dealmill.concurrency import run_concurrently
from dealmill.functions.labels import first_matching_label
from dealmill.operators.joins import lookup_join
from dealmill.outreach.context import account_highlights, build_briefings_for_ids
from dealmill.outreach.drafts import DEFAULT_TEMPLATES, Templates, draft
from dealmill.search.matching import PreparedSearches
from dealmill.search.resolution import Resolver
from dealmill.sources.scratch import pin
from dealmill.sources.store import Release, TableStore

_RESULT_COLUMNS = """
    search_text input_type status account_id account_name confidence opening_rule opening_facts reason_rule email_text
""".split()


def draft_emails_for_searches(
    searches: PreparedSearches,
    resolver: Resolver,
    templates: Templates = DEFAULT_TEMPLATES,
    draft_all: bool = False,
) -> DataFrame:
    """Return one row per distinct ``search_text``, with its best candidate account and that account's email draft.

    The status is ``no_match`` without a candidate, ``no_context`` if the candidate isn't a known,
    named account, and otherwise ``drafted``. Each account's email is drafted once, however many searches match it.

    Args:
        draft_all: Draft for every account while the searches are resolved, instead of for the matched
            accounts afterwards. The result is the same, but this is faster if the searches match most accounts.
    """

    def resolve_best_candidates() -> DataFrame:
        candidates = resolver.resolve(searches).filter(col("candidate_rank") == 1)
        return pin(
            candidates.select("search_text", "account_id", "account_name", "confidence")
        )

    def build_drafts(ids: DataFrame | None) -> DataFrame:
        return draft(account_highlights(resolver.marts, ids), templates)

    if draft_all:
        best_candidates, drafts = run_concurrently(
            searches.values.sparkSession,
            resolve_best_candidates,
            lambda: pin(build_drafts(None)),
        )
    else:
        best_candidates = resolve_best_candidates()
        drafts = build_drafts(best_candidates)
    requests = searches.requests.join(best_candidates, "search_text", "left")
    with_drafts = lookup_join(requests, drafts, "account_id", spread_by="search_text")

    has_match = isnotnull("confidence")
    status = coalesce(
        "status", first_matching_label({"no_context": has_match}, "no_match")
    )
    email_text = coalesce("email_text", when(has_match, templates.no_information))
    return with_drafts.withColumns({"status": status, "email_text": email_text}).select(
        *_RESULT_COLUMNS
    )


def publish_search_briefings(
    searches: PreparedSearches, resolver: Resolver, store: TableStore
) -> Release:
    """Publish each search's best candidate as ``matches``, and the matched accounts' records as ``briefings``.

    Searches that match the same account share one briefing record, keyed by ``account_id``.
    """
    candidates = (
        resolver.resolve(searches)
        .filter(col("candidate_rank") == 1)
        .drop("candidate_rank")
    )
    matches = store.write("matches", candidates)
    briefings = store.write(
        "briefings", build_briefings_for_ids(resolver.marts, store.read(matches))
    )
    return store.publish({"matches": matches, "briefings": briefings})


def summarize_search_briefings(release: Release) -> DataFrame:
    """Return each match from ``publish_search_briefings`` with its main briefing metrics. Counts are 0 without an account."""
    count_cols = (
        size("deals").cast("bigint").alias("deal_count"),
        "call_count",
        "lead_count",
    )
    highlight_cols = (
        "top_opp_id",
        "latest_call_id",
        "top_lead_id",
        "usage_month",
        "engagement_tier",
    )
    metrics = release["briefings"].select(
        "account_id", "has_summary", "segment", "arr", *count_cols, *highlight_cols
    )
    with_metrics = lookup_join(
        release["matches"], metrics, "account_id", spread_by="search_text"
    )
    return with_metrics.fillna(
        {"has_summary": False, "deal_count": 0, "call_count": 0, "lead_count": 0}
    )
