"""Apply right-to-be-forgotten requests by removing people and their activity from warehouse tables."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from dealmill.concurrency import map_concurrently
from dealmill.functions.columns import named
from dealmill.functions.text import normalize_search_text
from dealmill.operators.joins import (
    flag_bloom_matches,
    lookup_join,
    apply_bloom_filter,
    union_all,
)
from dealmill.plans.indexing import publish_search_indexes
from dealmill.plans.refresh import CONTROL_TOTALS, refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.rules import ENTITY_KEY_RULES, Rule
from dealmill.sources.audit import table_sizes
from dealmill.sources.scratch import pin, scratch_scope
from dealmill.sources.store import Release
from dealmill.vocabulary import PLACEHOLDER_EMAILS

log = logging.getLogger(__name__)

# Maps each person feed to its ID column and related activity feed.
_PERSON_FEEDS = {
    "contacts": ("contact_id", "contact_roles"),
    "leads": ("lead_id", "lead_activities"),
    "product_users": ("product_user_id", "product_events"),
}


def erase(
    warehouse: Warehouse,
    requests_df: DataFrame,
    ignored_emails: Collection[str] = PLACEHOLDER_EMAILS,
    blocking: Collection[Rule] = ENTITY_KEY_RULES,
) -> DataFrame:
    """Rewrite the raw tables without the people whose ``email`` is in ``requests_df``, and rebuild downstream data.

    The staging views, marts, published folders and search indexes keep their snapshot time and roster.
    The result contains no personal data, only before and after row counts for each raw table and mart, and
    the marts' control totals. It is safe to rerun after an interruption or with the same requests.

    Erased rows are no longer visible under any table name, but dealmill never deletes stored files. Erasure is
    complete once the ``Warehouse.unused_folders`` and any feeds attached without loading have been removed.

    Args:
        ignored_emails: Addresses shared by many people. These are skipped, as are nulls and values without ``@``.
        blocking: See ``refresh``. Relevant if feeds have been loaded since the last refresh.
    """
    raw = warehouse.raw.published()
    marts = warehouse.marts.published()
    with scratch_scope(warehouse.spark):
        warehouse.store_raw(apply_erasure_requests(raw, requests_df, ignored_emails))

    roster_df = marts["dim_reps"].select("owner_id", "rep_name")
    refresh(warehouse, warehouse.snapshot_behind(marts).as_of, blocking, roster_df)
    if warehouse.search.latest().number:
        publish_search_indexes(warehouse)
    log.warning(
        "erased rows stay on disk until the warehouse's %d unused folders go",
        len(warehouse.unused_folders()),
    )
    releases_by_layer = {
        "raw": (raw, warehouse.raw.latest()),
        "marts": (marts, warehouse.marts.latest()),
    }
    return pin(
        union_all(
            _compare_row_counts(layer, *releases)
            for layer, releases in releases_by_layer.items()
        )
    )


def apply_erasure_requests(
    raw: Mapping[str, DataFrame],
    requests_df: DataFrame,
    ignored_emails: Collection[str] = PLACEHOLDER_EMAILS,
) -> dict[str, DataFrame]:
    """Return the person and activity feeds, excluding rows that match a requested email or its person IDs.

    Email matching ignores case and leading or trailing whitespace.
    """
    emails_df = requests_df.select(
        normalize_search_text("email").alias("address")
    ).filter(col("address").contains("@"))
    is_ignored = col("address").isin(
        [normalize_search_text(lit(email)) for email in ignored_emails]
    )
    addresses_df = pin(emails_df.filter(~is_ignored).distinct())

    def erase_from_feed(feed: str) -> dict[str, DataFrame]:
        key, activity_feed = _PERSON_FEEDS[feed]
        people_df = raw[feed].withColumn("address", normalize_search_text("email"))
        matched_df = lookup_join(
            apply_bloom_filter(people_df, addresses_df, ["address"]),
            addresses_df,
            "address",
            "inner",
        )
        ids_df = pin(matched_df.select(key).distinct())

        def exclude_matches(
            df: DataFrame, exclusions: Mapping[str, DataFrame]
        ) -> DataFrame:
            """Drop excluded rows, shuffling only Bloom filter matches on the IDs to erase, including null IDs."""
            flagged_df = flag_bloom_matches(df, ids_df, [key], "_suspect")
            candidates_df = flagged_df.filter("_suspect")
            # Avoid an anti join: the optimizer would push it below the Bloom filter and shuffle every row.
            for column, exclusion_df in exclusions.items():
                joined_df = lookup_join(
                    candidates_df,
                    exclusion_df.withColumn("_listed", lit(True)),
                    column,
                    spread_by=key,
                )
                candidates_df = joined_df.filter(isnull("_listed")).drop("_listed")
            return (
                flagged_df.filter("NOT _suspect")
                .unionByName(candidates_df)
                .drop("_suspect")
            )

        retained_df = exclude_matches(
            people_df, {"address": addresses_df, key: ids_df}
        ).drop("address")
        return {
            feed: retained_df,
            activity_feed: exclude_matches(raw[activity_feed], {key: ids_df}),
        }

    feed_groups = map_concurrently(
        addresses_df.sparkSession, erase_from_feed, _PERSON_FEEDS
    ).values()
    return {feed: df for group in feed_groups for feed, df in group.items()}


def get_unsubscribed_emails(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``email`` of every lead who unsubscribed."""
    unsubscribed_df = (
        raw["lead_activities"]
        .filter(col("activity_type") == "Unsubscribe")
        .select("lead_id")
        .distinct()
    )
    return lookup_join(raw["leads"], unsubscribed_df, "lead_id", "left_semi").select(
        "email"
    )


def _compare_row_counts(layer: str, before: Release, after: Release) -> DataFrame:
    before_df = table_sizes(before).select(
        "table_name", *named(rows_before="row_count")
    )
    columns = named(
        layer=lit(layer),
        table_name="table_name",
        rows_before="rows_before",
        rows_after="row_count",
    )
    return before_df.join(table_sizes(after, CONTROL_TOTALS), "table_name").select(
        *columns, "control_total"
    )
