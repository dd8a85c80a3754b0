"""Daily refresh: publish staging views, validate the feeds, publish all marts together, then validate the marts."""

import math
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dealmill.errors import QualityGateError
from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.models.snapshot import MARTS, Snapshot
from dealmill.plans.catalog import expose_marts
from dealmill.plans.journal import Journal
from dealmill.plans.mart_checks import MartChecks
from dealmill.plans.warehouse import Warehouse, register_views
from dealmill.quality.checks import get_blocking_failures, count_failures
from dealmill.quality.rules import RULES, Rule
from dealmill.sources.audit import table_sizes
from dealmill.sources.layouts import Layout
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import Release, StoredTable
from dealmill.streaming.upserts import Delivery, reset_delivery_metadata
from dealmill.streaming.usage import (
    MONTHLY_LAYOUT,
    USAGE_TABLE,
    merge_usage,
    write_usage,
)

# The column to sum in each mart as a quick completeness check.
CONTROL_TOTALS = {
    "dim_accounts": "closed_won_revenue",
    "dim_reps": "closed_won_revenue",
    "fct_calls": "total_mentions",
    "fct_funnel": "total_activities",
    "fct_opportunities": "amount",
    "fct_product_usage": "total_events",
}
DEAL_BUCKETED_MARTS = ("fct_calls", "fct_opportunities")
# Target input bytes per bucket for these marts, measured on the larger of their feeds.
BUCKET_BYTES = 128 << 20
MIN_BUCKETS, MAX_BUCKETS = 4, 1 << 16
# Up to this many buckets, writing one file per task and bucket is cheaper than an extra shuffle of the output.
SMALL_BUCKET_COUNT = 8


def refresh(
    warehouse: Warehouse,
    as_of: datetime,
    blocking: Collection[Rule] = RULES,
    roster: DataFrame | None = None,
    journal: Journal | None = None,
    mart_checks: MartChecks | None = None,
) -> dict[str, int]:
    """Rebuild the marts from the current raw tables and return the failure count for each rule.

    Usage is partitioned by month. Calls and deals are co-bucketed on ``opp_id``.

    Args:
        as_of: Snapshot time shared by all views and marts.
        blocking: Built-in or custom rules that raise ``QualityGateError`` on failure. Other rules only warn.
        roster: Sales reps as ``owner_id, rep_name``. Defaults to the account owners.
        mart_checks: Optional checks to run after the marts are published.
    """
    journal = journal or Journal()
    staging = warehouse.publish_staging(as_of)
    snapshot = Snapshot(warehouse.snapshot_behind(staging).raw, as_of, roster)
    register_views(snapshot.staging())

    failures = journal.once("checks", lambda: count_failures(snapshot.raw, RULES))
    if custom_rules := [rule for rule in blocking if rule not in RULES]:
        failures |= count_failures(snapshot.raw, custom_rules)
    if blocking_failures := get_blocking_failures(failures, blocking):
        raise QualityGateError(blocking_failures)

    def write_mart(mart: str) -> dict[str, StoredTable]:
        if mart == USAGE_TABLE:
            return write_usage(
                warehouse.marts,
                *map(snapshot.staged, ("product_events", "accounts")),
                MONTHLY_LAYOUT,
            )
        layout = (
            _choose_deal_bucket_layout(snapshot.raw)
            if mart in DEAL_BUCKETED_MARTS
            else Layout()
        )
        return {mart: warehouse.marts.write(mart, snapshot.marts()[mart], layout)}

    with scratch_scope(warehouse.spark):
        # The usage mart doesn't read the shared inputs, so only materialize them if another mart is pending.
        if not all(
            journal.is_done(f"marts.{mart}") for mart in MARTS if mart != USAGE_TABLE
        ):
            snapshot.pin_shared()
        written_tables = journal.write_groups(
            "marts", warehouse.marts, MARTS, write_mart
        )
    metadata = {
        **staging.notes,
        **reset_delivery_metadata(warehouse.marts.latest()),
        "failures": failures,
    }
    register_views(warehouse.marts.publish(written_tables, metadata))
    expose_marts(warehouse)
    if mart_checks:
        mart_checks.run(warehouse)
    return failures


def merge_into_marts(
    warehouse: Warehouse, events: DataFrame, delivery: Delivery
) -> bool:
    """Merge cleaned events into the published usage mart between refreshes. Return False if already merged.

    Account attributes come from the snapshot that built the marts, even if newer data has been loaded since.
    """
    accounts = warehouse.snapshot_behind(warehouse.marts.published()).staged("accounts")
    is_new = merge_usage(warehouse.marts, events, accounts, delivery)
    register_views(warehouse.marts.latest())
    expose_marts(warehouse)
    return is_new


def refresh_strictly(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Attempt a refresh with every rule blocking, then summarize the marts visible to readers."""
    try:
        refresh(warehouse, as_of, RULES)
        status, failed_rule_count = "published", 0
    except QualityGateError as error:
        status, failed_rule_count = "blocked", len(error.failures)
    status_columns = named(status=lit(status), failed_rules=lit(failed_rule_count))
    sizes = table_sizes(warehouse.marts.published(), CONTROL_TOTALS)
    return sizes.select("table_name", *status_columns, "row_count", "control_total")


def describe_published_relations(warehouse: Warehouse) -> DataFrame:
    """Return the size of every staging view and mart, with control totals for the marts."""
    sizes = table_sizes(
        {**warehouse.staging_views(), **warehouse.marts.published()}, CONTROL_TOTALS
    )
    layer = first_matching_label({"marts": col("table_name").isin(*MARTS)}, "staging")
    return sizes.select(layer.alias("layer"), "*")


def _choose_deal_bucket_layout(raw: Release) -> Layout:
    """Bucket by ``opp_id``, rounding the bucket count up to a power of two so it changes only as the feeds double."""
    target_buckets = max(
        MIN_BUCKETS,
        *(raw.size_of(feed) / BUCKET_BYTES for feed in ("calls", "opportunities")),
    )
    num_buckets = min(2 ** math.ceil(math.log2(target_buckets)), MAX_BUCKETS)
    return Layout(
        bucket_by="opp_id",
        buckets=num_buckets,
        gather_buckets=num_buckets > SMALL_BUCKET_COUNT,
    )
