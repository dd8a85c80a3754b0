"""Jobs that read a directory of Parquet feeds and persist their output.

Each job writes its tables to ``location`` (a scratch directory by default) and returns an audit of them.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.functions.dates import resolve_snapshot_time
from dealmill.models.snapshot import Snapshot
from dealmill.plans.catalog import (
    CALLS_AND_USAGE_SQL,
    query_warehouse,
    profile_searchable_columns,
)
from dealmill.plans.dashboards import store_reports, describe_stored_reports
from dealmill.plans.export import audit_extracts, write_extracts
from dealmill.plans.mart_checks import REPORT_TABLE, MartChecks
from dealmill.plans.refresh import describe_published_relations, refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.rules import ENTITY_KEY_RULES, Rule
from dealmill.sources.feeds import parquet_feeds
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.scratch import scratch_path, scratch_scope
from dealmill.sources.store import open_store


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    blocking: Collection[Rule] = ENTITY_KEY_RULES,
) -> DataFrame:
    """Publish the staging views, validate the feeds and write the marts. By default, only entity key rules block."""
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    warehouse.attach_parquet_feeds(data_dir)
    refresh(warehouse, resolve_snapshot_time(as_of), blocking)
    return describe_published_relations(warehouse)


def check_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    checks: MartChecks = MartChecks(),
) -> DataFrame:
    """Refresh the marts, then validate their primary and foreign keys. By default, a duplicate key fails the run."""
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    warehouse.attach_parquet_feeds(data_dir)
    refresh(
        warehouse, resolve_snapshot_time(as_of), ENTITY_KEY_RULES, mart_checks=checks
    )
    return warehouse.checks.published()[REPORT_TABLE]


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    statement: str = CALLS_AND_USAGE_SQL,
) -> DataFrame:
    """Publish a warehouse and query it from a new session. Defaults to monthly calls and usage per account."""
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    warehouse.store_raw(parquet_feeds(spark, data_dir))
    refresh(warehouse, resolve_snapshot_time(as_of), ENTITY_KEY_RULES)
    return query_warehouse(spark.newSession(), warehouse.folder.location, statement)


def discover_columns(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish a warehouse, then discover and profile its searchable columns through a new session's catalog."""
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    warehouse.attach_parquet_feeds(data_dir)
    refresh(warehouse, resolve_snapshot_time(as_of), ENTITY_KEY_RULES)
    return profile_searchable_columns(
        Warehouse(spark.newSession(), warehouse.folder.location)
    )


def export_report_sources(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Write the eight extracts that the dashboards read."""
    return audit_extracts(_export(spark, data_dir, as_of, location))


def build_dashboards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
    segment: str = "%",
) -> DataFrame:
    """Write a fresh set of extracts, then build and store all 33 reports from them."""
    report_store = open_store(spark, location)
    store_reports(_export(spark, data_dir, as_of, None), report_store, segment)
    return describe_stored_reports(report_store)


def _export(
    spark: SparkSession, data_dir: str, as_of: datetime, location: str | None
) -> PlainStore:
    extracts = PlainStore(spark, location or scratch_path(spark, "extracts"))
    with scratch_scope(spark):
        snapshot = Snapshot.from_folder(spark, data_dir, as_of).pin_shared()
        write_extracts(snapshot.marts(), snapshot, extracts)
    return extracts
