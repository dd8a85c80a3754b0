"""Load CSV snapshots into the raw layer."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmill.errors import FeedError
from dealmill.plans.journal import Journal
from dealmill.plans.load_gate import LoadGate
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.audit import column_profile, value_profile
from dealmill.sources.csv_feeds import read_csv
from dealmill.sources.csv_text import MAX_RECORD_BYTES
from dealmill.sources.feeds import FEED_SCHEMAS, csv_path
from dealmill.sources.folders import Folder
from dealmill.sources.literals import literal_table
from dealmill.sources.observed import create_observation_session, write_with_counts
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import StoredTable

log = logging.getLogger(__name__)


def load_feeds(
    warehouse: Warehouse,
    feed_dir: str,
    schemas: Mapping[str, str | None] = FEED_SCHEMAS,
    journal: Journal | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
    gate: LoadGate | None = None,
) -> dict[str, int]:
    """Fully reload raw tables from the files or folders ``<feed_dir>/<feed>.csv`` and return their row counts.

    No cleaning is applied. The load is atomic: if any feed fails, all tables keep their previous data.
    Row and null counts are collected during the write and published with the tables.

    Args:
        schemas: The feeds to load (all twelve by default), each mapped to its schema or None to infer it.
        max_record_bytes: See ``read_csv``.
        gate: Optional validator that limits how far the feeds may drift from their previous load.
    """
    paths = resolve_feed_paths(warehouse.spark, feed_dir, schemas)
    session = create_observation_session(warehouse.spark)

    def write_feed(feed: str) -> dict[str, StoredTable]:
        df = read_csv(session, paths[feed], schemas[feed], max_record_bytes)
        return {feed: write_with_counts(warehouse.raw, feed, df)}

    warehouse.create_layers()
    with scratch_scope(warehouse.spark):
        written_tables = (journal or Journal()).write_groups(
            "raw", warehouse.raw, schemas, write_feed
        )
    if gate:
        gate.admit(warehouse, written_tables)
    warehouse.raw.publish(written_tables)
    warehouse.update_layer("raw")
    loaded_counts = {feed: table.rows for feed, table in written_tables.items()}
    for feed, row_count in loaded_counts.items():
        log.info("loaded %d rows into %s", row_count, feed)
    return loaded_counts


def resolve_feed_paths(
    spark: SparkSession, feed_dir: str, feeds: Iterable[str]
) -> dict[str, str]:
    """Return the path of each feed, failing fast with ``FeedError`` if any is missing."""
    paths = {feed: csv_path(feed_dir, feed) for feed in feeds}
    if missing_paths := [
        path for path in paths.values() if not Folder(spark, path).exists()
    ]:
        raise FeedError(f"not delivered: {', '.join(missing_paths)}")
    return paths


def audit_load(warehouse: Warehouse) -> DataFrame:
    """Return the row, null, distinct value and character counts for each column of each raw feed."""
    profile_df = value_profile(warehouse.raw.published()).withColumnRenamed(
        "table_name", "feed"
    )
    return profile_df.select(
        "feed",
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "total_chars",
    )


def audit_schema(warehouse: Warehouse) -> DataFrame:
    """Return the position, data type, row count and null count for each column of each raw feed.

    Reuses counts collected at load time. Only feeds without them, such as attached feeds, are scanned.
    """
    raw = warehouse.raw.published()
    stored_stats = [
        (
            feed,
            field.name,
            position,
            field.dataType.simpleString(),
            table.rows,
            null_count,
        )
        for feed, table in raw.tables.items()
        if table.rows is not None
        for position, (field, null_count) in enumerate(
            zip(StructType.fromDDL(table.schema), table.parts[0].nulls), start=1
        )
    ]
    schema = "feed string, column_name string, position int, data_type string, row_count bigint, null_count bigint"
    audit_df = literal_table(warehouse.spark, schema, stored_stats)
    if feeds_without_stats := {
        feed: raw[feed] for feed in raw if raw.tables[feed].rows is None
    }:
        return audit_df.unionByName(
            column_profile(feeds_without_stats).withColumnRenamed("table_name", "feed")
        )
    return audit_df
