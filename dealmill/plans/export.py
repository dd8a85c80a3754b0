"""Export the dashboards' source tables, each to a plain Parquet folder named after the table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealmill.models.snapshot import MARTS, Snapshot
from dealmill.plans.journal import Journal
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.audit import column_profile
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.store import Release

EXPORTED_FEEDS = ("opportunities", "stage_history")


def write_extracts(
    marts: Mapping[str, DataFrame],
    snapshot: Snapshot,
    extracts: PlainStore,
    journal: Journal | None = None,
) -> Release:
    """Replace the extracts in a single release with the six marts and two staging views from their snapshot."""
    views = {f"stg_{feed}": snapshot.staged(feed) for feed in EXPORTED_FEEDS}
    sources = {**{name: marts[name] for name in MARTS}, **views}
    written_tables = (journal or Journal()).write_tables(
        "export", extracts, sources, sources.get
    )
    return extracts.publish(written_tables, {"as_of": snapshot.as_of.isoformat()})


def export_warehouse(
    warehouse: Warehouse, extracts: PlainStore, journal: Journal | None = None
) -> Release:
    """Export the published marts along with the staging views they were built from."""
    marts = warehouse.marts.published()
    return write_extracts(marts, warehouse.snapshot_behind(marts), extracts, journal)


def audit_extracts(extracts: PlainStore) -> DataFrame:
    """Return the position and null count of each column in each extract, with the extract's row count."""
    profile_df = column_profile(extracts.published()).withColumnRenamed(
        "table_name", "source_name"
    )
    return profile_df.select(
        "source_name", "column_name", "position", "row_count", "null_count"
    )
