"""Warehouse layers stored under a single root location."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.concurrency import map_concurrently
from dealmill.errors import NotPublishedError
from dealmill.functions.columns import identifier
from dealmill.models.collaboration import OPTIONAL_CLEANERS
from dealmill.models.snapshot import Snapshot
from dealmill.models.staging import CLEANERS
from dealmill.models.staging_views import build_cleaning_query
from dealmill.sources.feeds import FEED_SCHEMAS, parquet_path
from dealmill.sources.folders import Folder
from dealmill.sources.information_schema import describe_databases
from dealmill.sources.json_feeds import UNDECLARED
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.sql_names import (
    catalog_lock,
    get_database_owner,
    replace_views,
    build_table_query,
)
from dealmill.sources.store import Part, Release, StoredTable, TableStore

LAYERS = ("raw", "staging", "marts")


class Warehouse:
    """Raw tables, staging views over them, and marts.

    The staging layer is not materialized. Like the marts, it records its source raw release and snapshot
    time, and its views are derived from those on read. Separate stores hold the marts' ``search``
    indexes, ``checks`` report and ``published`` copies.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.raw = TableStore(spark, self.folder.resolve("raw"))
        self.staging = TableStore(spark, self.folder.resolve("staging"))
        self.marts = TableStore(spark, self.folder.resolve("marts"))
        self.search = TableStore(spark, self.folder.resolve("search"))
        self.checks = TableStore(spark, self.folder.resolve("checks"))
        self.published = PlainStore(spark, self.folder.resolve("published"))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse at ``location`` and register its tables under SQL names like ``marts.dim_accounts``."""
        warehouse = cls(spark, location)
        warehouse.register_layers()
        return warehouse

    def optional(self) -> "Warehouse":
        """Return the warehouse for optional feeds, which is stored separately but shares the same SQL databases."""
        return Warehouse(self.spark, self.folder.resolve("optional"))

    def create_layers(self) -> None:
        for layer in (self.raw, self.staging, self.marts):
            layer.folder.create()

    def attach_parquet_feeds(self, data_dir: str) -> None:
        """Register the ``<feed>.parquet`` files in ``data_dir`` as the raw tables without copying them."""
        folder = Folder(self.spark, data_dir).location
        parts = {feed: Part(parquet_path(folder, feed)) for feed in FEED_SCHEMAS}
        self.raw.publish(
            {
                feed: StoredTable(FEED_SCHEMAS[feed], (part,))
                for feed, part in parts.items()
            }
        )
        self.update_layer("raw")

    def store_raw(self, feeds: Mapping[str, DataFrame]) -> None:
        """Write the given DataFrames to the raw layer, replacing tables of the same name."""
        self.raw.publish(
            map_concurrently(
                self.spark, lambda feed: self.raw.write(feed, feeds[feed]), feeds
            )
        )
        self.update_layer("raw")

    def publish_staging(self, as_of: datetime) -> Release:
        """Point the staging views at the current raw tables and a snapshot time."""
        raw = self.raw.latest()
        missing = [feed for feed in FEED_SCHEMAS if feed not in raw]
        if missing:
            raise NotPublishedError(
                f"load these feeds into {self.raw.location} first: {', '.join(missing)}"
            )
        staging = self.staging.publish(
            {}, {"raw_release": raw.number, "as_of": as_of.isoformat()}
        )
        self.update_layer("staging")
        return staging

    def snapshot_behind(self, release: Release) -> Snapshot:
        """Return the snapshot (raw tables and as-of time) that a staging or marts release was built from."""
        return Snapshot(
            self.raw.release(release.notes["raw_release"]),
            datetime.fromisoformat(release.notes["as_of"]),
        )

    def staging_views(self) -> Mapping[str, DataFrame]:
        """Return the latest staging views by name. After a blocked refresh they are newer than the marts."""
        return self.snapshot_behind(self.staging.published()).staging()

    def register_layers(self) -> None:
        """Register the published tables in the ``raw``, ``staging`` and ``marts`` catalog databases.

        Also updates ``information_schema``. The tables are visible to all sessions in the Spark application
        until another warehouse is registered.
        """
        self.raw.published()
        with catalog_lock:
            for layer in LAYERS:
                self._register_layer(layer)
            self._describe_layers()

    def update_layer(self, layer: str) -> None:
        """Refresh a layer's catalog views after a publish, if this warehouse is the one currently registered."""
        with catalog_lock:
            if self._is_shown(layer):
                self._register_layer(layer)
                self._describe_layers()

    def register_views(self) -> None:
        """Register the layers, plus session-scoped temp views named ``raw_<feed>``, ``stg_<feed>`` and ``<mart>``."""
        self.register_layers()
        register_views(
            {f"raw_{feed}": table for feed, table in self.raw.latest().items()}
        )
        if self.staging.latest().number:
            register_views(self.staging_views())
        register_views(self.marts.latest())

    def unused_folders(self) -> list[str]:
        """List the folders of replaced or never-published tables, which retention may delete between runs."""
        releases = (self.staging.latest(), self.marts.latest())
        raw_in_use = [
            self.raw.release(release.notes.get("raw_release", 0))
            for release in releases
        ]
        stores = (self.marts, self.search, self.checks, self.published)
        return self.raw.unused_folders(raw_in_use) + [
            folder for store in stores for folder in store.unused_folders()
        ]

    def _is_shown(self, layer: str) -> bool:
        return get_database_owner(self.spark, layer) == self.folder.location

    def _describe_layers(self) -> None:
        def get_stored_tables(layer: str) -> dict[str, StoredTable]:
            return {
                **getattr(self.optional(), layer).latest().tables,
                **getattr(self, layer).latest().tables,
            }

        tables_by_layer = {
            layer: get_stored_tables(layer) for layer in LAYERS if self._is_shown(layer)
        }
        describe_databases(self.spark, tables_by_layer, self.folder.location)

    def _register_layer(self, layer: str) -> None:
        queries = {**self.optional()._queries(layer), **self._queries(layer)}
        replace_views(self.spark, layer, queries, self.folder.location)

    def _queries(self, layer: str) -> dict[str, str]:
        release = getattr(self, layer).latest()
        if layer != "staging" or not release.number:
            return {name: build_table_query(release, name) for name in release}
        snapshot = self.snapshot_behind(release)
        raw, queries = snapshot.raw, {}
        for feed, cleaner in (CLEANERS | OPTIONAL_CLEANERS).items():
            if feed in raw:
                columns = [
                    column
                    for column in raw.tables[feed].columns
                    if column != UNDECLARED
                ]
                queries[f"stg_{feed}"] = build_cleaning_query(
                    cleaner, build_table_query(raw, feed), columns, snapshot.as_of
                )
        return queries


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temp view without writing any data."""
    for name, table in tables.items():
        table.createOrReplaceTempView(identifier(name))
