"""A store that keeps each table at a fixed path, for external readers that are unaware of releases.

Publishing renames the completed write into place and moves the previous version back to its staging
folder. The fixed path therefore holds exactly the current rows, and nothing is overwritten or deleted::

    <location>/<table>/part-*.parquet
    <location>/_writes/<table>/<write id>/part-*.parquet

The swap is not atomic: the path is missing between the two renames, and in-flight external reads must be retried.
"""

from collections.abc import Mapping
from dataclasses import replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame

from dealmill.sources.layouts import Layout
from dealmill.sources.store import Part, Release, StoredTable, TableStore

# Marker file that records a write's original staging folder.
_ORIGIN_FILE = "_origin.json"


class PlainStore(TableStore):
    """A store that only supports full table replacement, not upserts."""

    _writes = "_writes/"

    def write(
        self, name: str, rows: DataFrame, layout: Layout = Layout()
    ) -> StoredTable:
        if self.folder.has(name) and not self.folder.child(name).has(_ORIGIN_FILE):
            raise FileExistsError(
                f"{self.folder.resolve(name)} holds files that this store didn't write"
            )
        table = super().write(name, rows, layout)
        self.folder.child(table.parts[0].folder).create_json(
            _ORIGIN_FILE, table.parts[0].folder
        )
        return table

    def publish(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any] | None = None,
        after: Release | None = None,
    ) -> Release:
        """Publish the release and move its tables into place, including any left staged by an interrupted job."""
        release = super().publish(tables, notes, after)
        for name, table in release.tables.items():
            (part,) = table.parts
            if self.folder.has(part.folder):
                if self.folder.has(name):
                    self.folder.move(
                        name, self.folder.child(name).read_json(_ORIGIN_FILE)
                    )
                self.folder.move(part.folder, name)
        return release

    def read(self, table: StoredTable) -> DataFrame:
        (part,) = table.parts
        if self.folder.has(part.folder):
            return super().read(table)
        name = PurePosixPath(part.folder).parent.name
        if self.folder.child(name).read_json(_ORIGIN_FILE) != part.folder:
            raise FileNotFoundError(
                f"{self.folder.resolve(part.folder)} has been removed"
            )
        return super().read(replace(table, parts=(Part(name),)))
