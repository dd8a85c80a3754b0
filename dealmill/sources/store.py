"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder that is invisible to readers. Publishing then adds a small numbered
manifest, a *release*, that lists the subfolders of each table. Readers never see a partially written
table or a mix of two runs, a failed job changes nothing, and nothing is ever overwritten::

    <location>/_releases/00000002.json
    <location>/<table>/<write id>/part-*.parquet
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from dealmill.errors import NotPublishedError
from dealmill.functions.columns import quoted
from dealmill.operators.joins import null_safe_anti_join, union_all
from dealmill.operators.ranking import first_per_key
from dealmill.sources.folders import Folder, NumberedFiles
from dealmill.sources.layouts import Layout
from dealmill.sources.scratch import scratch_path


@dataclass(frozen=True)
class Part:
    """One data folder of a table, with its size in bytes (if the store wrote it) and optional row and null counts."""

    folder: str
    size: int | None = None
    layout: Layout = Layout()
    rows: int | None = None
    nulls: tuple[int, ...] = ()

    @classmethod
    def from_json(cls, data: dict) -> "Part":
        layout = Layout(**data.get("layout", {}))
        null_counts = tuple(data.get("nulls", ()))
        return cls(data["folder"], data["size"], layout, data.get("rows"), null_counts)


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and parts, oldest first. If ``key`` is set, later parts are applied as upserts on that key.

    An auxiliary table is hidden from listings. Its ``backs`` field names the latest folder of the table it supports.
    """

    schema: str
    parts: tuple[Part, ...]
    key: tuple[str, ...] = ()
    backs: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def rows(self) -> int | None:
        """The row count, or None unless the table has a single part with a recorded count."""
        return self.parts[0].rows if len(self.parts) == 1 else None

    @property
    def nulls(self) -> dict[str, int]:
        """The null count per column, or an empty dict if ``rows`` is unknown."""
        return {} if self.rows is None else dict(zip(self.columns, self.parts[0].nulls))

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "StoredTable":
        parts = tuple(map(Part.from_json, data["parts"]))
        return cls(data["schema"], parts, tuple(data["key"]), data.get("backs"))


@dataclass(frozen=True, eq=False)
class Release(Mapping[str, DataFrame]):
    """A snapshot of a store's tables, keyed by name. Release 0 is the empty store."""

    store: "TableStore"
    number: int
    tables: Mapping[str, StoredTable]
    notes: Mapping[str, Any]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise NotPublishedError(
                f"{name} has not been published in {self.store.location}"
            )
        return self.store.read(self.tables[name])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return (name for name, table in self.tables.items() if not table.backs)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def size_of(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(
            part.size or self.store.folder.size_of(part.folder)
            for part in self.tables[name].parts
        )


class TableStore:
    """The tables stored under one location. Supports concurrent readers but only one writing job at a time."""

    _writes = ""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)
        self.location = self.folder.location
        self._releases = NumberedFiles(self.folder.child("_releases"))

    def latest(self) -> Release:
        return self.release(self._releases.last_number())

    def published(self) -> Release:
        """Return the latest release, or raise ``NotPublishedError`` if there is none."""
        release = self.latest()
        if not release.number:
            raise NotPublishedError(
                f"nothing has been published in {self.location} yet"
            )
        return release

    def release(self, number: int) -> Release:
        manifest = (
            self._releases.read(number) if number else {"tables": {}, "notes": {}}
        )
        tables = {
            name: StoredTable.from_json(table)
            for name, table in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["notes"])

    def write(
        self, name: str, rows: DataFrame, layout: Layout = Layout()
    ) -> StoredTable:
        """Write rows to a new folder. They are not visible to readers until published."""
        path = f"{self._writes}{name}/{uuid.uuid4().hex}"
        layout.write(rows, self.folder.resolve(path))
        return StoredTable(
            rows.schema.toNullable().toDDL(),
            (Part(path, self.folder.size_of(path), layout),),
        )

    def publish(
        self,
        tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any] | None = None,
        after: Release | None = None,
    ) -> Release:
        """Atomically commit written tables as a new release. Other tables and notes carry over.

        Args:
            after: The release that the tables were derived from. Publishing fails with
                ``FileExistsError`` if another job has published since.
        """
        base = self.latest() if after is None else after
        release = Release(
            self,
            base.number + 1,
            {**base.tables, **tables},
            {**base.notes, **(notes or {})},
        )
        table_metadata = {
            name: table.to_json() for name, table in release.tables.items()
        }
        self._releases.create(
            release.number, {"tables": table_metadata, "notes": release.notes}
        )
        return release

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Fully replace one table and return a DataFrame that reads the published version."""
        return self.publish({name: self.write(name, rows)})[name]

    def read(self, table: StoredTable) -> DataFrame:
        base_df, *delta_dfs = (self._read_part(table, part) for part in table.parts)
        if not delta_dfs or not table.key:
            return union_all([base_df, *delta_dfs])
        versions_df = union_all(
            df.withColumn("_part", lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest_df = (
            delta_dfs[0]
            if len(delta_dfs) == 1
            else first_per_key(versions_df, table.key, [desc("_part")]).drop("_part")
        )
        return null_safe_anti_join(base_df, versions_df, table.key).unionByName(
            latest_df
        )

    def _read_part(self, table: StoredTable, part: Part) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(
            self.folder.resolve(part.folder)
        )
        # Spark moves the partition column to the end, so restore the declared column order.
        return (
            df.select(*map(quoted, table.columns)) if part.layout.partition_by else df
        )

    def unused_folders(self, keep: Iterable[Release] = ()) -> list[str]:
        """Return the folders not referenced by the latest release or any release in ``keep``.

        The store never deletes anything; this list is for an external retention process.
        """
        tables = [
            table
            for release in (self.latest(), *keep)
            for table in release.tables.values()
        ]
        referenced_folders = {part.folder for table in tables for part in table.parts}
        entries = self.folder.child(f"./{self._writes}").names()
        table_folders = [
            f"{self._writes}{name}" for name in entries if not name.startswith("_")
        ]
        part_folders = [
            f"{name}/{write_id}"
            for name in table_folders
            for write_id in self.folder.child(name).names()
        ]
        return [
            self.folder.resolve(folder)
            for folder in part_folders
            if folder not in referenced_folders
        ]


def open_store(spark: SparkSession, location: str | None = None) -> TableStore:
    """Open the store at ``location``, or a new store in the scratch folder if no location is given."""
    return TableStore(spark, location or scratch_path(spark, "store"))
