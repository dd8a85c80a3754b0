"""Track changes between successive full snapshots of a table as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from dealmill.errors import NotPublishedError, SnapshotError
from dealmill.functions.columns import named
from dealmill.functions.dates import day
from dealmill.functions.labels import first_matching_label, holds
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import pin, scratch_scope
from dealmill.sources.store import Release, TableStore
from dealmill.streaming.upserts import append_or_upsert

DEAL_COLUMNS = ("account_id", "owner_id", "stage", "amount", "close_date")

_VALIDITY_COLUMN_TYPES = {
    "valid_from": "date",
    "valid_to": "date",
    "opened_by": "string",
    "closed_by": "string",
}


@dataclass(frozen=True)
class ChangeCounts:
    """The number of keys inserted, updated and deleted relative to the previous snapshot."""

    inserts: int
    updates: int
    deletes: int


@dataclass(frozen=True)
class History:
    """An SCD2 table with one version for each run of consecutive snapshots in which a key's row is unchanged.

    Only the ``tracked`` columns are stored and compared, using null-safe equality. Applying a snapshot
    writes only the versions it opens and closes, and publishes them atomically with the snapshot date.
    """

    store: TableStore
    name: str = "deal_history"
    key: str = "opp_id"
    tracked: Sequence[str] = DEAL_COLUMNS

    def versions(self) -> DataFrame:
        """Return each version's key, ``valid_from``, ``valid_to``, ``opened_by``, ``closed_by`` and tracked columns.

        A version is opened by an ``insert`` or ``update``, and closed by an ``update`` or ``delete`` on the
        date of the first snapshot without it. Until then, ``valid_to`` and ``closed_by`` are null.
        """
        return self.store.latest()[self.name].select(
            self.key, *_VALIDITY_COLUMN_TYPES, *self.tracked
        )

    def snapshot_on(self, as_of: date) -> DataFrame:
        """Return the key and tracked columns of the latest snapshot taken on or before ``as_of``."""
        is_valid = (col("valid_from") <= day(as_of)) & ~holds(
            col("valid_to") <= day(as_of)
        )
        return self.versions().filter(is_valid).select(self.key, *self.tracked)

    def transitions(self) -> DataFrame:
        """Return one row per change: the key, ``taken_on``, and the tracked columns as ``before`` and ``after``.

        Both are structs. ``before`` is null for an insert, and ``after`` is null for a delete.
        """
        versions_df = self.versions()
        tracked_values = struct(*self.tracked)
        opened_df = versions_df.select(
            self.key, *named(taken_on="valid_from", after=tracked_values)
        )
        closed_df = versions_df.dropna(subset="valid_to").select(
            self.key, *named(taken_on="valid_to", before=tracked_values)
        )
        return closed_df.join(opened_df, [self.key, "taken_on"], "full")

    def changes(self) -> DataFrame:
        """Return the insert, update and delete counts for each applied snapshot."""
        rows = [
            (snapshot_date, *astuple(counts))
            for snapshot_date, counts in self._applied(self.store.latest()).items()
        ]
        return literal_table(
            self.store.spark,
            "taken_on date, inserts bigint, updates bigint, deletes bigint",
            rows,
        )

    def apply(self, snapshot_df: DataFrame, snapshot_date: date) -> ChangeCounts:
        """Apply a full snapshot. Reapplying one, even after later snapshots, is a no-op that returns the same counts.

        Raises ``SnapshotError`` and leaves the history unchanged if a key is null or duplicated, if a new
        date precedes the latest applied date, or if the date was already applied with different rows.
        """
        release = self.store.latest()
        date_key = date.isoformat(snapshot_date)
        counts_by_date = self._applied(release)
        if date_key not in counts_by_date and date_key < max(
            counts_by_date, default=""
        ):
            raise SnapshotError(
                f"{self.name} is already at {max(counts_by_date)}, so {date_key} comes too late"
            )
        with scratch_scope(self.store.spark):
            incoming_df = pin(snapshot_df.select(self.key, *self.tracked))
            self._require_one_row_per_key(incoming_df)
            if date_key in counts_by_date:
                self._require_as_applied(incoming_df, snapshot_date)
                return counts_by_date[date_key]
            written_table = self.store.write(
                self.name,
                self._changed_versions(
                    self._open_versions(incoming_df), incoming_df, snapshot_date
                ),
            )

        opened_by = when(isnull("valid_to"), col("opened_by"))
        change_conditions = (
            opened_by == "insert",
            opened_by == "update",
            col("closed_by") == "delete",
        )
        counts = ChangeCounts(
            *self.store.read(written_table)
            .agg(*map(count_if, change_conditions))
            .first()
        )
        notes = {
            self.name: {**release.notes.get(self.name, {}), date_key: asdict(counts)}
        }
        table = append_or_upsert(
            release, self.name, written_table, [self.key, "valid_from"]
        )
        self.store.publish({self.name: table}, notes, after=release)
        return counts

    def _applied(self, release: Release) -> dict[str, ChangeCounts]:
        return {
            snapshot_date: ChangeCounts(**counts)
            for snapshot_date, counts in release.notes.get(self.name, {}).items()
        }

    def _open_versions(self, template_df: DataFrame) -> DataFrame:
        try:
            return self.versions().filter(isnull("valid_to"))
        except NotPublishedError:
            return template_df.limit(0).withColumns(
                {
                    name: lit(None).cast(data_type)
                    for name, data_type in _VALIDITY_COLUMN_TYPES.items()
                }
            )

    def _changed_versions(
        self, current_df: DataFrame, incoming_df: DataFrame, snapshot_date: date
    ) -> DataFrame:
        """Return the current versions that a snapshot closes and the new versions that it opens."""
        old = col("old")
        new = col("new")
        tracked_values = struct(*self.tracked)
        before_df = current_df.select(
            self.key, "valid_from", "opened_by", tracked_values.alias("old")
        )
        after_df = incoming_df.select(self.key, tracked_values.alias("new"))
        changed_df = before_df.join(after_df, self.key, "full").filter(
            ~old.eqNullSafe(new)
        )
        change_type = first_matching_label(
            {"insert": old.isNull(), "delete": new.isNull()}, "update"
        )

        def build_version(content: Column, *validity: Column | str) -> Column:
            version = struct(
                *named(**dict(zip(_VALIDITY_COLUMN_TYPES, validity))),
                content.alias("content"),
            )
            return when(content.isNotNull(), version)

        closed_version = build_version(
            old, "valid_from", day(snapshot_date), "opened_by", change_type
        )
        opened_version = build_version(
            new, day(snapshot_date), lit(None), change_type, lit(None)
        )
        versions_df = changed_df.select(
            self.key, inline(array_compact(array(closed_version, opened_version)))
        )
        return versions_df.select(self.key, *_VALIDITY_COLUMN_TYPES, "content.*")

    def _require_one_row_per_key(self, df: DataFrame) -> None:
        if (
            violation := df.groupBy(self.key)
            .count()
            .filter(isnull(self.key) | (col("count") > 1))
            .first()
        ):
            raise SnapshotError(
                f"the snapshot has {violation['count']} row(s) with {self.key} {violation[self.key]}"
            )

    def _require_as_applied(self, incoming_df: DataFrame, snapshot_date: date) -> None:
        stored_df = self.snapshot_on(snapshot_date)
        if (
            mismatch_count := incoming_df.exceptAll(stored_df)
            .union(stored_df.exceptAll(incoming_df))
            .count()
        ):
            raise SnapshotError(
                f"{snapshot_date} was applied to {self.name} before, and {mismatch_count} row(s) differ"
            )
