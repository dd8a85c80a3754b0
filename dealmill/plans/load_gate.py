"""Reject well-formed feeds that drift from the previous load, such as a truncated export or a newly all-null column.

A partial feed still passes key checks, and each load fully overwrites its table. Counts collected during
the write are therefore compared with those of the existing table before anything is published.
"""

from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealmill.errors import FeedDriftError
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.folders import NumberedFiles
from dealmill.sources.literals import literal_table
from dealmill.sources.observed import with_counts
from dealmill.sources.store import StoredTable

_LOG_SCHEMA = """load_number int, verdict string, feed string, column_name string,
    type_before string, rows_before bigint, nulls_before bigint,
    data_type string, row_count bigint, null_count bigint, drift string"""


@dataclass(frozen=True)
class _ColumnStats:
    """Column statistics for one load. All fields are None for a missing load; only ``rows`` is set for a missing column."""

    data_type: str | None = None
    rows: int | None = None
    nulls: int | None = None


@dataclass(frozen=True)
class LoadGate:
    """Checks drift between consecutive loads of a feed against thresholds. A value equal to a threshold passes.

    Initial loads and new columns always pass. Dropped columns and type changes in populated columns always fail.

    Attributes:
        max_shrink_percent: Maximum decrease in a feed's row count.
        max_growth_percent: Maximum increase in row count. The default catches a duplicated snapshot.
        max_null_rise_points: Maximum increase in a column's null rate, in percentage points.
        min_rows: Row count and null rate checks are skipped if the previous load had fewer rows than this.
    """

    max_shrink_percent: int = 20
    max_growth_percent: int = 90
    max_null_rise_points: int = 10
    min_rows: int = 100

    def admit(
        self, warehouse: Warehouse, written_tables: Mapping[str, StoredTable]
    ) -> None:
        """Log how the unpublished tables differ from the previous load, and raise ``FeedDriftError`` on drift.

        No data is scanned unless a table being replaced has no stored counts.
        """
        published_tables = warehouse.raw.latest().tables
        comparisons = []
        violations = {}
        for feed, table in written_tables.items():
            previous = (
                with_counts(warehouse.raw, published_tables[feed])
                if feed in published_tables
                else None
            )
            for column, before, after in _align_column_stats(previous, table):
                drift = self._drift(before, after)
                comparisons.append(
                    [feed, column, *astuple(before), *astuple(after), drift]
                )
                if drift:
                    violations[
                        feed if drift.startswith("rows_") else f"{feed}.{column}"
                    ] = drift
        log_files = _loads(warehouse)
        log_files.create(
            log_files.last_number() + 1,
            {
                "verdict": "refused" if violations else "admitted",
                "columns": comparisons,
            },
        )
        if violations:
            raise FeedDriftError(violations)

    def _drift(self, before: _ColumnStats, after: _ColumnStats) -> str | None:
        if before.data_type is None:
            return None
        if after.data_type is None:
            return "column_lost"
        # The inferred type of an all-null column is meaningless.
        if (
            before.data_type != after.data_type
            and before.nulls < before.rows
            and after.nulls < after.rows
        ):
            return "type_changed"
        if before.rows < self.min_rows:
            return None
        if 100 * (before.rows - after.rows) > self.max_shrink_percent * before.rows:
            return "rows_lost"
        if 100 * (after.rows - before.rows) > self.max_growth_percent * before.rows:
            return "rows_multiplied"
        scaled_null_increase = after.nulls * before.rows - before.nulls * after.rows
        return (
            "nulls_rose"
            if 100 * scaled_null_increase
            > self.max_null_rise_points * before.rows * after.rows
            else None
        )


def load_log(warehouse: Warehouse) -> DataFrame:
    """Return the ``verdict``, previous and new counts, and any ``drift`` per validated load, feed and column."""
    log_files = _loads(warehouse)
    entries = (
        (number, log_files.read(number))
        for number in range(1, log_files.last_number() + 1)
    )
    rows = [
        (number, entry["verdict"], *comparison)
        for number, entry in entries
        for comparison in entry["columns"]
    ]
    return literal_table(warehouse.spark, _LOG_SCHEMA, rows)


def _loads(warehouse: Warehouse) -> NumberedFiles:
    return NumberedFiles(warehouse.folder.child("_loads"))


def _align_column_stats(
    previous: StoredTable | None, incoming: StoredTable
) -> Iterator[tuple[str, _ColumnStats, _ColumnStats]]:
    before = _get_column_stats(previous) if previous else {}
    after = _get_column_stats(incoming)
    default_before = _ColumnStats(rows=previous.rows if previous else None)
    default_after = _ColumnStats(rows=incoming.rows)
    return (
        (name, before.get(name, default_before), after.get(name, default_after))
        for name in after | before
    )


def _get_column_stats(table: StoredTable) -> dict[str, _ColumnStats]:
    fields = zip(StructType.fromDDL(table.schema), table.nulls.values())
    return {
        field.name: _ColumnStats(field.dataType.simpleString(), table.rows, null_count)
        for field, null_count in fields
    }
