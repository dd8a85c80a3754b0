"""Discover the searchable columns in a set of tables based on column names."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, lower, posexplode

from dealmill.functions.columns import named, literal_at, quoted
from dealmill.operators.joins import union_all


@dataclass(frozen=True)
class TableColumn:
    """Metadata for a column, including its 1-based ordinal position and optional search role."""

    table: str
    name: str
    position: int
    data_type: str
    role: str | None


# Search roles assigned by exact column name, and the entities whose ID columns are searchable.
ROLES_BY_NAME = {
    "account_id": "accountId",
    "converted_account_id": "accountId",
    "account_name": "accountName",
    "company": "accountName",
    "first_name": "personName",
    "last_name": "personName",
    "opp_name": "opportunityName",
    "opportunity_name": "opportunityName",
}
ENTITIES_WITH_IDS = ("account", "contact", "lead", "opp")


def infer_search_role(table: str, column: str) -> str | None:
    """Infer a column's search role from its name, ignoring case. ``name`` in an account table maps to ``account_name``."""
    name = (
        "account_name"
        if column.lower() == "name" and "account" in table.lower()
        else column.lower()
    )
    is_id = name.endswith("_id") and any(entity in name for entity in ENTITIES_WITH_IDS)
    return ROLES_BY_NAME.get(
        name, "email" if "email" in name else "id" if is_id else None
    )


def discover_columns(tables: Mapping[str, DataFrame]) -> list[TableColumn]:
    """Return metadata for every column, ordered by table name and ordinal position."""
    return [
        TableColumn(table, name, position, data_type, infer_search_role(table, name))
        for table in sorted(tables)
        for position, (name, data_type) in enumerate(tables[table].dtypes, start=1)
    ]


class SearchableColumns:
    """Columns with a search role, indexed in discovery order. Rows store only that index, in ``column``."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables
        self._columns = [column for column in discover_columns(tables) if column.role]
        if not self._columns:
            raise ValueError(
                f"none of the tables {sorted(tables)} has a searchable column"
            )

    def records(
        self, get_extra_columns: Callable[[DataFrame], list[Column]] = lambda df: []
    ) -> DataFrame:
        """Union the tables into a common schema: the extra columns plus an array of searchable values."""
        projections = []
        for table_name, indexed_columns in groupby(
            enumerate(self._columns), key=lambda item: item[1].table
        ):
            indices, columns = zip(*indexed_columns)
            values = array(*(quoted(column.name).cast("string") for column in columns))
            df = self._tables[table_name]
            projections.append(
                df.select(
                    *get_extra_columns(df),
                    *named(first_column=lit(indices[0]), values=values),
                )
            )
        return union_all(projections)

    @staticmethod
    def cells(records: DataFrame) -> DataFrame:
        """Explode records into one row per non-null value, as ``matched_value`` and lowercased as ``value_text``."""
        exploded = records.select(
            "*", posexplode("values").alias("offset", "matched_value")
        )
        derived_cols = {
            "column": col("first_column") + col("offset"),
            "value_text": lower("matched_value"),
        }
        return (
            exploded.dropna(subset="matched_value")
            .withColumns(derived_cols)
            .drop("values", "first_column", "offset")
        )

    def origin(self) -> dict[str, Column]:
        """Return expressions that map a row's ``column`` index to its source table, column name, position and role."""
        return {
            "table_name": literal_at(
                (column.table for column in self._columns), "column"
            ),
            "column_name": literal_at(
                (column.name for column in self._columns), "column"
            ),
            "position": literal_at(
                (column.position for column in self._columns), "column"
            ),
            "role": literal_at((column.role for column in self._columns), "column"),
        }


def get_searchable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct searchable value with its source column, search role and row count."""
    searchable = SearchableColumns(tables)
    value_counts = (
        searchable.cells(searchable.records()).groupBy("column", "value_text").count()
    )
    return value_counts.select(
        *named(**searchable.origin(), value_text="value_text", row_count="count")
    )
