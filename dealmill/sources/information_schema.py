"""``information_schema.tables`` and ``.columns``, by which SQL finds out what a catalog holds. Spark has neither.

Names and types come from the catalog, and sizes, layouts and counts from the releases, so no table is
read. A figure is null where it wasn't taken during the write, as for views and attached files.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from dealmill.functions.columns import identifier
from dealmill.sources.sql_names import (
    get_database_owner,
    replace_views,
    text_literal,
    view_names,
)
from dealmill.sources.store import StoredTable

DATABASE = "information_schema"

_TABLE_NAME_SCHEMA = "table_schema string, table_name string"
_TABLES_SCHEMA = f"""{_TABLE_NAME_SCHEMA}, table_type string, row_count bigint, size_bytes bigint,
    partitioned_by string, bucketed_by string, buckets int"""
_COLUMNS_SCHEMA = f"{_TABLE_NAME_SCHEMA}, column_name string, ordinal_position int, data_type string, null_count bigint"


def describe_databases(
    spark: SparkSession,
    tables_by_database: Mapping[str, Mapping[str, StoredTable]],
    owner: str,
) -> None:
    """Build ``information_schema`` for the location ``owner`` from each database's views and their stored tables.

    Does nothing if the catalog already provides its own ``information_schema``.
    """
    if spark.catalog.databaseExists(DATABASE) and not get_database_owner(
        spark, DATABASE
    ):
        return
    tables, columns = [], []
    for database, stored_tables in tables_by_database.items():
        tables_by_view = {name.lower(): table for name, table in stored_tables.items()}
        for view in view_names(spark, database):
            table_id, table = {
                "table_schema": database,
                "table_name": view,
            }, tables_by_view.get(view)
            tables.append(table_id | _get_storage_metadata(table))
            null_counts = table.nulls if table else {}
            for position, (column, data_type, _) in enumerate(
                _described(spark, database, view), start=1
            ):
                column_metadata = {
                    "column_name": column,
                    "ordinal_position": position,
                    "data_type": data_type,
                }
                columns.append(
                    table_id | column_metadata | {"null_count": null_counts.get(column)}
                )
    replace_views(
        spark,
        DATABASE,
        {
            "tables": _build_inline_query(_TABLES_SCHEMA, tables),
            "columns": _build_inline_query(_COLUMNS_SCHEMA, columns),
        },
        owner,
    )


def _described(spark: SparkSession, database: str, view: str) -> list:
    return spark.sql(f"DESCRIBE {database}.{identifier(view)}").collect()


def _get_storage_metadata(table: StoredTable | None) -> dict:
    if table is None:
        return {"table_type": "VIEW"}
    layout = table.parts[0].layout
    sizes = [part.size for part in table.parts]
    return {
        "table_type": "BASE TABLE",
        "row_count": table.rows,
        "size_bytes": None if None in sizes else sum(sizes),
        "partitioned_by": layout.partition_by,
        "bucketed_by": layout.bucket_by,
        "buckets": layout.buckets or None,
    }


def _build_inline_query(schema: str, records: list[dict]) -> str:
    array_schema = ArrayType(StructType.fromDDL(schema)).simpleString()
    return f"SELECT inline(from_json({text_literal(json.dumps(records))}, {text_literal(array_schema)}))"
