"""Register a store's tables in Spark's built-in catalog. Needs no metastore and modifies no data files.

Each folder is registered as an external table in a helper database, which gives Spark its partitioning
and bucketing. Users query views over those tables. The views are read-only, preserve the declared
column order, and can each be switched to a newer release atomically.
"""

import threading
from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from dealmill.errors import JobError
from dealmill.functions.columns import identifier
from dealmill.sources.scratch import application_folder
from dealmill.sources.store import Part, Release

# All sessions in an application share one catalog. Hold this lock from registering views until they are resolved.
catalog_lock = threading.RLock()

_FOLDERS_DATABASE = "dealmill_folders"
_OWNER_COMMENT_PREFIX = "Kept by dealmill for "


def build_table_query(release: Release, name: str) -> str:
    """Build the SQL that reads a table as of ``release``. Later releases do not invalidate it."""
    table = release.tables[name]
    columns, key_columns = (
        ", ".join(map(identifier, names)) for names in (table.columns, table.key)
    )
    base_table, *delta_tables = (
        _register_folder_table(release, name, part) for part in table.parts
    )
    if not delta_tables or not key_columns:
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {part_table}"
            for part_table in (base_table, *delta_tables)
        )
    versions_sql = " UNION ALL ".join(
        f"SELECT {columns}, {index} AS _part FROM {part_table}"
        for index, part_table in enumerate(delta_tables)
    )
    join_condition = " AND ".join(
        f"old.{column} <=> new.{column}" for column in map(identifier, table.key)
    )
    return f"""
        WITH versions AS ({versions_sql})
        SELECT {columns} FROM {base_table} AS old ANTI JOIN versions AS new ON {join_condition}
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY _part DESC) AS _age FROM versions)
        WHERE _age = 1"""


def replace_views(
    spark: SparkSession, database: str, queries: Mapping[str, str], owner: str
) -> None:
    """Replace all views in a database with ``queries`` and record the location ``owner`` as its owner."""
    with catalog_lock:
        _claim_database(spark, database, owner)
        for name in set(view_names(spark, database)) - {
            name.lower() for name in queries
        }:
            spark.sql(f"DROP VIEW {database}.{identifier(name)}")
        for name, query in queries.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{identifier(name)} AS {query}"
            )


def view_names(spark: SparkSession, database: str) -> list[str]:
    """Return the names of the non-temporary views in a database."""
    return [
        view.viewName
        for view in spark.sql(f"SHOW VIEWS IN {database}").collect()
        if not view.isTemporary
    ]


def get_database_owner(spark: SparkSession, database: str) -> str | None:
    """Return the location that owns a database, or None if the database is missing or not managed by dealmill."""
    comment = (
        spark.catalog.databaseExists(database)
        and spark.catalog.getDatabase(database).description
    )
    return (
        comment.removeprefix(_OWNER_COMMENT_PREFIX)
        if comment and comment.startswith(_OWNER_COMMENT_PREFIX)
        else None
    )


def _claim_database(spark: SparkSession, database: str, owner: str) -> None:
    if (current_owner := get_database_owner(spark, database)) == owner:
        return
    if current_owner:
        spark.sql(
            f"COMMENT ON DATABASE {database} IS {text_literal(_OWNER_COMMENT_PREFIX + owner)}"
        )
    elif spark.catalog.databaseExists(database):
        raise JobError(
            f"the catalog already has a database {database}, which dealmill didn't create"
        )
    else:
        # Dropping a database deletes its folder, so its location must never contain stored tables.
        database_path = application_folder(spark).resolve(f"{database}.db")
        spark.sql(
            f"CREATE DATABASE {database} COMMENT {text_literal(_OWNER_COMMENT_PREFIX + owner)} LOCATION {text_literal(database_path)}"
        )


def _register_folder_table(release: Release, name: str, part: Part) -> str:
    spark = release.store.spark
    path = release.store.folder.resolve(part.folder)
    definition = f"({release.tables[name].schema}) USING parquet {part.layout.clause()} LOCATION {text_literal(path)}"
    table = f"{_FOLDERS_DATABASE}.folder_{sha256(definition.encode()).hexdigest()[:32]}"
    with catalog_lock:
        _claim_database(spark, _FOLDERS_DATABASE, "the folders behind its views")
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} {definition}")
            if part.layout.partition_by:
                spark.catalog.recoverPartitions(table)
        elif part.size is None:
            # Attached external files may have changed since Spark cached the file listing.
            spark.catalog.refreshTable(table)
    return table


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
