"""Plain DuckDB SQL equivalents of the queries, used as readable definitions and to cross-check results.

Each statement is stored in the ``sql`` folder next to the code it mirrors. It references raw feeds
by name, other statements by file name, and the snapshot time as ``:as_of``.
"""

import re
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

from dealmill.functions.dates import resolve_snapshot_time

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {path.stem: path for folder in folders for path in folder.glob("*.sql")}


def statement(
    name: str, as_of: datetime | None = None, extra_folders: Iterable[Path] = ()
) -> str:
    """Build the SQL for statement ``name``, with its dependencies prepended as common table expressions."""
    files = find_sql_files(extra_folders)
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in files and table not in sql_by_name:
                add_with_dependencies(table)
        sql_by_name[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in sql_by_name.items())
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        ":as_of", f"(TIMESTAMP '{resolve_snapshot_time(as_of)}')"
    )
