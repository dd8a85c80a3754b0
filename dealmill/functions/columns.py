"""Helpers for aliasing, quoting and selecting columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, get, lit


def named(**columns: Column | str) -> list[Column]:
    """Alias each expression or column to its keyword argument name."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters."""
    return col(identifier(name))


def literal_at(constants: Iterable[str | int], index: Column | str) -> Column:
    """Look up a constant by zero-based index, so rows can be shuffled with the index instead of the full value."""
    values = list(constants)
    array_type = "array<string>" if isinstance(values[0], str) else "array<int>"
    return get(from_json(lit(json.dumps(values)), array_type), index)
