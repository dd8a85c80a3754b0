"""Collect row and null counts at write time, so audits do not have to rescan the table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count

from dealmill.functions.columns import named, quoted
from dealmill.session import clone_session
from dealmill.sources.store import StoredTable, TableStore


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Clone the session for reading the input to ``write_with_counts``.

    A session that has observed a metric is no longer serializable, and fitted MLlib models ship
    their session to the executors. Cloning keeps observations off the caller's session.
    """
    return clone_session(spark)


def write_with_counts(store: TableStore, name: str, rows: DataFrame) -> StoredTable:
    """Write via ``store.write`` and record row and null counts in the metadata published with the table.

    The counts are collected in the write tasks, so retried tasks are not double-counted.
    """
    observation = Observation()
    table = store.write(name, rows.observe(observation, *_count_aggregates(rows)))
    return _described(table, **observation.get)


def with_counts(store: TableStore, table: StoredTable) -> StoredTable:
    """Return a single-part table with row and null counts, scanning it only if they weren't collected on write."""
    if table.rows is not None:
        return table
    df = store.read(table)
    return _described(table, *df.agg(*_count_aggregates(df)).first())


def _count_aggregates(rows: DataFrame) -> list[Column]:
    return named(
        rows=count("*"),
        filled=array(*(count(quoted(column)) for column in rows.columns)),
    )


def _described(table: StoredTable, rows: int, filled: list[int]) -> StoredTable:
    (part,) = table.parts
    return replace(
        table,
        parts=(
            replace(
                part,
                rows=rows,
                nulls=tuple(rows - non_null_count for non_null_count in filled),
            ),
        ),
    )
