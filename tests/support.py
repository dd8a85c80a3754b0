"""Helpers for building small inputs and comparing results."""

import inspect
import math
from collections.abc import Callable, Iterable
from datetime import datetime
from types import ModuleType

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.models.snapshot import Snapshot
from dealmill.sources.feeds import FEED_SCHEMAS, parquet_path

# Snapshot timestamp of the sample feeds.
AS_OF = datetime(2025, 1, 1)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(struct.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_snapshot(spark: SparkSession, **feeds: list[dict]) -> Snapshot:
    """Build a snapshot from the given rows. Unspecified feeds are empty."""
    raw = {
        feed: make_df(spark, schema, feeds.get(feed, []))
        for feed, schema in FEED_SCHEMAS.items()
    }
    return Snapshot(raw, AS_OF)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if exactly one is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_queries(module: ModuleType) -> list[Callable]:
    """Return the public functions defined in a module."""
    members = inspect.getmembers(module, inspect.isfunction)
    return [
        member
        for name, member in members
        if member.__module__ == module.__name__ and not name.startswith("_")
    ]


def name_of(query: Callable) -> str:
    return query.__name__


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            connection.read_parquet(parquet_path(data_dir, feed)).create_view(feed)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected), ordered)


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(_to_tuples(actual.toArrow()), _to_tuples(expected.toArrow()))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that two row collections are equal, including duplicates, within floating-point tolerance."""
    actual, expected = (
        list(rows) if ordered else sorted(rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df: DataFrame, path: str, metric: str = "numOutputRows") -> int:
    """Run a query and sum a metric (rows read by default) over the file scans whose root paths contain ``path``."""

    def sum_scan_metric(node: object) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            matches_path = path in node.relation().location().rootPaths().toString()
            return node.metrics().apply(metric).value() if matches_path else 0
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_metric(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_scan_metric(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_metric(df._jdf.queryExecution().executedPlan())


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    def to_sortable(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return tuple(map(to_sortable, row))


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
