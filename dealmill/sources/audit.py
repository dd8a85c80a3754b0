"""Table statistics and column profiles for validating loads and exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode,
    when,
)

from dealmill.functions.columns import identifier, named, literal_at
from dealmill.functions.measures import coalesce_zero, sum_where
from dealmill.operators.joins import union_all
from dealmill.sources.literals import literal_table


def table_sizes(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``row_count``, ``column_count`` and ``control_total`` for each table.

    The control total is the sum of the table's column in ``control_columns``.
    """
    control_columns = control_columns or {}
    table_names = list(tables)
    spark = tables[table_names[0]].sparkSession
    # Seed each table with a row of zeros so that empty tables appear in the result.
    zero_rows = [
        (index, 0, 0 if name in control_columns else None)
        for index, name in enumerate(table_names)
    ]
    metric_dfs = [
        literal_table(spark, "number int, rows bigint, amount bigint", zero_rows)
    ]
    column_counts = []
    for index, (name, table) in enumerate(tables.items()):
        amount = (
            col(control_columns[name])
            if name in control_columns
            else lit(None).cast("bigint")
        )
        metric_dfs.append(
            table.select(*named(number=lit(index), rows=lit(1), amount=amount))
        )
        column_counts.append(len(table.columns))
    totals = (
        union_all(metric_dfs)
        .groupBy("number")
        .agg(*named(rows=F.sum("rows"), amount=F.sum("amount")))
    )
    return totals.select(
        *named(
            table_name=literal_at(table_names, "number"),
            row_count="rows",
            column_count=literal_at(column_counts, "number"),
            control_total="amount",
        )
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    return dict(table_sizes(tables).select("table_name", "row_count").collect())


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count for each column of each table."""
    column_index = _ColumnIndex(tables)

    def count_non_nulls(name: str) -> DataFrame:
        table = column_index.tables[name]
        counts_sql = ", ".join(
            f"count({identifier(column)})" for column in table.columns
        )
        return table.selectExpr(
            f"{column_index.first[name]} AS first",
            "count(*) AS rows",
            f"array({counts_sql}) AS filled",
        )

    counts = union_all(map(count_non_nulls, tables)).select(
        "first", "rows", posexplode("filled").alias("offset", "filled")
    )
    return counts.select(
        *column_index.labels(),
        *named(row_count="rows", null_count=col("rows") - col("filled")),
    )


def value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``column_profile`` metrics plus exact distinct counts and, for string columns, total characters.

    All columns of all tables share one scan and one shuffle of their distinct values.
    """
    column_index = _ColumnIndex(tables)

    def unpivot_table(name: str) -> DataFrame:
        table = column_index.tables[name]
        row_exprs = [
            f"{offset}, {_number_or_text_sql(*column)}"
            for offset, column in enumerate(table.dtypes)
        ]
        stack_sql = (
            f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (offset, number, text)"
        )
        return table.selectExpr(f"{column_index.first[name]} AS first", stack_sql)

    value_counts = (
        union_all(map(unpivot_table, tables))
        .groupBy("first", "offset", "number", "text")
        .count()
    )
    has_value = isnotnull("number") | isnotnull("text")
    metrics = {
        "row_count": F.sum("count"),
        "null_count": sum_where(~has_value, "count"),
        "distinct_count": count_if(has_value),
        "total_chars": coalesce_zero(F.sum(length("text") * col("count"))),
    }
    by_column = value_counts.unionByName(
        column_index.zero_counts(), allowMissingColumns=True
    ).groupBy("first", "offset")
    profile = by_column.agg(*named(**metrics)).select(*column_index.labels(), *metrics)
    return profile.withColumn(
        "total_chars", when(col("data_type") == "string", col("total_chars"))
    )


def _number_or_text_sql(column: str, data_type: str) -> str:
    """Build SQL encoding a value as a (number, text) pair. Most values are bigints, which skip the string cast."""
    if data_type == "bigint":
        return f"{identifier(column)}, string(NULL)"
    # Adding zero normalises -0.0 to 0.0 before the string cast.
    return f"bigint(NULL), string({identifier(column)}{' + 0' if data_type == 'double' else ''})"


class _ColumnIndex:
    """A flat list of columns across tables, addressed by table start index (``first``) plus column ``offset``."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = dict(tables)
        self.first: dict[str, int] = {}
        self._columns: list[tuple[str, str, str]] = []
        for name, table in self.tables.items():
            self.first[name] = len(self._columns)
            self._columns += [
                (name, column, data_type) for column, data_type in table.dtypes
            ]

    def labels(self) -> list[Column]:
        table, column, data_type = (
            literal_at(values, col("first") + col("offset"))
            for values in zip(*self._columns)
        )
        return named(
            table_name=table,
            column_name=column,
            position=col("offset") + 1,
            data_type=data_type,
        )

    def zero_counts(self) -> DataFrame:
        """Return a zero count for every column so that columns of empty tables appear in the result."""
        rows = [
            (self.first[name], index - self.first[name], 0)
            for index, (name, _, _) in enumerate(self._columns)
        ]
        return literal_table(
            next(iter(self.tables.values())).sparkSession,
            "first int, offset int, count bigint",
            rows,
        )
