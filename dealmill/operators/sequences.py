"""Row numbers, lead values and running aggregates within groups of any size.

A window sorts each group in one task, so these operators use a plain window only for groups of moderate
size. Larger groups are range-partitioned across the cluster, and each range is offset by the preceding
ranges. The sort order must break ties between any rows of a group that aren't interchangeable.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows, coalesce_zero
from dealmill.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    splittable_join,
)
from dealmill.sources.scratch import pin

MAX_WINDOW_ROWS = 100_000


def with_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_column: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group as the bigint column ``output_column``."""
    small, large = _split_by_group_size(df, key, max_window_rows)
    numbered = small.withColumn(
        output_column,
        row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint"),
    )
    return (
        numbered
        if large is None
        else numbered.unionByName(
            _number_rows_by_range(large, key, order_by, output_column)
        )
    )


def with_next_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    column: str,
    output_column: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the next row's ``column`` as ``output_column``, which is null on a group's last row."""
    small, large = _split_by_group_size(df, key, max_window_rows)
    small_result = small.withColumn(
        output_column, lead(column).over(Window.partitionBy(key).orderBy(*order_by))
    )
    if large is None:
        return small_result
    numbered = _number_rows_by_range(large, key, order_by, "_position")
    next_values = numbered.select(
        key, (col("_position") - 1).alias("_position"), col(column).alias(output_column)
    )
    return small_result.unionByName(
        splittable_join(numbered, next_values, [key, "_position"], "left").drop(
            "_position"
        )
    )


def with_running_sums(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Replace each of ``columns`` with its running sum within the group, including the current row."""
    small, large = _split_by_group_size(df, key, max_window_rows)
    small_result = small.withColumns(
        {
            name: F.sum(name).over(_cumulative_window([key], order_by))
            for name in columns
        }
    )
    if large is None:
        return small_result
    window = _cumulative_window([key, "_range"], order_by)
    offsets = col("_before")
    sums = {
        name: coalesce(
            F.sum(name).over(window) + coalesce_zero(offsets[name]), offsets[name]
        )
        for name in columns
    }
    return small_result.unionByName(
        _range_partition_with_offsets(large, [key], order_by, columns, F.sum)
        .withColumns(sums)
        .select(*df.columns)
    )


def with_running_extreme(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    column: str,
    lowest: bool = False,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Replace ``column`` with its running max (min if ``lowest``) within the group, including the current row."""
    agg_func, combine_func = (F.min, least) if lowest else (F.max, greatest)
    small, large = _split_by_group_size(df, key, max_window_rows)
    small_result = small.withColumn(
        column, agg_func(column).over(_cumulative_window([key], order_by))
    )
    if large is None:
        return small_result
    extreme = combine_func(
        agg_func(column).over(_cumulative_window([key, "_range"], order_by)),
        col("_before")[column],
    )
    partitioned = _range_partition_with_offsets(
        large, [key], order_by, [column], agg_func
    )
    return small_result.unionByName(
        partitioned.withColumn(column, extreme).select(*df.columns)
    )


def with_running_max(
    df: DataFrame, order_by: Sequence[Column | str], column: str, output_column: str
) -> DataFrame:
    """Add the global running max of ``column``, including the current row, as ``output_column``."""
    running_max = greatest(
        F.max(column).over(_cumulative_window(["_range"], order_by)),
        col("_before")[column],
    )
    return _range_partition_with_offsets(df, [], order_by, [column], F.max).select(
        *df.columns, running_max.alias(output_column)
    )


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str], last: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _range_partition_with_offsets(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    agg_func: Callable,
) -> DataFrame:
    """Add each row's ``_range`` ID and ``_before``, the aggregates of ``columns`` over its group's preceding ranges.

    Each range gets its own partition. A window's default hash partitioning would assign several to some tasks.
    """
    partitioned = pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_aggs = partitioned.groupBy(*keys, "_range").agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    preceding_aggs = struct(
        *(
            agg_func(name)
            .over(_cumulative_window(keys, ["_range"], last=-1))
            .alias(name)
            for name in columns
        )
    )
    offsets = pin(range_aggs.select(*keys, "_range", preceding_aggs.alias("_before")))
    max_range_id = offsets.agg(coalesce_zero(F.max("_range"))).first()[0]
    return splittable_join(partitioned, offsets, [*keys, "_range"]).repartitionById(
        max_range_id + 1, "_range"
    )


def _split_by_group_size(
    df: DataFrame, key: str, max_window_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups of at most ``max_window_rows`` rows and larger groups (None if there are none)."""
    oversized_keys = df.groupBy(key).count().filter(col("count") > max_window_rows)
    if oversized_keys.count() == 0:
        return df, None
    oversized_keys = pin(oversized_keys)
    return null_safe_anti_join(df, oversized_keys, [key]), null_safe_semi_join(
        df, oversized_keys, [key]
    )


def _number_rows_by_range(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    # Range bounds are sampled, so materialize the partitions before counting and numbering their rows.
    partitioned = pin(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    range_stats = partitioned.groupBy(key, "_range").agg(
        *named(_rows=count_rows(), _first=F.min("_serial"))
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_range")
    ) - col("_rows")
    offsets = pin(
        range_stats.select(
            key, "_range", (preceding_rows + 1 - col("_first")).alias("_shift")
        )
    )
    joined = splittable_join(partitioned, offsets, [key, "_range"])
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )
