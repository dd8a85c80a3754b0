"""Join per-key aggregates of child tables to their parent table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType


def join_rollups(
    parent: DataFrame, key: str, rollups: Iterable[DataFrame]
) -> DataFrame:
    """Left join rollups to ``parent``. All inputs must have one row per key.

    For keys missing from a rollup, its counts and sums (the bigint measures) become 0 and its other
    measures null. Unique keys rule out skew, so the joins reuse the rollups' existing partitioning.
    """
    zero_fill_columns = []
    for rollup in rollups:
        zero_fill_columns += [
            field.name
            for field in rollup.schema
            if field.name != key and field.dataType == LongType()
        ]
        parent = parent.join(rollup, key, "left")
    return parent.fillna(0, zero_fill_columns)
