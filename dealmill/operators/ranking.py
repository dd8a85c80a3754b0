"""Top-k rows per group.

Spark applies a limit on ``row_number`` both before and after the shuffle, so each task sends
at most k rows per group and a skewed group is never collected in full in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
