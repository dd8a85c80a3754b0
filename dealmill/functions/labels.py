"""Row classification rules and business sort order for labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from dealmill.vocabulary import LARGEST_SEGMENT, LOST_STAGE, SEGMENT_LIMITS


def first_matching_label(
    rules: Mapping[str | int, Column], otherwise: str | int | None = None
) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions don't match."""
    case_expr = None
    for label, condition in rules.items():
        case_expr = (
            when(condition, label)
            if case_expr is None
            else case_expr.when(condition, label)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def label_sort_key(column: str, labels: Iterable[str]) -> Column:
    """Return a sort key that follows the order of ``labels``, with all other values last."""
    rank_rules = {rank: col(column) == label for rank, label in enumerate(labels)}
    return first_matching_label(rank_rules, len(rank_rules))


def holds(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def size_segment() -> Column:
    """Bucket ``employee_count`` into a company size segment."""
    rules = {
        segment: col("employee_count") <= limit
        for segment, limit in SEGMENT_LIMITS.items()
    }
    return first_matching_label(rules, LARGEST_SEGMENT)


# A deal's flags and stage can be inconsistent, so each predicate checks only its own column.


def is_open() -> Column:
    return ~col("is_closed")


def is_closed() -> Column:
    return col("is_closed")


def is_won() -> Column:
    return col("is_won")


def is_lost() -> Column:
    return col("stage") == LOST_STAGE
