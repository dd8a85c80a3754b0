"""Read CSV feeds with an explicit or inferred schema.

Fields are read as strings and parsed here, because Spark's own parsing accepts more than the
formats below, and its schema inference ties timestamps to the session time zone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import StructType

from dealmill.errors import FeedError
from dealmill.functions.columns import quoted
from dealmill.functions.labels import first_matching_label
from dealmill.sources.csv_text import MAX_RECORD_BYTES, read_fields

# Candidate types for schema inference, in order of precedence. The fallback is string.
INFERABLE_TYPES = ("boolean", "bigint", "double", "date", "timestamp_ntz")

# Accepted formats for the types whose Spark cast is too permissive.
_TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "double": r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
}
# Type widening: any value valid for the first type is also valid for the second.
_WIDER_TYPES = {"bigint": "double", "date": "timestamp_ntz"}
_INFERENCE_SAMPLE_ROWS = 1000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a CSV feed. Only empty fields become null.

    With a schema, a mismatched header raises ``FeedError`` and a malformed row or value fails the
    job that reads it. Without one, types are inferred from all values in one extra pass. A quoted field
    that is still unclosed after ``max_record_bytes`` also raises ``FeedError``.
    """
    raw_df = read_fields(spark, path, max_record_bytes)
    if schema is None:
        column_types = infer_types(raw_df)
    else:
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
    if list(column_types) != raw_df.columns:
        raise FeedError(
            f"{path} has the columns {raw_df.columns}, not {list(column_types)}"
        )
    return raw_df.select(
        *(
            _parse_or_raise(name, data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the first type that parses all values of each string column. All-null columns default to string."""
    # Rule out types on a small sample first, which avoids most of the checks in the full scan.
    sample_types = _find_compatible_types(
        df.limit(_INFERENCE_SAMPLE_ROWS), dict.fromkeys(df.columns, INFERABLE_TYPES)
    )
    compatible_types = _find_compatible_types(
        df, {name: sample_types.get(name, INFERABLE_TYPES) for name in df.columns}
    )
    return {
        name: next(iter(compatible_types.get(name, ())), "string")
        for name in df.columns
    }


def _find_compatible_types(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    """Return the candidate types that parse all values of each column. All-null columns are omitted."""
    type_bits = {
        data_type: 1 << index for index, data_type in enumerate(INFERABLE_TYPES)
    }

    def build_type_mask(name: str) -> Column:
        text = quoted(name)
        rules = {
            type_bits[t]
            | type_bits[_WIDER_TYPES.get(t, t)]: _try_parse(text, t).isNotNull()
            for t in candidates[name]
        }
        return bit_and(when(text.isNotNull(), first_matching_label(rules, 0)))

    masks = dict(zip(candidates, df.agg(*map(build_type_mask, candidates)).first()))
    return {
        name: [t for t in candidates[name] if type_bits[t] & mask]
        for name, mask in masks.items()
        if mask is not None
    }


def _try_parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    parsed = text.try_cast(data_type)
    if data_type == "bigint":
        # This cast is strict except for padding, so the most common type needs no regex check.
        return when(text == trim(text), parsed)
    return (
        when(text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), parsed)
        if data_type in _TYPE_PATTERNS
        else parsed
    )


def _parse_or_raise(name: str, data_type: str) -> Column:
    text = quoted(name)
    if data_type == "string":
        return text
    error_message = concat(
        lit(f"column {name} must hold values of type {data_type}, not: "), text
    )
    return when(
        text.isNotNull(),
        coalesce(_try_parse(text, data_type), raise_error(error_message)),
    )
