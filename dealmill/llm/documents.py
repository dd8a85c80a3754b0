"""Column expressions and DataFrame helpers shared by the corpus operators, using only Spark built-ins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    transform,
    xxhash64,
)

from dealmill.functions.columns import named

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a compact key that identifies and orders documents, even when ids are null or duplicated."""
    return F.struct(
        *named(
            lacks_id=col("doc_id").isNull(), doc_id="doc_id", digest=xxhash64("text")
        )
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest the input in a ``row`` struct to avoid intermediate column collisions."""
    return docs.select(*named(document=document_key(), row=F.struct("*")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that a retried task samples the same rows."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / (1 << 52)
