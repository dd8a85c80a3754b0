"""Read JSON Lines with a declared schema, preserving undeclared fields and malformed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    map_filter,
    size,
    struct,
    to_variant_object,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label, holds

UNDECLARED = "undeclared"

_CORRUPT_RECORD_COLUMN = "_misfit"


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse each line of a feed into a ``document`` or a ``reject``. Files are split across tasks without a shuffle.

    A document contains the declared fields, with nulls for missing ones. The document and each nested
    object also have ``undeclared``: a variant object of any extra fields, or null if there are none.
    A reject contains the source ``file``, the raw bytes of the ``line``, and the first matching ``reason``:

    - ``not_utf8``;
    - ``not_json``: the line is blank, truncated, has trailing text, or contains a duplicate key;
    - ``not_an_object``;
    - ``wrong_type``: a field's value does not match its declared type.
    """
    declared_schema = StructType.fromDDL(schema)
    line = col("value")
    permissive_schema = StructType(list(declared_schema)).add(
        _CORRUPT_RECORD_COLUMN, "string"
    )
    typed_col = from_json(
        line, permissive_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", col("_metadata.file_path").alias("file")
    )
    parsed_df = lines_df.withColumns(
        {"typed": typed_col, "values": _wrap_with_checksum(line)}
    )

    variant_col = get("values", 0)
    is_valid_json = (size("values") == 2) & (
        get("values", 1).try_cast("bigint") == xxhash64(line)
    )
    reason = first_matching_label(
        {
            "not_utf8": ~is_valid_utf8(line),
            "not_json": ~holds(is_valid_json),
            "not_an_object": ~line.rlike(r"\A\s*\{"),
            "wrong_type": col("typed")[_CORRUPT_RECORD_COLUMN].isNotNull(),
        }
    )
    document = when(
        isnull("reason"),
        _with_undeclared_fields(col("typed"), variant_col, declared_schema),
    )
    reject = when(
        isnotnull("reason"), struct("file", line.cast("binary").alias("line"), "reason")
    )
    return parsed_df.withColumn("reason", reason).select(
        *named(document=document, reject=reject)
    )


def _wrap_with_checksum(line: Column) -> Column:
    """Parse ``[<line>,<checksum>]`` as a JSON array to detect trailing text, which Spark's parsers would ignore."""
    json_array = concat(lit("["), line, lit(","), xxhash64(line), lit("]"))
    return from_json(json_array, "array<variant>", {"allowSingleQuotes": "false"})


def _with_undeclared_fields(
    typed_col: Column, variant_col: Column, data_type: DataType
) -> Column:
    """Recursively add an ``undeclared`` field to each struct, holding the fields found only in ``variant_col``."""
    if isinstance(data_type, ArrayType):
        elements = variant_col.try_cast("array<variant>")
        return zip_with(
            typed_col,
            elements,
            lambda typed, variant: _with_undeclared_fields(
                typed, variant, data_type.elementType
            ),
        )
    if not isinstance(data_type, StructType):
        return typed_col
    fields = variant_col.try_cast("map<string, variant>")
    declared_fields = {
        field.name: _with_undeclared_fields(
            typed_col[field.name], fields[field.name], field.dataType
        )
        for field in data_type
    }
    undeclared_fields = map_filter(fields, lambda name, _: ~name.isin(data_type.names))
    undeclared_col = when(
        size(undeclared_fields) > 0, to_variant_object(undeclared_fields)
    )
    return when(
        typed_col.isNotNull(),
        struct(*named(**declared_fields), undeclared_col.alias(UNDECLARED)),
    )
