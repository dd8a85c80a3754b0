"""Read CSV fields as raw strings, in parallel regardless of file size.

A feed is a UTF-8 file or a directory of such files, all with the same header and line separator. A
quote opens a quoted field only at the start of a field, and is a literal character elsewhere. Empty
lines are skipped, except in single-column feeds, where they are read as null.

Spark's CSV reader can't split files with multiline values, so files are read line by line instead. A
first pass finds the splits that contain multiline records, and only those are shuffled to reassemble
their records. All records are then parsed with the same grammar, regardless of file size.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from dealmill.errors import FeedError
from dealmill.functions.columns import named
from dealmill.functions.labels import holds
from dealmill.sources.scratch import pin

# A longer record is treated as an unclosed quote and rejected before its lines are collected in one task.
MAX_RECORD_BYTES = 256 << 20

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNFINISHED_RECORD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"
_SPLIT_KEY = ["file", "split"]


def read_fields(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a feed into one string column per header name. Empty fields become null.

    A mismatched header or an unclosed quote raises ``FeedError``. Text after a closing
    quote, or a wrong number of fields, fails the job that reads the rows.
    """
    header, line_sep = _read_header(spark, path)
    lines = _read_lines(spark, path, header, line_sep)
    irregular_splits = pin(_find_irregular_splits(lines))
    records = lines.filter(~col("like_header"))
    if first_irregular := irregular_splits.orderBy(desc("lacks_header")).first():
        if first_irregular.lacks_header:
            raise FeedError(
                f"{first_irregular.file} doesn't begin with the header {header}"
            )
        merged = _merge_multiline_records(
            lines.join(irregular_splits, _SPLIT_KEY), line_sep, max_record_bytes
        )
        records = (
            records.join(irregular_splits, _SPLIT_KEY, "left_anti")
            .select("value")
            .union(merged)
        )
    return _split_into_fields(records, next(csv.reader([header])))


def _read_header(spark: SparkSession, path: str) -> tuple[str, str]:
    """Read the header and line separator from one file. All other files must match."""
    first_line = (
        spark.read.text(path, lineSep="\n")
        .filter(col("_metadata.file_block_start") == 0)
        .first()
    )
    if first_line is None or not first_line.value.strip():
        raise FeedError(f"{path} has no header")
    return first_line.value.removesuffix("\r"), (
        "\r\n" if first_line.value.endswith("\r") else "\n"
    )


def _read_lines(
    spark: SparkSession, path: str, header: str, line_sep: str
) -> DataFrame:
    """Read each line with its position and whether it ``opens`` a quote (if none is open) or ``closes`` an open one."""
    value = col("value")
    split_offset = col("_metadata.file_block_start")
    metadata_columns = named(
        file="_metadata.file_path",
        split=split_offset,
        line=monotonically_increasing_id(),
        like_header=(split_offset == 0)
        & (replace(value, lit('"')) == header.replace('"', "")),
        opens=value.contains('"') & value.rlike(_UNFINISHED_RECORD),
        closes=value.contains('"') & concat(lit('"'), value).rlike(_RECORD),
    )
    return spark.read.text(path, lineSep=line_sep).select("value", *metadata_columns)


def _find_irregular_splits(lines: DataFrame) -> DataFrame:
    """Find splits with multiline records or a missing or repeated header.

    ``earlier`` counts the quote toggles in the file's preceding splits. A toggle is a line that opens
    or closes a quoted field, so an odd count means the split starts inside one.
    """

    def update_toggle_count(acc: Column, line: Column) -> Column:
        return acc + when(acc % 2 == 0, line["opens"]).otherwise(line["closes"]).cast(
            "long"
        )

    toggle_candidate = when(
        col("opens") | col("closes"), struct("line", "opens", "closes")
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        *named(
            candidates=sort_array(collect_list(toggle_candidate)),
            headers=count_if("like_header"),
            lacks_header=(col("split") == 0) & ~min_by("like_header", "line"),
        )
    )
    zero = lit(0).cast("long")
    toggles_by_state = array(
        *(
            aggregate("candidates", zero + state, update_toggle_count) - state
            for state in (0, 1)
        )
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_toggles = splits.withColumn(
        "turns", when(size("candidates") > 0, toggles_by_state)
    )
    with_toggles = with_toggles.withColumn(
        "chain", collect_list("turns").over(preceding_window)
    )
    with_counts = with_toggles.withColumn(
        "earlier", aggregate("chain", zero, lambda acc, toggles: acc + toggles[acc % 2])
    )
    has_multiline_record = (col("earlier") % 2 == 1) | holds(col("turns")[0] > 0)
    irregular_splits = with_counts.filter(
        has_multiline_record | col("lacks_header") | (col("headers") > 1)
    )
    return irregular_splits.select(*_SPLIT_KEY, "earlier", "lacks_header")


def _merge_multiline_records(
    lines: DataFrame, line_sep: str, max_record_bytes: int
) -> DataFrame:
    """Concatenate the lines from each opening quote toggle through its closing toggle, and drop header rows."""
    with_toggles = pin(_with_quote_toggles(lines))
    is_single_line = ~col("is_turn") & (col("turns") % 2 == 0)
    by_record = with_toggles.filter(~is_single_line).groupBy(
        "file", shiftright(col("turns") + 1, 1)
    )
    record_stats = by_record.agg(
        *named(
            ends=count_if("is_turn"), size=F.sum(octet_length("value") + len(line_sep))
        )
    )
    if unclosed := record_stats.filter(
        (col("ends") < 2) | (col("size") > max_record_bytes)
    ).first():
        raise FeedError(
            f"{unclosed.file} has a quote that is still open after {unclosed['size']} bytes"
        )
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))["value"]
    merged = by_record.agg(array_join(sorted_lines, line_sep).alias("value"))
    return (
        with_toggles.filter(is_single_line)
        .select("value")
        .union(merged.select("value"))
    )


def _with_quote_toggles(lines: DataFrame) -> DataFrame:
    """Flag lines that toggle the quote state (``is_turn``), add a running count per file (``turns``) and drop headers."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    opens = col("opens")
    closes = col("closes")
    initial_state = col("earlier") % 2
    # A line that can both open and close a quote inverts the state. One that can do only one sets it unconditionally.
    base_state = last(
        when(opens != closes, opens.cast("long") + col("flips")), ignorenulls=True
    ).over(split_window)
    return (
        lines.withColumn("flips", count_if(opens & closes).over(split_window))
        .withColumn("state", (coalesce(base_state, initial_state) + col("flips")) % 2)
        .withColumn("previous", lag("state").over(split_window))
        .withColumn("is_turn", col("state") != coalesce("previous", initial_state))
        .withColumn("turns", col("earlier") + count_if("is_turn").over(split_window))
        .filter((col("split") > 0) | isnotnull("previous"))
        .select(*_SPLIT_KEY, "line", "value", "is_turn", "turns")
    )


def _split_into_fields(records: DataFrame, column_names: list[str]) -> DataFrame:
    def parse_field(index: int) -> Column:
        field = col("fields")[index]
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    value = col("value")
    regex_tokens = regexp_extract_all(concat(value, lit(",")), lit(f"({_FIELD}),"), 1)
    tokens = when(~value.contains('"'), split(value, ",")).when(
        value.rlike(_RECORD), regex_tokens
    )
    error_message = concat(
        lit(f"not a CSV record of {len(column_names)} fields: "), left(value, lit(200))
    )
    fields = when(size("cut") == len(column_names), col("cut")).otherwise(
        raise_error(error_message)
    )
    rows = records if len(column_names) == 1 else records.filter(value != "")
    validated = rows.withColumn("cut", tokens).select(fields.alias("fields"))
    return validated.select(
        *(parse_field(index).alias(name) for index, name in enumerate(column_names))
    )
