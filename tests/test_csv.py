import csv
import gzip
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dealmill.errors import FeedError
from dealmill.functions.measures import count_rows
from dealmill.session import session_settings
from dealmill.sources.csv_feeds import read_csv
from dealmill.sources.csv_text import read_fields
from tests.datasets import EDGE_CASE_TEXT
from tests.support import assert_same_rows, final_plan, values

JOB_FAILURE = (PySparkException, Py4JJavaError)
WHOLE_FILE_SPLIT_SIZE = "128m"

# Synthetic values that cover CSV quoting edge cases.
CSV_EDGE_CASE_VALUES = [
    *EDGE_CASE_TEXT,
    '"',
    '""',
    '",',
    'a\\"',
    "a\\",
    "\r\r\n",
    '"\n"',
    "#no comment",
    "\0",
    "x\r\n" * 90,
]


def write_csv(path: Path, rows: Iterable[Sequence], line_end: str = "\r\n") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("split_bytes", ["150", WHOLE_FILE_SPLIT_SIZE])
def test_preserves_special_characters(spark, tmp_path, line_end, split_bytes):
    rows = [(text, str(i), text) for i, text in enumerate(CSV_EDGE_CASE_VALUES * 3)] + [
        ("a", "b", "c")
    ]
    write_csv(tmp_path / "1.csv", [("a", "b", "c"), *rows[:50]], line_end)
    write_csv(tmp_path / "2.csv", [("a", "b", "c"), *rows[50:]], line_end)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        fields_df = read_fields(spark, str(tmp_path))
        assert_same_rows(
            values(fields_df), [tuple(value or None for value in row) for row in rows]
        )


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
@pytest.mark.parametrize("split_bytes", ["20000", WHOLE_FILE_SPLIT_SIZE])
@pytest.mark.parametrize("alphabet", ['""\r\n, \t\\a\ufeff', '"", \t\\a\0'])
def test_random_text_round_trips(spark, tmp_path, line_end, split_bytes, alphabet):
    rng = random.Random(9)
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in "abc"]
        for _ in range(20_000)
    ]
    path = write_csv(tmp_path / "feed.csv", ["abc", *rows], line_end)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        parsed_rows = values(read_fields(spark, path))
    assert Counter(parsed_rows) == Counter(
        tuple(value or None for value in row) for row in rows
    )


def test_splits_large_file_of_single_line_records_without_shuffle(spark, tmp_path):
    rows = [(str(i), f'say "{i}",\nplease') for i in range(100)]
    path = write_csv(tmp_path / "feed.csv", [("id", "text"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        fields_df = read_fields(spark, path)
        assert values(fields_df) == sorted(rows)
        assert "Exchange" not in final_plan(fields_df)
        assert fields_df.select(spark_partition_id()).distinct().count() > 4


def test_reassembles_only_splits_with_multiline_records(spark, tmp_path):
    rows = [(str(i), "two\r\nlines" if i == 500 else "plain") for i in range(1000)]
    path = write_csv(tmp_path / "feed.csv", [("id", "text"), *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        fields_df = read_fields(spark, path)
        assert values(fields_df) == sorted(rows)
        plan = final_plan(fields_df)
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("partial_collect_list")
        == 1
    )
    pinned_metadata = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in fields_df.inputFiles()
        if "pinned" in file
    ]
    assert sum(metadata.num_rows for metadata in pinned_metadata) < 200


@pytest.mark.parametrize("split_bytes", ["7", WHOLE_FILE_SPLIT_SIZE])
@pytest.mark.parametrize(
    "content, expected",
    [
        (
            'id,size\n1,5" disk\n\n2,"a\nb"\n3,7"\nid,size\n',
            [("1", '5" disk'), ("2", "a\nb"), ("3", '7"'), ("id", "size")],
        ),
        (
            'size\n5" disk\nx\n7" disk\n \n\n""\n',
            [('5" disk',), ("x",), ('7" disk',), (" ",), (None,), (None,)],
        ),
    ],
    ids=["two columns", "one column"],
)
def test_parses_unescaped_quotes_and_blank_values_at_any_split_size(
    spark, tmp_path, split_bytes, content, expected
):
    (tmp_path / "feed.csv").write_text(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert_same_rows(values(read_fields(spark, str(tmp_path))), expected)


# Synthetic records with deliberately malformed quoting.
@pytest.mark.parametrize("split_bytes", ["100", WHOLE_FILE_SPLIT_SIZE])
@pytest.mark.parametrize(
    "rows, complaint",
    [
        ('1,"a\n2,b\n', "still open"),
        ('1,"a\n' + "2,b\n" * 99 + '3,c"\n', "still open"),
        ('1,"a"b\n', "not a CSV record"),
    ],
    ids=["never closed", "closed too late", "text after the quote"],
)
def test_malformed_quoting_raises_same_error_at_any_split_size(
    spark, tmp_path, split_bytes, rows, complaint
):
    (tmp_path / "feed.csv").write_text(f"id,text\n{rows}")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with pytest.raises((FeedError, *JOB_FAILURE), match=complaint):
            read_fields(spark, str(tmp_path), max_record_bytes=300).collect()


@pytest.mark.parametrize(
    "other_file", [[("b", "a"), (1, 2)], [("a", "b"), (1,)], [("a", "b"), (1, 2, 3)]]
)
def test_rejects_files_with_mismatched_header_or_field_count(
    spark, tmp_path, other_file
):
    write_csv(tmp_path / "1.csv", [("a", "b"), (1, "two\r\nlines")])
    write_csv(tmp_path / "2.csv", other_file)
    with pytest.raises((FeedError, *JOB_FAILURE), match="the header|of 2 fields"):
        read_fields(spark, str(tmp_path)).collect()


def test_reads_gzipped_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "feed.csv.gz").write_bytes(
        gzip.compress("id,name\r\n1,é\r\n".encode("utf-8-sig"))
    )
    assert values(read_csv(spark, str(tmp_path), "id bigint, name string")) == [
        (1, "é")
    ]


@pytest.mark.parametrize(
    "rows", [[], [("name", "id")], [("id",)], [("id", "name", "more")]]
)
def test_rejects_header_that_does_not_match_schema(spark, tmp_path, rows):
    with pytest.raises(FeedError):
        read_csv(
            spark, write_csv(tmp_path / "feed.csv", rows), "id bigint, name string"
        )


# Synthetic values that are deliberately invalid for their type.
@pytest.mark.parametrize(
    "data_type, text",
    [
        ("bigint", "1.5"),
        ("bigint", "9223372036854775808"),
        ("bigint", "NULL"),
        ("boolean", "yes"),
        ("double", "1d"),
        ("date", "2024-02-30"),
        ("date", "2024"),
        ("timestamp_ntz", "2024-01-01 10:00:00+02:00"),
    ],
)
def test_read_fails_on_type_mismatch(spark, tmp_path, data_type, text):
    feed_df = read_csv(
        spark,
        write_csv(tmp_path / "feed.csv", [("value",), (text,)]),
        f"value {data_type}",
    )
    with pytest.raises(JOB_FAILURE, match=f"must hold values of type {data_type}"):
        feed_df.collect()


def test_infers_schema_from_all_rows(spark, tmp_path):
    columns = {
        "flag": ("True", "False", "boolean"),
        "bit": ("1", "0", "bigint"),
        "late fraction": ("1", "1.5", "double"),
        "too.large": ("1", "9" * 20, "double"),
        "late_text": ("1", "n/a", "string"),
        "late_value": ("", "2024-02-29", "date"),
        "no_such_day": ("2024-01-01", "2023-02-29", "string"),
        "late_time": ("2024-01-01", "2024-03-10T02:30:00.5", "timestamp_ntz"),
        "nothing": ("", "", "string"),
    }
    repeated_row, last_row, expected_types = zip(*columns.values())
    feed_df = read_csv(
        spark,
        write_csv(
            tmp_path / "feed.csv", [list(columns), *[repeated_row] * 2500, last_row]
        ),
    )
    assert feed_df.dtypes == list(zip(columns, expected_types))
    assert feed_df.agg(count_rows(), F.max("late_time")).first() == (
        2501,
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
    )
