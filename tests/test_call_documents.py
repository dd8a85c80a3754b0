"""Tests for loading JSON call documents. All documents, including the malformed ones, are synthetic."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, to_json

from dealmill.errors import FeedError
from dealmill.plain_sql import statement
from dealmill.plans.call_documents import (
    QUARANTINE_TABLE,
    load_call_documents,
    summarize_loaded_calls,
)
from dealmill.plans.ingest import audit_load
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.feeds import parquet_path, read_feed
from dealmill.sources.json_feeds import read_json_lines
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_same_frames,
    final_plan,
    values,
)

MALFORMED_LINES = {
    b'{"call_id": 1': "not_json",
    b'{"call_id": 1, "trackers": [{"tracker_id": 1}]': "not_json",
    b'{"call_id": 1} and more': "not_json",
    b'{"call_id": 1}{"call_id": 2}': "not_json",
    b'{"call_id": 1}, 0]': "not_json",
    b'{"call_id": 1, "call_id": 2}': "not_json",
    b"{'call_id': 1}": "not_json",
    b"": "not_json",
    b'[{"call_id": 1}]': "not_an_object",
    b"null": "not_an_object",
    b'{"call_id": 1.5}': "wrong_type",
    b'{"call_id": 1, "trackers": [{"mention_count": "many"}]}': "wrong_type",
    b'{"call_id": 1, "direction": "\xff"}': "not_utf8",
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_sample_calls_round_trip_and_produce_same_staging_views(
    spark, datasets, tmp_path, warehouse
):
    data_dir = datasets["awkward"]
    calls, trackers = (
        pq.read_table(parquet_path(data_dir, feed)).to_pylist()
        for feed in ("calls", "call_trackers")
    )
    nested_calls = (
        {
            **call,
            "trackers": [row for row in trackers if row["call_id"] == call["call_id"]],
        }
        for call in calls
    )
    lines = (
        json.dumps(call, default=datetime.isoformat, ensure_ascii=False) + "\r\n"
        for call in nested_calls
    )
    (tmp_path / "calls.json").write_bytes("".join(lines).encode())

    warehouse.attach_parquet_feeds(data_dir)
    counts = [
        load_call_documents(warehouse, f"{tmp_path}/calls.json") for _ in range(2)
    ]
    raw = warehouse.raw.latest()
    source_trackers_df = read_feed(spark, data_dir, "call_trackers")
    matched_trackers_df = source_trackers_df.filter(
        col("call_id").isin([call["call_id"] for call in calls])
    )
    assert (
        counts
        == [
            {
                "calls": len(calls),
                "call_trackers": matched_trackers_df.count(),
                QUARANTINE_TABLE: 0,
            }
        ]
        * 2
    )
    assert_same_frames(
        raw["calls"].drop("undeclared"), read_feed(spark, data_dir, "calls")
    )
    assert_same_frames(raw["call_trackers"].drop("undeclared"), matched_trackers_df)

    snapshot = warehouse.snapshot_behind(warehouse.publish_staging(AS_OF))
    warehouse.register_layers()
    assert_matches_sql(
        spark.table("staging.stg_calls"), statement("stg_calls"), data_dir
    )
    assert_matches_sql(snapshot.fct_calls, statement("fct_calls"), data_dir)


def test_preserves_undeclared_fields_at_every_level_and_quarantines_malformed_lines(
    spark, tmp_path, warehouse
):
    drifted_call = {
        "call_id": 7,
        "Call_ID": "é",
        "a.b": {"deep": [1, None]},
        "undeclared": None,
        "score": 12,
    }
    trackers = [
        {"tracker_name": "x", "mention_count": -2, "sure": True},
        None,
        {"call_id": 9, "tracker_name": "x"},
    ]
    valid_lines = [
        json.dumps(document).encode()
        for document in ({**drifted_call, "trackers": trackers}, {"call_id": 8})
    ]
    (tmp_path / "calls.json").write_bytes(b"\n".join([*MALFORMED_LINES, *valid_lines]))
    counts = load_call_documents(warehouse, f"{tmp_path}/calls.json")

    raw = warehouse.raw.latest()
    assert counts == {
        "calls": 2,
        "call_trackers": 2,
        QUARANTINE_TABLE: len(MALFORMED_LINES),
    }
    assert dict(values(raw[QUARANTINE_TABLE], "line", "reason")) == MALFORMED_LINES
    undeclared = {
        name: values(raw[name].select("call_id", to_json("undeclared")))
        for name in ("calls", "call_trackers")
    }
    assert {
        "call_id": 7,
        **json.loads(undeclared["calls"][0][1]),
    } == drifted_call and undeclared["calls"][1] == (8, None)
    assert undeclared["call_trackers"] == [(7, None), (7, '{"sure":true}')]

    summary_df = summarize_loaded_calls(raw, {"score": "bigint"})
    metrics = values(
        summary_df,
        "call_id",
        "score",
        "lines",
        "tracker_count",
        "topics",
        "total_mentions",
    )
    assert metrics == [
        (None, None, len(MALFORMED_LINES), None, None, None),
        (7, 12, 1, 2, 1, -2),
        (8, None, 1, 0, 0, 0),
    ]
    assert ("calls", "undeclared", 2, 1) in [
        row[:4] for row in audit_load(warehouse).collect()
    ]


def test_feed_is_read_without_shuffle_and_missing_path_is_reported(
    spark, tmp_path, warehouse
):
    (tmp_path / "numbers.json").write_text(
        '{"lists": [[1], null], "inner": {"n": 2, "m": 3}}\n'
    )
    lines_df = read_json_lines(
        spark,
        f"{tmp_path}/numbers.json",
        "lists array<array<int>>, inner struct<n: int>",
    )
    plan = final_plan(lines_df)
    assert "Exchange" not in plan and plan.count("from_json") == 2
    assert values(
        lines_df.select("document.lists", to_json("document.inner.undeclared"))
    ) == [([[1], None], '{"m":3}')]
    with pytest.raises(FeedError, match="nowhere"):
        load_call_documents(warehouse, f"{tmp_path}/nowhere")
