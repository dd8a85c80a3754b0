"""Test that each incremental job matches its batch model regardless of how the input rows arrive."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealmill.errors import MissingEventCountsError
from dealmill.models.snapshot import Snapshot
from dealmill.models.usage import usage_tallies
from dealmill.plain_sql import statement
from dealmill.plans.refresh import refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.session import session_settings
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.store import TableStore
from dealmill.streaming import upserts
from dealmill.streaming.deals import DEALS_TABLE, start_deal_upsert
from dealmill.streaming.events import EventLanding, start_event_ingest, with_outcome
from dealmill.streaming.leads import ENGAGEMENT_TABLE, start_lead_engagement
from dealmill.streaming.runner import Inbox
from dealmill.streaming.upserts import Delivery
from dealmill.streaming.usage import (
    MONTHLY_LAYOUT,
    TALLY_TABLE,
    USAGE_TABLE,
    build_usage,
    compute_changed_rows,
    label_changes,
    merge_usage,
    start_usage_stream,
    write_usage,
)
from tests.rows import events
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_same_frames,
    make_df,
    rows_scanned,
    make_snapshot,
    values,
)


@pytest.fixture
def snapshot(spark, datasets) -> Snapshot:
    return Snapshot.from_folder(spark, datasets["awkward"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "tables"))


def run_batches_with_crash(
    df: DataFrame, tmp_path: Path, start_query: Callable[[Inbox], StreamingQuery]
) -> StreamingQuery:
    """Stream `df` in four micro-batches (one empty), simulating a crash just after the second is written."""
    table = df.toArrow()
    input_dir = tmp_path / "inbox"
    batch_size = len(table) // 3
    input_dir.mkdir()
    pq.write_table(table[:batch_size], input_dir / "0.parquet")
    pq.write_table(table[batch_size : 2 * batch_size], input_dir / "1.parquet")
    start_query(Inbox(str(input_dir), files_per_batch=1)).awaitTermination()

    # Delete the commit log entry so Spark treats the batch as incomplete and replays it.
    commits_dir = tmp_path / "tables" / "_checkpoint" / "commits"
    for commit_file in [commits_dir / "1", *commits_dir.glob(".1.*")]:
        commit_file.unlink()
    pq.write_table(table[:0], input_dir / "2.parquet")
    pq.write_table(table[2 * batch_size :], input_dir / "3.parquet")
    restarted_query = start_query(Inbox(str(input_dir), files_per_batch=1))
    restarted_query.awaitTermination()
    assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
        1,
        2,
        3,
    ]
    return restarted_query


def test_deal_stream_matches_staging_view(snapshot, store, tmp_path):
    original_conf = store.spark.conf.getAll

    def start_query(source: Inbox) -> StreamingQuery:
        return start_deal_upsert(replace(source, state_partitions=3), store)

    (state,) = run_batches_with_crash(
        snapshot.raw["opportunities"], tmp_path, start_query
    ).lastProgress["stateOperators"]
    assert_same_frames(store.latest()[DEALS_TABLE], snapshot.staged("opportunities"))
    assert (
        state["numShufflePartitions"] == 3
        and "rocksdbPutCount" in state["customMetrics"]
    )
    assert store.spark.conf.getAll == original_conf


def test_lead_engagement_stream_matches_batch_rollups(
    snapshot, store, tmp_path, datasets
):
    start_query = partial(
        start_lead_engagement,
        campaigns=snapshot.staged("campaigns"),
        store=store,
        as_of=AS_OF,
    )
    run_batches_with_crash(snapshot.raw["lead_activities"], tmp_path, start_query)
    assert_matches_sql(
        store.latest()[ENGAGEMENT_TABLE],
        statement("lead_touch_summary"),
        datasets["awkward"],
    )


def test_usage_stream_matches_batch_mart(snapshot, store, tmp_path):
    start_query = partial(
        start_usage_stream,
        accounts=snapshot.staged("accounts"),
        store=store,
        as_of=AS_OF,
    )
    run_batches_with_crash(snapshot.raw["product_events"], tmp_path, start_query)
    assert_same_frames(store.latest()[USAGE_TABLE], snapshot.fct_product_usage)


def test_events_are_ingested_exactly_once(spark, snapshot, tmp_path):
    landing = EventLanding(spark, str(tmp_path / "tables"))
    raw_df = snapshot.raw["product_events"]
    assert landing.summary().count() == 0
    run_batches_with_crash(
        raw_df, tmp_path, lambda source: start_event_ingest(source, landing, AS_OF)
    )
    assert_same_frames(landing.events(), snapshot.staged("product_events").distinct())
    assert_same_frames(
        landing.quarantine().drop("outcome"),
        raw_df.subtract(snapshot.staged("product_events")),
    )
    assert set(values(landing.summary(), "outcome")) == {
        "accepted",
        "no_user",
        "no_time",
        "future",
    }


def test_quarantined_event_is_not_accepted_on_redelivery(spark, tmp_path):
    landing = EventLanding(spark, str(tmp_path))
    raw_df = make_df(spark, FEED_SCHEMAS["product_events"], events(1, 6, 1))
    landing.append_unseen(with_outcome(raw_df, datetime(2024, 1, 1)))
    landing.append_unseen(with_outcome(raw_df, AS_OF))
    assert values(landing.summary()) == [("future", date(2024, 6, 15), 1, 1)]


def test_late_batch_upserts_only_its_month_and_next_month_trend(spark, store):
    accounts = make_snapshot(spark).staged("accounts")

    def merge_batch(name: str, rows: list[dict]) -> bool:
        return merge_usage(
            store,
            make_df(spark, FEED_SCHEMAS["product_events"], rows),
            accounts,
            Delivery(name),
        )

    assert merge_batch(
        "monday",
        [
            row
            for month in (1, 3, 4)
            for account in (None, 2)
            for row in events(account, month, 4)
        ],
    )
    previous_df = store.latest()[USAGE_TABLE]
    assert merge_batch("tuesday", events(None, 2, 8))
    assert not merge_batch("monday", []) and not merge_batch(
        "tuesday", events(None, 2, 8)
    )

    release = store.latest()
    changes = label_changes(previous_df, release[USAGE_TABLE]).filter(
        "change != 'unchanged'"
    )
    assert values(
        changes, "account_id", "usage_month", "usage_trend_pct", "change"
    ) == [
        (None, date(2024, 2, 1), 1.0, "inserted"),
        (None, date(2024, 3, 1), -0.5, "updated"),
    ]
    assert (
        spark.read.parquet(
            store.folder.resolve(release.tables[USAGE_TABLE].parts[-1].folder)
        ).count()
        == 2
    )


def test_merges_before_and_after_refresh_match_full_rebuild(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    accounts = make_snapshot(spark).staged("accounts")
    early = events(1, 1, 3)
    loaded = events(1, 1, 9, users=4) + events(1, 5, 2)
    late = events(1, 1, 7, 2, users=6)

    def merge_batch(name: str, rows: list[dict]) -> bool:
        batch_df = make_df(spark, FEED_SCHEMAS["product_events"], rows)
        return merge_usage(warehouse.marts, batch_df, accounts, Delivery(name))

    assert merge_batch("early", early)
    warehouse.store_raw(make_snapshot(spark, product_events=early + loaded).raw)
    refresh(warehouse, AS_OF, blocking=())
    assert merge_batch("late", late) and not merge_batch("late", late)
    expected_df = make_snapshot(
        spark, product_events=early + loaded + late
    ).fct_product_usage
    assert_same_frames(warehouse.marts.latest()[USAGE_TABLE], expected_df)


def test_merge_raises_when_event_counts_are_missing_or_stale(spark, store):
    snapshot = make_snapshot(spark, product_events=events(1, 1, 3))
    inputs = (snapshot.staged("product_events"), snapshot.staged("accounts"))
    for _ in ("with no tallies at all", "with those of another build"):
        store.replace(USAGE_TABLE, snapshot.fct_product_usage)
        with pytest.raises(MissingEventCountsError):
            merge_usage(store, *inputs, Delivery("new"))
        build_usage(store, *inputs)


def test_small_batch_prunes_mart_scan_and_updates_trends_across_gaps(spark, store):
    history = spark.range(240_000).selectExpr(
        "id AS event_id",
        "id % 20000 AS product_user_id",
        "id % 20000 AS account_id",
        "'API' AS feature",
        "'view' AS action",
        "make_timestamp_ntz(2024, id DIV 20000 + 1, 1, 0, 0, 0) AS event_timestamp",
    )
    accounts = make_snapshot(spark).staged("accounts")
    with session_settings(spark, {"parquet.page.row.count.limit": "100"}):
        mart = build_usage(
            store,
            history.filter("account_id != 7 OR month(event_timestamp) IN (2, 12)"),
            accounts,
        )
    new_counts = usage_tallies(
        make_df(
            spark, FEED_SCHEMAS["product_events"], events(7, 9, 4) + events(8, 11, 1)
        )
    )
    changed_df = compute_changed_rows(
        mart, store.latest()[TALLY_TABLE].union(new_counts), new_counts, accounts
    )
    assert values(
        changed_df, "account_id", "usage_month", "total_events", "prev_month_events"
    ) == [
        (7, date(2024, 9, 1), 4, 1),
        (7, date(2024, 12, 1), 1, 4),
        (8, date(2024, 11, 1), 2, 1),
        (8, date(2024, 12, 1), 1, 2),
    ]
    assert 0 < rows_scanned(changed_df, USAGE_TABLE) < mart.count() / 10


def test_batch_for_all_accounts_scans_only_its_month_partition_of_event_counts(
    spark, store, monkeypatch
):
    def make_events(*months: int) -> list[dict]:
        return [
            row
            for month in months
            for account in (None, 1, 2)
            for row in events(account, month, 2)
        ]

    initial, incoming = (
        make_snapshot(spark, product_events=rows)
        for rows in (make_events(*range(1, 13)), make_events(11))
    )
    accounts = initial.staged("accounts")
    late_events = incoming.staged("product_events")
    release = store.publish(
        write_usage(store, initial.staged("product_events"), accounts, MONTHLY_LAYOUT)
    )
    changed_df = compute_changed_rows(
        release[USAGE_TABLE], release[TALLY_TABLE], usage_tallies(late_events), accounts
    )
    assert rows_scanned(changed_df, TALLY_TABLE, "numFiles") == 1

    monkeypatch.setattr(upserts, "MAX_PARTS", 1)
    merge_usage(store, late_events, accounts, Delivery("late"))
    expected_df = make_snapshot(
        spark, product_events=make_events(*range(1, 13), 11)
    ).fct_product_usage
    assert_same_frames(store.latest()[USAGE_TABLE], expected_df)
    assert (
        sum("usage_month=" in file for file in store.latest()[TALLY_TABLE].inputFiles())
        == 12
    )


def test_reactivated_account_is_compared_with_last_active_month(spark, store):
    def make_batch(month: int, num_accounts: int, num_events: int) -> DataFrame:
        rows = [
            row
            for account in (None, *range(num_accounts))
            for row in events(account, month, num_events)
        ]
        return make_df(spark, FEED_SCHEMAS["product_events"], rows)

    accounts = make_snapshot(spark).staged("accounts")
    build_usage(store, make_batch(1, 150, 2), accounts)
    for month, num_reactivated in ((6, 2), (11, 150)):
        merge_usage(
            store, make_batch(month, num_reactivated, 3), accounts, Delivery(str(month))
        )
    prev_month_counts = values(
        store.latest()[USAGE_TABLE].groupBy("usage_month", "prev_month_events").count()
    )
    assert [row[1:] for row in prev_month_counts] == [
        (None, 151),
        (2, 3),
        (2, 148),
        (3, 3),
    ]


def test_uncommitted_files_from_interrupted_write_are_ignored(spark, tmp_path):
    landing = EventLanding(spark, str(tmp_path))
    raw_df = make_df(spark, FEED_SCHEMAS["product_events"], events(1, 6, 3))
    # Hadoop stages a completed task's output at this path until the job commits.
    raw_df.write.parquet(
        str(
            tmp_path / "events/_temporary/0/task_1_0001_m_000000/event_month=2024-06-01"
        )
    )
    landing.append_unseen(with_outcome(raw_df, AS_OF))
    assert_same_frames(landing.events(), raw_df)
