"""Tests for watermarked streams: appended output and its timing, state eviction and independence from batch boundaries."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmill.cli import main
from dealmill.errors import StreamEndedError
from dealmill.operators.sequences import with_running_max
from dealmill.plain_sql import statement
from dealmill.sources.feeds import FEED_SCHEMAS, parquet_path
from dealmill.sources.store import TableStore
from dealmill.streaming import event_time
from dealmill.streaming.event_time import EventTimeJob
from dealmill.streaming.followups import StageFollowups
from dealmill.streaming.runner import Inbox
from dealmill.streaming.sessions import ProductSessions
from dealmill.streaming.stalls import StalledDeals
from tests.rows import make_call, make_stage_entry
from tests.support import AS_OF, assert_matches_sql, assert_same_frames, values

# The session time zone switches to daylight saving time within a week of this date.
START = datetime(2024, 3, 5)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def inboxes(tmp_path) -> dict[str, Inbox]:
    source_dirs = [
        tmp_path / feed for feed in ("product_events", "stage_history", "calls")
    ]
    for source_dir in source_dirs:
        source_dir.mkdir()
    return {
        source_dir.name: Inbox(str(source_dir), state_partitions=2)
        for source_dir in source_dirs
    }


def at(days: int = 0, minutes: int = 0) -> datetime:
    return START + timedelta(days, minutes=minutes)


def write_source_file(source: Inbox, rows: list[dict] | pa.Table) -> None:
    source_dir = Path(source.path)
    schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[source_dir.name]))
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema)
    pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


def split_feed(
    data_dir: str, feed: str, sort_column: str, *split_fractions: float
) -> list[pa.Table]:
    table = pq.read_table(parquet_path(data_dir, feed)).sort_by(sort_column)
    offsets = [int(fraction * len(table)) for fraction in (0, *split_fractions, 1)]
    return [table[start:end] for start, end in zip(offsets, offsets[1:])]


def delete_last_commits(tmp_path: Path) -> None:
    """Delete each checkpoint's latest commit file so Spark treats that batch as incomplete and replays it."""
    for commits_dir in tmp_path.rglob("commits"):
        last_batch_id = max(
            int(commit_file.name)
            for commit_file in commits_dir.iterdir()
            if commit_file.name.isdigit()
        )
        for commit_file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            commit_file.unlink()


def read_state_column(job: EventTimeJob, column: str, **options: str) -> list:
    reader = job.store.spark.read.format("statestore").options(**options)
    return values(reader.load(job.store.folder.resolve("_checkpoint")), column)


def make_event(
    event_id: int,
    user_id: int | None,
    timestamp: datetime | None,
    feature: str | None = None,
) -> dict:
    return {
        "event_id": event_id,
        "product_user_id": user_id,
        "event_timestamp": timestamp,
        "feature": feature,
    }


def make_completed_call(call_id: int, opp_id: int | None, call_date: datetime) -> dict:
    return make_call(
        call_id, opp_id=opp_id, call_date=call_date, disposition="Completed"
    )


def test_sessions_match_batch_query_across_restarts_and_replays(
    datasets, tmp_path, inboxes, store
):
    job = ProductSessions(inboxes["product_events"], store, as_of=AS_OF)
    for batch in split_feed(
        datasets["awkward"], "product_events", "event_id", 0.02, 0.6
    ):
        write_source_file(job.inbox, batch)
        job.run()
        delete_last_commits(tmp_path)
    job.finish()
    assert_matches_sql(
        job.sessions_and_late_events(),
        statement("product_sessions"),
        datasets["awkward"],
    )
    assert job.late_count() == job.late_events().count() > 0


def test_session_is_emitted_and_evicted_after_watermark_passes(inboxes, store):
    job = ProductSessions(
        inboxes["product_events"],
        store,
        timedelta(minutes=10),
        timedelta(days=9),
        AS_OF,
    )
    first_batch = [
        make_event(1, 5, datetime.min),
        make_event(2, 1, at(), "a"),
        make_event(3, 1, at(0, 10), "b"),
        make_event(4, 2, at(9, 20)),
    ]
    write_source_file(
        job.inbox,
        [
            *first_batch,
            first_batch[1],
            make_event(5, None, at(99)),
            make_event(6, 1, AS_OF),
            make_event(7, 1, None),
        ],
    )
    job.run()
    assert values(job.stored(), "product_user_id") == [5] and read_state_column(
        job, "key.product_user_id"
    ) == [1, 2]

    on_time_event = make_event(8, 1, at(0, 20), "a")
    late_event = make_event(9, 1, at(0, 20) - ONE_MICROSECOND)
    write_source_file(
        job.inbox,
        [
            first_batch[2],
            on_time_event,
            late_event,
            make_event(0, 3, at()),
            make_event(10, 2, at(9, 31)),
        ],
    )
    job.run()
    sessions = values(
        job.stored(), "first_event_id", "started_at", "ended_at", "events", "features"
    )
    assert sessions == [
        (1, datetime.min, datetime.min, 1, 0),
        (2, at(), at(0, 20), 3, 2),
    ]
    assert values(job.late_events(), "event_id") == [0, 9] and read_state_column(
        job, "key.product_user_id"
    ) == [2, 2]

    job.finish()
    assert (
        values(job.stored(), "first_event_id") == [1, 2, 4, 10]
        and read_state_column(job, "key") == []
    )
    with pytest.raises(StreamEndedError):
        job.run()


def test_processing_time_trigger_appends_sessions_while_both_queries_run(
    spark, inboxes, store
):
    job = ProductSessions(
        replace(inboxes["product_events"], interval="200 milliseconds"),
        store,
        as_of=AS_OF,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run)
        deadline = time.monotonic() + 120
        write_source_file(job.inbox, [make_event(1, 1, at()), make_event(2, 2, at(40))])
        while time.monotonic() < deadline and not (
            future.done() or (store.latest() and job.stored().count())
        ):
            time.sleep(0.5)
        active_queries = spark.streams.active
        active_queries[0].stop()
    assert (
        len(active_queries) == 2
        and not spark.streams.active
        and values(job.stored(), "first_event_id") == [1]
    )


def test_hot_key_session_windows_are_merged_before_shuffle(
    inboxes, store, monkeypatch, capsys
):
    monkeypatch.setattr(
        event_time,
        "await_streams",
        lambda query: query.awaitTermination() or query.explain(),
    )
    write_source_file(
        inboxes["stage_history"],
        [make_stage_entry(1, at(minutes=i)) for i in range(100)],
    )
    StalledDeals(inboxes["stage_history"], store).run()
    assert (
        "MergingSessions"
        in capsys.readouterr().out.partition("Exchange hashpartitioning(opp_id")[2]
    )


def test_alerts_match_batch_query_across_restarts_and_replays(
    datasets, tmp_path, inboxes, store
):
    job = StalledDeals(inboxes["stage_history"], store, as_of=AS_OF)
    for batch in split_feed(
        datasets["awkward"], "stage_history", "entered_at", 0.01, 0.5
    ):
        write_source_file(job.inbox, batch)
        job.run()
        delete_last_commits(tmp_path)
    job.finish()
    job.finish()
    assert_matches_sql(job.stored(), statement("stalled_deals"), datasets["awkward"])


def test_stalled_deal_alerts_once_and_is_evicted_from_state(inboxes, store, caplog):
    job = StalledDeals(
        inboxes["stage_history"], store, days=10, as_of=at(20) + ONE_MICROSECOND
    )
    tied_entries = [
        make_stage_entry(1, at(), stage, stage_history_id=entry_id)
        for stage, entry_id in (("A", 1), ("C", 2), ("B", 2))
    ]
    write_source_file(
        job.inbox,
        [
            *tied_entries,
            make_stage_entry(2, at()),
            make_stage_entry(3, at()),
            make_stage_entry(3, at(), "Closed Won"),
            make_stage_entry(4, at(10)),
        ],
    )
    job.run()
    assert job.stored().count() == 0 and read_state_column(job, "key.opp_id") == [
        1,
        2,
        3,
        4,
    ]

    write_source_file(
        job.inbox,
        [
            make_stage_entry(2, at(10)),
            make_stage_entry(5, at(10) + ONE_MICROSECOND),
            make_stage_entry(1, at(11)),
        ],
    )
    job.run()
    assert values(job.stored()) == [(1, at(), "B", at(10))] and read_state_column(
        job, "key.opp_id"
    ) == [1, 2, 4, 5]

    write_source_file(job.inbox, [make_stage_entry(6, at(-5))])
    job.finish()
    assert values(job.stored(), "opp_id", "alert_at") == [
        (1, at(10)),
        (2, at(20)),
        (4, at(20)),
    ]
    assert (
        read_state_column(job, "key") == [] and "later than allowed: 1" in caplog.text
    )


@pytest.mark.parametrize(
    "entries_so_far, calls_so_far",
    [(0.9, 0.1), (0.0, 0.8)],
    ids=["entries ahead", "calls ahead"],
)
def test_followups_match_batch_join(
    datasets, tmp_path, inboxes, store, entries_so_far, calls_so_far
):
    job = StageFollowups(inboxes["stage_history"], inboxes["calls"], store, as_of=AS_OF)
    data_dir = datasets["awkward"]
    history_batches = split_feed(
        data_dir, "stage_history", "entered_at", entries_so_far
    )
    for entries, calls in zip(
        history_batches, split_feed(data_dir, "calls", "call_date", calls_so_far)
    ):
        write_source_file(job.history, entries)
        write_source_file(job.calls, calls)
        job.run()
        delete_last_commits(tmp_path)
    job.finish()
    assert_matches_sql(job.stored(), statement("stage_followups"), data_dir)


def test_single_stream_batches_join_against_other_stream_state(inboxes, store):
    job = StageFollowups(
        *(
            replace(inboxes[feed], files_per_batch=1)
            for feed in ("stage_history", "calls")
        ),
        store,
    )
    calls = {
        n: make_call(n, opp_id=n, call_date=at(), disposition="Completed")
        for n in range(4)
    }
    for source, batches in (
        (job.history, [[make_stage_entry(0, at()), make_stage_entry(1, at())]]),
        (job.calls, [[calls[0], calls[2]], [calls[1], calls[3]]]),
        (job.history, [[make_stage_entry(2, at())], [make_stage_entry(3, at())]]),
    ):
        for rows in batches:
            write_source_file(source, rows)
        job.run()
    assert values(job.stored(), "opp_id", "call_id") == [(n, n) for n in range(4)]


def test_followup_is_marked_missed_only_after_both_watermarks_pass_deadline(
    inboxes, store
):
    job = StageFollowups(
        inboxes["stage_history"], inboxes["calls"], store, days=6, as_of=at(46)
    )
    write_source_file(
        job.history,
        [
            make_stage_entry(1, at()),
            make_stage_entry(1, at()),
            make_stage_entry(2, at()),
            make_stage_entry(3, at()),
            make_stage_entry(9, at(30), "Closed Won"),
        ],
    )
    write_source_file(
        job.history,
        [make_stage_entry(4, at(40) - ONE_MICROSECOND), make_stage_entry(5, at(40))],
    )
    write_source_file(
        job.calls,
        [
            make_completed_call(1, 1, at()),
            make_completed_call(1, 1, at()),
            make_call(2, opp_id=3, call_date=at(6)),
        ],
    )
    job.run()
    assert values(job.stored(), "opp_id", "call_id") == [(1, 1)]

    write_source_file(
        job.calls,
        [
            make_completed_call(3, 2, at(6)),
            make_completed_call(4, 3, at(6) + ONE_MICROSECOND),
            make_call(5, call_date=at(6, 1)),
        ],
    )
    job.run()
    expected = [(1, 1, "called"), (2, 3, "called"), (3, None, "missed")]
    assert values(job.stored(), "opp_id", "call_id", "status") == expected
    assert (
        read_state_column(job, "value.opp_id", joinSide="left") == [4, 5]
        and read_state_column(job, "value", joinSide="right") == []
    )

    replace(job, history=replace(job.history, interval="1 hour")).finish()
    assert values(job.stored(), "opp_id", "call_id", "status") == [
        *expected,
        (4, None, "missed"),
    ]


def test_late_stage_changes_are_retained_and_correct_only_finalized_alerts(
    spark, tmp_path, inboxes, store
):
    job = StalledDeals(
        inboxes["stage_history"], store, days=10, lateness=timedelta(2), as_of=AS_OF
    )
    write_source_file(
        job.inbox,
        [
            make_stage_entry(1, at()),
            make_stage_entry(2, at()),
            make_stage_entry(3, at()),
            make_stage_entry(4, at()),
            make_stage_entry(9, at(30)),
        ],
    )
    job.run()
    late_entries = [
        make_stage_entry(1, at(10)),
        make_stage_entry(2, at(), "Closed Lost"),
        make_stage_entry(3, at()),
        make_stage_entry(5, at(18) - ONE_MICROSECOND),
        make_stage_entry(6, at(18)),
    ]
    write_source_file(
        job.inbox,
        [
            *late_entries,
            make_stage_entry(7, at(28) - ONE_MICROSECOND),
            make_stage_entry(8, at(28)),
        ],
    )
    job.run()
    assert (
        values(job.late_rows()["stage_history"], "opp_id") == [1, 2, 3, 5, 6, 7]
        and job.late_count() == 6
    )
    assert values(job.stored(), "opp_id") == [1, 2, 3, 4] and values(
        job.corrected(), "opp_id"
    ) == [1, 3, 4, 5]

    command = [
        "stream-stalls",
        "--inbox",
        job.inbox.path,
        "--store",
        store.location,
        "--days",
        "10",
        "--lateness",
        "2",
    ]
    assert main([*command, "--corrections", "--out", f"{tmp_path}/corrections"]) == 0
    assert values(
        spark.read.parquet(f"{tmp_path}/corrections"),
        "opp_id",
        "entered_at",
        "correction",
    ) == [
        (1, at(), "withdrawn"),
        (1, at(10), "added"),
        (2, at(), "withdrawn"),
        (5, at(18) - ONE_MICROSECOND, "added"),
    ]


def test_corrected_alerts_match_batch_query_when_half_of_stage_changes_are_late(
    datasets, inboxes, store
):
    job = StalledDeals(
        replace(inboxes["stage_history"], files_per_batch=1), store, as_of=AS_OF
    )
    [history] = split_feed(datasets["awkward"], "stage_history", "entered_at")
    for offset in range(2):
        write_source_file(job.inbox, history[offset::2])
    job.finish()
    assert job.late_count() > len(history) / 3
    assert_matches_sql(job.corrected(), statement("stalled_deals"), datasets["awkward"])


def test_corrections_reconcile_stored_followups_with_batch_join(
    datasets, tmp_path, inboxes, store
):
    job = StageFollowups(inboxes["stage_history"], inboxes["calls"], store, as_of=AS_OF)
    data_dir = datasets["awkward"]
    [history], [calls] = split_feed(
        data_dir, "stage_history", "entered_at"
    ), split_feed(data_dir, "calls", "call_date")
    for offset, run_step in enumerate((job.run, job.finish)):
        write_source_file(job.history, history[offset::2])
        write_source_file(job.calls, calls[offset::2])
        run_step()
        delete_last_commits(tmp_path)
    assert (
        job.late_count()
        == sum(late_df.count() for late_df in job.late_rows().values())
        > len(calls) / 2
    )
    assert_matches_sql(job.corrected(), statement("stage_followups"), data_dir)

    corrections_df = job.corrections()
    added_df, withdrawn_df = (
        corrections_df.where(corrections_df.correction == kind).drop("correction")
        for kind in ("added", "withdrawn")
    )
    assert set(values(withdrawn_df, "status")) == {"missed"}
    assert_same_frames(
        job.stored().exceptAll(withdrawn_df).union(added_df), job.corrected()
    )


def test_late_event_detection_scales_beyond_state_partition_count(
    inboxes, store, monkeypatch
):
    partition_counts = []

    def record_shuffle_partitions(df, *args):
        partition_counts.append(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return with_running_max(df, *args)

    monkeypatch.setattr("dealmill.streaming.sessions._EVENTS_PER_TASK", 10)
    monkeypatch.setattr(
        "dealmill.streaming.sessions.with_running_max", record_shuffle_partitions
    )
    job = ProductSessions(inboxes["product_events"], store, as_of=AS_OF)
    write_source_file(
        job.inbox,
        [*(make_event(i, 1, at(40, i)) for i in range(59)), make_event(59, 1, at())],
    )
    job.finish()
    assert partition_counts == ["6"]
    assert values(job.sessions_and_late_events(), "is_late", "events") == [
        (False, 59),
        (True, 1),
    ]
