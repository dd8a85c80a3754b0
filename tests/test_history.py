import random
from datetime import date

import pytest

from dealmill.cli import main
from dealmill.errors import SnapshotError
from dealmill.plans.history import ChangeCounts, History
from dealmill.sources.store import TableStore
from dealmill.streaming import upserts
from tests.support import make_df, values

DEALS_SCHEMA = "opp_id bigint, stage string, amount bigint, remark string"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def history(spark, tmp_path) -> History:
    return History(TableStore(spark, str(tmp_path)), tracked=("stage", "amount"))


def test_detects_inserts_updates_and_deletes_between_snapshots(spark, history):
    snapshots = {
        JANUARY: [(1, "a", 5, "x"), (2, None, None, "x"), (3, "a", 5, "x")],
        FEBRUARY: [(1, "a ", 5, "x"), (2, None, None, "not tracked")],
        MARCH: [(1, "a ", None, "x"), (2, None, None, None), (3, "a", 5, "x")],
    }
    counts = [
        history.apply(make_df(spark, DEALS_SCHEMA, rows), snapshot_date)
        for snapshot_date, rows in snapshots.items()
    ]
    assert counts == [
        ChangeCounts(3, 0, 0),
        ChangeCounts(0, 1, 1),
        ChangeCounts(1, 1, 0),
    ]
    assert values(history.changes()) == [
        (JANUARY, 3, 0, 0),
        (FEBRUARY, 0, 1, 1),
        (MARCH, 1, 1, 0),
    ]
    assert values(history.versions()) == [
        (1, JANUARY, FEBRUARY, "insert", "update", "a", 5),
        (1, FEBRUARY, MARCH, "update", "update", "a ", 5),
        (1, MARCH, None, "update", None, "a ", None),
        (2, JANUARY, None, "insert", None, None, None),
        (3, JANUARY, FEBRUARY, "insert", "delete", "a", 5),
        (3, MARCH, None, "insert", None, "a", 5),
    ]
    latest_part_dir = history.store.latest().tables[history.name].parts[-1].folder
    assert values(
        spark.read.parquet(history.store.folder.resolve(latest_part_dir)), "opp_id"
    ) == [1, 1, 3]


def test_reconstructs_every_snapshot_after_compaction(spark, history, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PARTS", 3)
    rng, snapshots = random.Random(1), {}
    for month, row_count in enumerate((0, 30, 35, 0, 20, 38), start=1):
        opp_ids = sorted(rng.sample(range(40), row_count))
        snapshots[date(2024, month, 1)] = [
            (opp_id, rng.choice(["a", None]), rng.choice([1, 1, None]))
            for opp_id in opp_ids
        ]
    for snapshot_date, rows in snapshots.items():
        history.apply(
            make_df(spark, DEALS_SCHEMA, [(*row, None) for row in rows]), snapshot_date
        )
    assert {
        snapshot_date: values(history.snapshot_on(snapshot_date))
        for snapshot_date in snapshots
    } == snapshots
    assert values(history.snapshot_on(date(2024, 2, 29))) == snapshots[FEBRUARY]


def test_replayed_rejected_and_interrupted_loads_leave_history_unchanged(
    spark, history, monkeypatch
):
    first_df, second_df = (
        make_df(spark, DEALS_SCHEMA, [(1, stage, 5, None)]) for stage in "ab"
    )
    history.apply(first_df, JANUARY)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TableStore, "publish")
        history.apply(second_df, MARCH)
    assert values(history.versions(), "stage", "valid_to") == [("a", None)]

    history.apply(second_df, MARCH)
    release_number = history.store.latest().number
    assert (history.apply(first_df, JANUARY), history.apply(second_df, MARCH)) == (
        ChangeCounts(1, 0, 0),
        ChangeCounts(0, 1, 0),
    )
    invalid_cases = {
        "2 row.* differ": (second_df, JANUARY),
        "too late": (second_df, FEBRUARY),
        "2 row.* with opp_id 1": (first_df.union(second_df), date(2024, 4, 1)),
        "with opp_id None": (
            make_df(spark, DEALS_SCHEMA, [(None, "a", 5, None)]),
            date(2024, 4, 1),
        ),
    }
    for error_pattern, args in invalid_cases.items():
        with pytest.raises(SnapshotError, match=error_pattern):
            history.apply(*args)
    assert history.store.latest().number == release_number


def test_waterfall_reconciles_open_amounts_between_snapshots(spark, tmp_path):
    def make_deal(
        stage: str | None = "Discovery",
        amount: int | None = 10,
        close_date: date = FEBRUARY,
    ) -> dict:
        return {"stage": stage, "amount": amount, "close_date": close_date}

    movements = {
        "created": (None, make_deal(None, 7), 7),
        "removed": (make_deal(), None, -10),
        "reopened": (make_deal("Closed Lost"), make_deal(amount=4), 4),
        "won": (make_deal(), make_deal("Closed Won", 99), -10),
        "lost": (make_deal(), make_deal("Closed Lost"), -10),
        "raised": (make_deal(amount=None), make_deal(close_date=MARCH), 10),
        "lowered": (make_deal(), make_deal(amount=8), -2),
        "pushed_out": (make_deal(), make_deal(close_date=MARCH), 0),
        "pulled_in": (make_deal(), make_deal(close_date=JANUARY), 0),
        "edited": (make_deal(), make_deal("Proposal"), 0),
    }
    deals = [
        *movements.values(),
        (make_deal(), make_deal()),
        (None, make_deal("Closed Won")),
        (make_deal("Closed Lost"), None),
    ]
    schema = "opp_id bigint, account_id bigint, owner_id bigint, stage string, amount bigint, close_date date"
    for snapshot_index, snapshot_date in enumerate((JANUARY, FEBRUARY)):
        rows = [
            {"opp_id": opp_id, **states[snapshot_index]}
            for opp_id, states in enumerate(deals)
            if states[snapshot_index]
        ]
        History(TableStore(spark, f"{tmp_path}/history")).apply(
            make_df(spark, schema, rows), snapshot_date
        )

    assert (
        main(
            [
                "deal-waterfall",
                "--store",
                f"{tmp_path}/history",
                "--out",
                f"{tmp_path}/waterfall",
            ]
        )
        == 0
    )
    expected_movements = [
        (FEBRUARY, movement, 1, amount_delta, 69)
        for movement, (*_, amount_delta) in sorted(movements.items())
    ]
    assert values(spark.read.parquet(f"{tmp_path}/waterfall")) == [
        (JANUARY, "created", 9, 80, 80),
        *expected_movements,
    ]
