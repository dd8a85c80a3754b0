"""Tests for load-time drift validation. All feeds and their defects are synthetic."""

from collections.abc import Callable
from itertools import count

import pytest

from dealmill.cli import main
from dealmill.errors import FeedDriftError
from dealmill.plans.ingest import load_feeds
from dealmill.plans.load_gate import LoadGate, load_log
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.store import Part, StoredTable
from tests.support import make_df, values

VISITS_SCHEMA = "id bigint, page string"


def make_counts_only_table(
    row_count: int, *null_counts: int, schema: str = VISITS_SCHEMA
) -> dict[str, StoredTable]:
    """Build a table with row and null counts but no data files, so any attempt to read it fails."""
    return {
        "visits": StoredTable(
            schema, (Part("nowhere", rows=row_count, nulls=null_counts),)
        )
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(tmp_path) -> Callable[..., str]:
    batch_ids = count()

    def write_feeds(**row_counts: int) -> str:
        batch_dir = tmp_path / f"delivery-{next(batch_ids)}"
        batch_dir.mkdir()
        for feed, row_count in row_counts.items():
            (batch_dir / f"{feed}.csv").write_text(
                "id,page\n" + "".join(f"{row_id},home\n" for row_id in range(row_count))
            )
        return str(batch_dir)

    return write_feeds


@pytest.mark.parametrize(
    "before, after, drifts",
    [
        (make_counts_only_table(1000, 0, 50), make_counts_only_table(800, 0, 120), {}),
        (
            make_counts_only_table(1000, 0, 50),
            make_counts_only_table(800, 0, 121),
            {"visits.page": "nulls_rose"},
        ),
        (
            make_counts_only_table(1000, 0, 0),
            make_counts_only_table(799, 0, 0),
            {"visits": "rows_lost"},
        ),
        (
            make_counts_only_table(1000, 0, 0),
            make_counts_only_table(0, 0, 0),
            {"visits": "rows_lost"},
        ),
        (make_counts_only_table(1000, 0, 0), make_counts_only_table(1900, 0, 0), {}),
        (
            make_counts_only_table(1000, 0, 0),
            make_counts_only_table(1901, 0, 0),
            {"visits": "rows_multiplied"},
        ),
        (make_counts_only_table(99, 0, 0), make_counts_only_table(1, 0, 1), {}),
        (
            make_counts_only_table(9, 0, 0),
            make_counts_only_table(9, 0, schema="id bigint"),
            {"visits.page": "column_lost"},
        ),
        (
            make_counts_only_table(9, 0, 0),
            make_counts_only_table(9, 0, 0, schema="page string, id double"),
            {"visits.id": "type_changed"},
        ),
        (
            make_counts_only_table(9, 0, 9),
            make_counts_only_table(
                9, 0, 0, 9, schema="id bigint, page date, added string"
            ),
            {},
        ),
    ],
)
def test_detects_drift_from_metadata_only(warehouse, before, after, drifts):
    warehouse.raw.publish(before)
    if drifts:
        with pytest.raises(FeedDriftError) as exc_info:
            LoadGate().admit(warehouse, after)
        assert exc_info.value.drifts == drifts
    else:
        LoadGate().admit(warehouse, after)
    assert set(values(load_log(warehouse), "verdict")) == {
        "refused" if drifts else "admitted"
    }


def test_drift_in_one_feed_rejects_entire_load(spark, warehouse, deliver):
    warehouse.store_raw(
        {
            "visits": make_df(
                spark, VISITS_SCHEMA, [(row_id, "home") for row_id in range(200)]
            )
        }
    )
    schemas = {"visits": VISITS_SCHEMA, "clicks": VISITS_SCHEMA}
    with pytest.raises(FeedDriftError, match=r"visits \(rows_lost\)"):
        load_feeds(warehouse, deliver(visits=100, clicks=5), schemas, gate=LoadGate())
    assert {name: df.count() for name, df in warehouse.raw.latest().items()} == {
        "visits": 200
    }

    load_feeds(warehouse, deliver(visits=210, clicks=5), schemas, gate=LoadGate())
    assert {name: df.count() for name, df in warehouse.raw.latest().items()} == {
        "visits": 210,
        "clicks": 5,
    }
    log_df = load_log(warehouse).filter("column_name = 'id'")
    assert values(
        log_df, "load_number", "verdict", "feed", "rows_before", "row_count", "drift"
    ) == [
        (1, "refused", "clicks", None, 5, None),
        (1, "refused", "visits", 200, 100, "rows_lost"),
        (2, "admitted", "clicks", None, 5, None),
        (2, "admitted", "visits", 200, 210, None),
    ]


def test_cli_load_fails_on_drift_only_with_gate_flag(
    spark, warehouse, deliver, tmp_path
):
    def load(row_count: int, *options: str) -> int:
        path_args = (
            "--feeds",
            deliver(visits=row_count),
            "--warehouse",
            warehouse.folder.location,
        )
        return main(["load", *path_args, "--only", "visits", *options])

    assert [load(200, "--gate"), load(10, "--gate"), load(10)] == [0, 1, 0]
    assert (
        main(
            [
                "load-log",
                "--warehouse",
                warehouse.folder.location,
                "--out",
                f"{tmp_path}/log",
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/log"), "drift") == [
        None,
        None,
        "rows_lost",
        "rows_lost",
    ]
