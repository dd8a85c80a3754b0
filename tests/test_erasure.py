"""Tests for personal data erasure. All people and addresses are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq

from dealmill.models.reps import ROSTER_SCHEMA
from dealmill.plain_sql import statement
from dealmill.plans.catalog import publish_mart_folders
from dealmill.plans.erasure import (
    erase,
    apply_erasure_requests,
    get_unsubscribed_emails,
)
from dealmill.plans.indexing import publish_search_indexes
from dealmill.plans.refresh import refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.audit import table_sizes
from dealmill.sources.feeds import parquet_feeds
from tests.rows import events, touch
from tests.support import assert_matches_sql, make_df, make_snapshot, values


def test_row_counts_after_erasure_match_reference_sql(spark, on_each_dataset):
    def check_row_counts(data_dir: str) -> None:
        raw_feeds = parquet_feeds(spark, data_dir)
        row_counts_df = table_sizes(
            apply_erasure_requests(raw_feeds, get_unsubscribed_emails(raw_feeds))
        ).select("table_name", "row_count")
        assert_matches_sql(
            row_counts_df, statement("rows_without_unsubscribers"), data_dir
        )

    on_each_dataset(check_row_counts)


def test_erased_data_remains_only_in_directories_pending_retention_cleanup(
    spark, tmp_path
):
    emails = [
        " Zoë@a.example ",
        "stays@a.example",
        "nobody@nowhere.invalid",
        "no address",
        None,
    ]
    users = [
        (0, "ZOË@a.example"),
        (0, "zoë2@a.example"),
        (None, "zoë@a.example"),
        (None, "x@a.example"),
        (1, None),
    ]
    raw_feeds = make_snapshot(
        spark,
        accounts=[{"account_id": 1}],
        contacts=[
            {"contact_id": n, "account_id": 1, "email": email}
            for n, email in enumerate(emails)
        ],
        contact_roles=[
            {"contact_role_id": 1, "contact_id": n, "opp_id": 1}
            for n in (0, 0, 1, None)
        ],
        leads=[
            {"lead_id": 4 - n, "email": email, "company": "A"}
            for n, email in enumerate(emails)
        ],
        lead_activities=[touch(n, n, None, 1) for n in range(5)],
        product_users=[
            {"product_user_id": n, "account_id": 1, "email": email}
            for n, email in users
        ],
        product_events=events(1, 1, 6, users=2) + events(1, 9, 2, users=2),
    ).raw
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store_raw(raw_feeds)
    refresh(
        warehouse,
        datetime(2024, 7, 1),
        blocking=(),
        roster=make_df(spark, ROSTER_SCHEMA, [(1, "First Rep")]),
    )
    publish_mart_folders(warehouse)
    publish_search_indexes(warehouse)

    requests_df = make_df(
        spark,
        "email string",
        [(email,) for email in ("zoë@A.example\t", *emails[2:], emails[0])],
    )
    report = values(erase(warehouse, requests_df))
    assert len(report) == 18 and [
        row[1:] for row in report if row[2] != row[3] or row[4]
    ] == [
        ("fct_funnel", 5, 4, 4),
        ("fct_product_usage", 1, 1, 3),
        ("contact_roles", 4, 2, None),
        ("contacts", 5, 4, None),
        ("lead_activities", 5, 4, None),
        ("leads", 5, 4, None),
        ("product_events", 8, 4, None),
        ("product_users", 5, 2, None),
    ]
    assert values(warehouse.marts.latest()["dim_reps"], "rep_name") == ["First Rep"]

    unused_dirs = tuple(uri.removeprefix("file:") for uri in warehouse.unused_folders())
    contents_by_file = {
        str(file): str(pq.read_table(file).to_pylist())
        for file in tmp_path.rglob("*.parquet")
    }
    files_with_subject = [
        file for file, content in contents_by_file.items() if "zoë" in content.lower()
    ]
    assert len(files_with_subject) >= 6 and all(
        file.startswith(unused_dirs) for file in files_with_subject
    )
    rerun_feeds = apply_erasure_requests(warehouse.raw.latest(), requests_df)
    assert set(values(table_sizes(rerun_feeds), "table_name", "row_count")) < {
        (row[1], row[3]) for row in report
    }
