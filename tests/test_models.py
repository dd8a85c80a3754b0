from datetime import date, datetime, timedelta

import pytest

from dealmill.functions.dates import AS_OF_ENV_VAR
from dealmill.models import collaboration, queries
from dealmill.models.reps import ROSTER_SCHEMA
from dealmill.models.snapshot import Snapshot
from dealmill.plain_sql import statement
from tests.rows import (
    make_call,
    make_deal,
    events,
    lost_deal,
    make_open_deal,
    touch,
    make_tracker,
    won_deal,
)
from tests.support import (
    AS_OF,
    assert_matches_sql,
    make_df,
    name_of,
    list_queries,
    make_snapshot,
    values,
)


@pytest.mark.parametrize("query", list_queries(queries), ids=name_of)
def test_model_matches_reference_sql(check_against_sql, query):
    check_against_sql(query)


def test_earlier_as_of_shifts_cutoffs_and_ages(spark, datasets):
    as_of = datetime(2023, 6, 30, 12)
    dataset_dir = datasets["tiny"]
    assert_matches_sql(
        queries.fct_opportunities(spark, dataset_dir, as_of),
        statement("fct_opportunities", as_of),
        dataset_dir,
    )


def test_as_of_defaults_to_current_time(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    calls = [
        make_call(days, call_date=datetime.now() + timedelta(days)) for days in (-1, 1)
    ]
    make_snapshot(spark, calls=calls).raw["calls"].write.parquet(
        f"{tmp_path}/calls.parquet"
    )
    assert values(queries.stg_calls(spark, str(tmp_path)), "call_id") == [-1]


def test_segments_use_absolute_employee_count(spark):
    employee_counts = [200, 201, 2000, 2001, -50, None]
    accounts = [
        {"account_id": account_id, "employee_count": count}
        for account_id, count in enumerate(employee_counts)
    ]
    segments = values(
        make_snapshot(spark, accounts=accounts).dim_accounts, "account_id", "segment"
    )
    assert segments == list(
        enumerate(
            ["SMB", "Mid-Market", "Mid-Market", "Enterprise", "SMB", "Enterprise"]
        )
    )


def test_explicit_roster_overrides_account_owners(spark):
    raw = make_snapshot(
        spark, opportunities=[make_open_deal(1, owner_id=1), won_deal(2, owner_id=3)]
    ).raw
    roster_df = make_df(spark, ROSTER_SCHEMA, [(1, "Busy"), (2, "Idle")])
    reps_df = Snapshot(raw, AS_OF, roster_df).dim_reps
    assert values(reps_df, "rep_name", "total_opportunities", "win_rate") == [
        ("Busy", 1, 0.0),
        ("Idle", 0, 0.0),
    ]


def test_win_rate_rounds_half_up(spark):
    deals = [
        (won_deal if opp_id < 201 else lost_deal)(opp_id, owner_id=1)
        for opp_id in range(400)
    ]
    snapshot = make_snapshot(
        spark, accounts=[{"account_id": 1, "owner_id": 1}], opportunities=deals
    )
    assert values(snapshot.dim_reps, "win_rate") == [0.503]


def test_child_table_joins_do_not_fan_out_deals(spark):
    snapshot = make_snapshot(
        spark,
        opportunities=[make_deal(1)],
        calls=[
            make_call(1, opp_id=1),
            make_call(2, opp_id=1),
            make_call(3, opp_id=1, call_date=datetime(2030, 1, 1)),
        ],
        call_trackers=[
            make_tracker(1, 1, "Budget", 2),
            make_tracker(2, 2, "Discount", -3),
            make_tracker(3, 3, "Pricing", 50),
        ],
        leads=[
            {"lead_id": 1, "converted_opp_id": 1, "source": "Webinar"},
            {"lead_id": 2, "converted_opp_id": 1, "source": "Event"},
        ],
    )
    columns = (
        "total_calls",
        "pricing_mentions",
        "attributed_lead_id",
        "attributed_lead_source",
        "cycle_days",
    )
    assert values(snapshot.fct_opportunities, *columns) == [(2, 5, 1, "Event", 366)]


def test_call_is_retained_when_its_deal_is_filtered_out(spark):
    snapshot = make_snapshot(
        spark,
        opportunities=[make_deal(1, close_date=None)],
        calls=[make_call(1, opp_id=1)],
    )
    assert values(snapshot.fct_calls, "opp_id", "account_id", "total_mentions") == [
        (1, None, 0)
    ]


def test_first_touch_skips_null_and_unknown_campaigns(spark):
    snapshot = make_snapshot(
        spark,
        leads=[{"lead_id": 1}],
        campaigns=[{"campaign_id": 5}, {"campaign_id": 6}],
        lead_activities=[
            touch(1, 1, None, 1),
            touch(2, 1, 99, 2),
            touch(4, 1, 5, 3),
            touch(3, 1, 6, 3),
        ],
    )
    assert values(
        snapshot.fct_funnel,
        "first_campaign_id",
        "campaigns_touched",
        "total_activities",
    ) == [(6, 3, 4)]


def test_first_touch_is_deterministic_with_duplicate_activity_ids(spark):
    snapshot = make_snapshot(
        spark,
        leads=[{"lead_id": 1}],
        campaigns=[{"campaign_id": campaign_id} for campaign_id in (5, 6, 7)],
        lead_activities=[touch(1, 1, campaign_id, 1) for campaign_id in (6, 5, 7)],
    )
    assert values(snapshot.fct_funnel, "first_campaign_id") == [5]


def test_usage_trend_skips_inactive_months_and_groups_null_accounts(spark):
    usage_df = make_snapshot(
        spark, product_events=events(None, 1, 10) + events(None, 3, 15)
    ).fct_product_usage
    assert values(usage_df, "usage_month", "prev_month_events", "usage_trend_pct") == [
        (date(2024, 1, 1), None, None),
        (date(2024, 3, 1), 10, 0.5),
    ]


def test_engagement_tier_boundaries(spark):
    rows = (
        events(1, 1, 100, 5)
        + events(2, 1, 100, 4)
        + events(3, 1, 29, 5)
        + events(4, 1, 4)
    )
    tiers = values(
        make_snapshot(spark, product_events=rows).fct_product_usage,
        "account_id",
        "engagement_tier",
    )
    assert tiers == [(1, "Power User"), (2, "Regular"), (3, "Occasional"), (4, "Rare")]


def test_bi_usage_is_aggregated_by_user_workbook_and_month(spark):
    schema = """event_id bigint, bi_user_id bigint, user_name string, user_role string, user_team string,
        workbook_id bigint, action string, duration_seconds bigint, queries_run bigint, event_time timestamp_ntz"""
    visits = [(1, "view", -1), (1, "view", 2), (1, "export", None), (2, None, None)]
    usage_rows = [
        (
            event_id,
            7,
            None,
            None,
            None,
            workbook_id,
            action,
            seconds,
            None,
            datetime(2024, 5, 9),
        )
        for event_id, (workbook_id, action, seconds) in enumerate(visits)
    ]
    workbooks_df = make_df(
        spark,
        "workbook_id bigint, name string, category string, type string",
        [(1, "Sales", "", "")],
    )
    fact_df = collaboration.fct_bi_usage(
        collaboration.clean_bi_usage(make_df(spark, schema, usage_rows), AS_OF),
        collaboration.clean_bi_workbooks(workbooks_df),
    )
    columns = (
        "workbook_name",
        "views",
        "total_duration_minutes",
        "avg_duration_seconds",
        "engagement_tier",
    )
    assert values(fact_df, *columns) == [
        (None, 0, 0.0, 0.0, "Rare"),
        ("Sales", 2, 0.1, 1.5, "Occasional"),
    ]
