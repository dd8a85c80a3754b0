"""Test small datasets against hand-calculated results. All names and email addresses are fictional."""

from datetime import date, datetime, timedelta

import pytest

from dealmill.insights.attribution import campaign_return
from dealmill.insights.backtest import forecast_backtest
from dealmill.insights.health import account_health
from dealmill.insights.retention import retention_cohorts, seat_usage
from dealmill.insights.routing import route_leads
from dealmill.models.deal_history import fct_deal_snapshots
from dealmill.models.people import dim_people
from dealmill.outreach.batch import publish_search_briefings, summarize_search_briefings
from dealmill.plans.dashboards import PAGES
from dealmill.search.resolution import prepare_snapshot
from dealmill.sources.scratch import pin
from dealmill.sources.store import open_store
from tests.rows import (
    make_call,
    events,
    lost_deal,
    make_open_deal,
    touch,
    make_tracker,
    won_deal,
)
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_df,
    name_of,
    make_snapshot,
    values,
)

JAN, FEB, MAR, APR, JUL = (date(2024, month, 1) for month in (1, 2, 3, 4, 7))
REPORTS = {report: inputs for page in PAGES.values() for report, inputs in page.items()}

# Every deal is created on 1 January and closes on 1 March, 60 days later. Open deals are 366 days old at the snapshot.
EXPECTED = {
    "deal_summary": [(5, 2, 2, 1000, 400, 200.0, 60.0)],
    "stage_distribution": [("Discovery", 1, 1000), ("Proposal", 1, None)],
    "monthly_deals": [(JAN, 1000, 400, 5)],
    "segment_deals": [("SMB", 4, 1000, 400, 200.0), ("Enterprise", 1, None, 0, None)],
    "region_deals": [("West", 4, 1000, 400)],
    "win_loss": [
        ("Open", 2, 1000, 1000.0, 366.0, 0.0),
        ("Won", 2, 400, 200.0, 60.0, 1.0),
        ("Lost", 1, 50, 50.0, 60.0, 0.0),
    ],
    "win_rate_segment": [("SMB", 2, 1, 3, 2 / 3), ("Enterprise", 0, 0, 0, None)],
    "loss_reasons": [("Price", 1, 50, 50.0)],
    "competitor_analysis": [("Rival", 2, 1, 1, 0.5, 2.0)],
    "call_insights": [
        ("Won", 1.0, 15.0, 0.5, 4.0, 0.5, 2.0, 0.0, 0.0),
        ("Lost", 0.0, 0.0, None, None, 0.0, 0.0, 0.0, 0.0),
    ],
    "stage_conversion": [("Discovery", 2, 1, 0.5)],
    "forecast_summary": [
        ("Closed", 1, 100, 100.0),
        ("Commit", 1, 1000, 1000.0),
        ("Pipeline", 1, None, None),
    ],
    "weighted_forecast": [("Commit", 1000, 900.0), ("Pipeline", None, None)],
    "quarterly_trends": [(JAN, 400, 1000, 50, 2)],
    "source_win_rate": [("Web", 2, 1, 100, 0.5, 60.0)],
    "velocity_by_segment": [("SMB", 60.0, 60.0, 200.0)],
    "funnel_summary": [(4, 3, 2, 3, 2, 0.75, 2 / 3, 1.5, 2 / 3)],
    "conversion_rates": [
        ("Lead → MQL", 75.0),
        ("MQL → SQL", 66.7),
        ("SQL → Opp", 150.0),
        ("Opp → Won", 66.7),
    ],
    "source_performance": [("Web", 3, 3, 2, 2, 200, 2 / 3)],
    "channel_roi": [("Email", 2, 1, 100, 0.5)],
    "monthly_leads": [(JAN, 1, 1, 0), (None, 3, 2, 3)],
    "engagement_vs_conversion": [
        ("0 activities", 2, 2, 1.0),
        ("1-3 activities", 2, 1, 0.5),
    ],
    "campaign_type_perf": [("Nurture", 2, 2, 1, 100)],
    "usage_overview": [(2, 47, 5, 15.7, 1.7, 1.3)],
    "monthly_usage": [(JAN, 2, 4, 41), (FEB, 1, 1, 6)],
    "segment_usage": [
        ("SMB", 1, 23.0, 2.0, 1.5, 6, 0),
        ("Enterprise", 1, 1.0, 1.0, 1.0, 0, 0),
    ],
    "engagement_tiers": [
        ("Regular", 1, 40.0, 3.0, 2.0),
        ("Occasional", 1, 6.0, 1.0, 1.0),
        ("Rare", 1, 1.0, 1.0, 1.0),
    ],
    "usage_vs_arr": [
        ("SMB", "Occasional", 1, 900.0, 6.0),
        ("SMB", "Regular", 1, 900.0, 40.0),
    ],
    "top_accounts": [("Small", "SMB", 900, 46, 3, 2.0, "Regular")],
}


def make_stage_entry(
    stage_history_id: int, opp_id: int, stage: str, entered_at: datetime | None = None
) -> dict:
    return {
        "stage_history_id": stage_history_id,
        "opp_id": opp_id,
        "stage": stage,
        "entered_at": entered_at,
    }


@pytest.fixture(scope="module")
def extracts(spark) -> dict:
    completed_call = {
        "disposition": "Completed",
        "duration_minutes": 30,
        "talk_ratio_rep": 0.5,
        "question_count": 4,
    }
    api_events = [{**row, "feature": "API"} for row in events(1, 2, 6)]
    snapshot = make_snapshot(
        spark,
        accounts=[
            {
                "account_id": 1,
                "name": "Small",
                "employee_count": 10,
                "region": "West",
                "arr": 900,
            }
        ],
        opportunities=[
            won_deal(
                1,
                amount=100,
                competitor="Rival",
                lead_source="Web",
                forecast_category="Closed",
            ),
            won_deal(2, amount=-300),
            lost_deal(
                3, amount=50, competitor="Rival", lead_source="Web", loss_reason="Price"
            ),
            make_open_deal(4, amount=1000, forecast_category="Commit"),
            make_open_deal(
                5, account_id=2, stage="Proposal", forecast_category="Pipeline"
            ),
        ],
        stage_history=[
            *[make_stage_entry(1, 1, "Discovery")] * 2,
            make_stage_entry(3, 3, "Discovery"),
            make_stage_entry(4, 3, "Closed Won"),
        ],
        calls=[
            make_call(1, opp_id=1, **completed_call),
            make_call(2, opp_id=1, duration_minutes=99, next_steps_mentioned=True),
        ],
        call_trackers=[make_tracker(1, 1, "Competitor", 4)],
        leads=[
            {
                "lead_id": 1,
                "source": "Web",
                "status": "Converted",
                "converted_opp_id": 1,
            },
            {"lead_id": 2, "source": "Web", "status": "SQL", "converted_opp_id": 1},
            {
                "lead_id": 3,
                "source": "Web",
                "status": "MQL",
                "created_at": datetime(2024, 1, 31, 23),
            },
            {"lead_id": 4, "status": "New", "converted_opp_id": 3},
        ],
        campaigns=[{"campaign_id": 1, "channel": "Email", "type": "Nurture"}],
        lead_activities=[touch(1, 1, 1, 1), touch(2, 3, 1, 1)],
        product_events=[*events(1, 1, 40, 2, 3), *api_events, *events(2, 1, 1)],
    )
    tables = {**snapshot.staging(), **snapshot.marts()}
    return {name: pin(tables[name]) for name in set().union(*REPORTS.values())}


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if name_of(report) in EXPECTED], ids=name_of
)
def test_report_matches_expected_rows(extracts, report):
    assert_same_rows(
        values(report(*(extracts[name] for name in REPORTS[report]))),
        EXPECTED[name_of(report)],
    )


def test_campaign_return_splits_shared_deal_across_campaigns(spark):
    snapshot = make_snapshot(
        spark,
        opportunities=[won_deal(1, amount=900)],
        leads=[{"lead_id": lead_id, "converted_opp_id": 1} for lead_id in (1, 2, 3, 4)]
        + [{"lead_id": 5}],
        campaigns=[
            {"campaign_id": 1, "cost": 200},
            {"campaign_id": 2, "cost": 0},
            {"campaign_id": 3, "cost": 50},
        ],
        lead_activities=[
            touch(1, 1, 1, 1),
            touch(2, 2, 1, 1),
            touch(3, 3, 2, 1),
            touch(4, 3, 3, 2),
            touch(5, 5, 2, 1),
        ],
    )
    assert values(
        campaign_return(snapshot.staged("campaigns"), snapshot.fct_funnel).drop(
            "channel"
        )
    ) == [
        (1, 200, 2, 2, 600.0, 100.0, 2.0),
        (2, 0, 2, 1, 300.0, 0.0, None),
        (3, 50, 0, 0, 0.0, None, -1.0),
    ]


def test_account_health_classifies_paying_accounts_into_five_usage_states(spark):
    event_counts = {1: (0, 0), 2: (4, 0), 3: (4, 3), 4: (0, 2), 5: (2, 2), 6: (1, 9)}
    event_rows = [
        row
        for n, counts in event_counts.items()
        for pair in zip((9, 10), counts)
        for row in events(n, *pair)
    ]
    accounts = [
        {"account_id": account_id, "arr": 0 if account_id == 6 else 10}
        for account_id in event_counts
    ]
    snapshot = make_snapshot(
        spark, accounts=accounts, product_events=event_rows + events(1, 6, 5)
    )
    health_df = account_health(
        snapshot.dim_accounts, snapshot.monthly_usage, snapshot.fct_calls, AS_OF
    )
    assert values(health_df, "account_id", "usage_change", "usage_state") == [
        (1, None, "inactive"),
        (2, -1.0, "silent"),
        (3, -0.25, "declining"),
        (4, None, "growing"),
        (5, 0.0, "steady"),
    ]


def test_reactivated_account_stays_in_original_cohort(spark):
    account_months = [(1, 1), (1, 2), (2, 1), (2, 4), (3, 2), (None, 1)]
    usage_df = make_snapshot(
        spark,
        product_events=[row for pair in account_months for row in events(*pair, 2)],
    ).monthly_usage
    assert values(retention_cohorts(usage_df)) == [
        (JAN, 0, 2, 2, 1.0),
        (JAN, 1, 1, 2, 0.5),
        (JAN, 3, 1, 2, 0.5),
        (FEB, 0, 1, 1, 1.0),
    ]


def test_seat_last_used_exactly_90_days_ago_is_idle(spark):
    last_uses = enumerate(
        AS_OF - timedelta(days=90, seconds=seconds) for seconds in (0, -1)
    )
    snapshot = make_snapshot(
        spark,
        product_users=[
            {"product_user_id": n, "account_id": 1, "is_active": n < 3}
            for n in range(4)
        ],
        product_events=[
            {"event_id": n, "product_user_id": n, "event_timestamp": time}
            for n, time in last_uses
        ],
    )
    seats_df = seat_usage(
        snapshot.staged("product_users"), snapshot.staged("product_events"), AS_OF
    )
    assert values(seats_df) == [(1, 4, 3, 1, 2, 0.25)]


def test_deal_snapshots_use_latest_stage_before_snapshot_date(spark):
    history = [
        make_stage_entry(1, 1, "Discovery", datetime(2024, 2, 1)),
        make_stage_entry(2, 1, "Proposal", datetime(2024, 3, 30, 9)),
        make_stage_entry(3, 1, "Qualification", datetime(2024, 3, 30, 9)),
        make_stage_entry(4, 1, "Closed Won", datetime(2024, 3, 31)),
    ]
    deals = [
        won_deal(1, close_date=APR),
        make_open_deal(
            2, created_date=date(2024, 12, 31), close_date=date(2024, 12, 31)
        ),
    ]
    snapshot = make_snapshot(spark, opportunities=deals, stage_history=history)
    result_df = fct_deal_snapshots(
        snapshot.placed_deals, snapshot.staged("stage_history"), AS_OF
    )
    assert values(
        result_df, "opp_id", "snapshot_date", "stage", "days_in_stage", "age_days"
    ) == [
        (1, FEB, None, None, 31),
        (1, MAR, "Discovery", 29, 60),
        (1, APR, "Qualification", 2, 91),
        (2, date(2025, 1, 1), None, None, 1),
    ]


def test_forecast_backtest_uses_only_prior_quarters(spark):
    closings = {1: (date(2024, 6, 30), 10), 2: (JUL, 30), 3: (JUL, None)}
    deals = [
        won_deal(opp_id, close_date=close_date, amount=amount)
        for opp_id, (close_date, amount) in closings.items()
    ]
    snapshot = make_snapshot(
        spark, opportunities=[*deals, lost_deal(4, close_date=JUL, amount=30)]
    )
    assert values(
        forecast_backtest(
            snapshot.staged("opportunities"), snapshot.staged("stage_history"), AS_OF
        )
    ) == [
        (APR, None, 4, 70, 1, 10, 0, None, None, None),
        (JUL, None, 3, 60, 2, 30, 4, 0.25, 15.0, 0.5),
    ]


def test_dim_people_deduplicates_by_email_unless_ignored(spark):
    snapshot = make_snapshot(
        spark,
        contacts=[
            {"contact_id": n, "account_id": 10 * n, "email": "Kim@a.example "}
            for n in (2, 1)
        ],
        contact_roles=[
            {"contact_role_id": n, "contact_id": n, "opp_id": 7} for n in (1, 2)
        ],
        leads=[
            {"lead_id": n, "email": email}
            for n, email in enumerate(["kim@a.example", "none@x", "none@x"])
        ],
        lead_activities=[touch(1, 0, None, 5)] * 2,
        product_users=[{"product_user_id": 0, "account_id": 3}],
        product_events=events(3, 2, 3),
    )
    assert values(dim_people(snapshot.staging(), ["None@x"])) == [
        ("kim@a.example", 10, 2, 1, 0, 1, 2, 0, datetime(2024, 1, 5)),
        ("lead:1", None, 0, 1, 0, 0, 0, 0, None),
        ("lead:2", None, 0, 1, 0, 0, 0, 0, None),
        ("user:0", 3, 0, 0, 1, 0, 0, 3, datetime(2024, 2, 15)),
    ]


def test_route_leads_tries_email_then_domain_then_company_and_requires_unique_match(
    spark,
):
    emails = [(1, "a@one.example"), (1, "b@one.example"), (2, "b@one.example")]
    emails += [(1, "c@mail.example"), (2, "d@mail.example")]
    lead_inputs = [
        (" A@one.example", "Two"),
        ("b@one.example", "Two"),
        ("z@one.example", "Two"),
        ("z@mail.example", "two "),
    ]
    leads = [
        {"lead_id": n, "email": email, "company": company}
        for n, (email, company) in enumerate([*lead_inputs, ("z@", "")])
    ]
    snapshot = make_snapshot(
        spark,
        accounts=[
            {"account_id": 1, "name": " ", "owner_id": 11},
            {"account_id": 2, "name": "Two", "owner_id": 22},
        ],
        contacts=[
            {"contact_id": n, "account_id": account, "email": email}
            for n, (account, email) in enumerate(emails)
        ],
        leads=[*leads, {"lead_id": 9, "company": "Two", "converted_account_id": 2}],
    )
    assert values(
        route_leads(
            *map(snapshot.staged, ("leads", "accounts", "contacts", "product_users"))
        )
    ) == [
        (0, "email", 1, 1, 11),
        (1, "email", 2, None, None),
        (2, "domain", 1, 1, 11),
        (3, "company", 1, 2, 22),
        (4, "none", 0, None, None),
    ]


def test_search_returns_matches_and_briefings_including_unknown_accounts(spark):
    snapshot = make_snapshot(
        spark,
        accounts=[{"account_id": 1, "name": "Apex"}],
        opportunities=[
            won_deal(7),
            make_open_deal(8),
            make_open_deal(9, account_id=404, name="Stray deal"),
        ],
        leads=[{"lead_id": 5, "company": "Nova"}],
    )
    searches_df = make_df(
        spark, "search_text string", [("APEX",), ("stray",), ("nova",), ("zz",)]
    )
    tables = publish_search_briefings(
        *prepare_snapshot(spark, snapshot, searches_df), open_store(spark)
    )
    columns = (
        "search_text",
        "account_id",
        "confidence",
        "matched_value",
        "has_summary",
        "deal_count",
        "top_opp_id",
    )
    assert values(summarize_search_briefings(tables), *columns) == [
        ("APEX", 1, 85, "Apex", True, 2, 8),
        ("nova", None, 75, "Nova", False, 0, None),
        ("stray", 404, 35, "Stray deal", False, 1, 9),
    ]
    assert values(tables["briefings"], "account_id", "deals.opp_id") == [
        (1, [8, 7]),
        (404, [9]),
    ]
