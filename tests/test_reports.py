import pytest

from dealmill.reports import adoption, forecast, marketing, outcomes, overview, queries
from tests.rows import events, make_open_deal
from tests.support import make_df, name_of, list_queries, make_snapshot, values


@pytest.mark.parametrize("query", list_queries(queries), ids=name_of)
def test_report_matches_reference_sql_in_order(check_against_sql, query):
    check_against_sql(query, ordered=query is not queries.call_insights)


def test_null_amount_is_zero_in_mart_but_null_in_report(spark):
    snapshot = make_snapshot(
        spark,
        accounts=[{"account_id": 1}],
        opportunities=[make_open_deal(1, amount=None)],
    )
    assert values(snapshot.dim_accounts, "open_amount") == [0]
    assert values(
        overview.segment_deals(snapshot.fct_opportunities), "open_amount", "closed_won"
    ) == [(None, 0)]
    assert values(
        outcomes.win_rate_segment(snapshot.fct_opportunities), "win_rate_pct"
    ) == [None]


def test_forecast_weights_can_be_overridden(spark):
    categories = ["Commit", "Best Case", "Pipeline", None]
    rows = [
        make_open_deal(i, amount=1000, forecast_category=category)
        for i, category in enumerate(categories)
    ]
    deals = make_snapshot(spark, opportunities=rows).timed_deals
    assert [row.weighted for row in forecast.weighted_forecast(deals).collect()] == [
        900,
        500,
        200,
        0,
    ]
    assert [
        row.weighted
        for row in forecast.weighted_forecast(deals, {"Pipeline": 0.07}).collect()
    ] == [70, 0, 0, 0]


@pytest.mark.parametrize(
    "segment, k, expected",
    [
        ("%", 2, [3, 2]),
        ("S_B", 9, [1]),
        ("%M%", 9, [2, 1]),
        ("smb", 9, []),
        ("Mid", 9, []),
        ("\\", 9, []),
    ],
)
def test_filtered_deals_applies_segment_pattern_and_limit(spark, segment, k, expected):
    snapshot = make_snapshot(
        spark,
        accounts=[
            {"account_id": 1, "employee_count": 5},
            {"account_id": 2, "employee_count": 500},
        ],
        opportunities=[make_open_deal(i, account_id=i, amount=i) for i in (1, 2, 3)],
    )
    assert [
        row.opp_id
        for row in outcomes.filtered_deals(
            snapshot.fct_opportunities, segment, k
        ).collect()
    ] == expected


def test_highest_engagement_bucket_starts_at_16_activities(spark):
    funnel = make_df(
        spark,
        "total_activities bigint, reached_opportunity boolean",
        [(15, True), (16, False)],
    )
    buckets = marketing.engagement_vs_conversion(funnel)
    assert values(buckets, "engagement_bucket", "converted") == [
        ("15+ activities", 0),
        ("8-15 activities", 1),
    ]


def test_top_accounts_returns_alphabetically_last_tier(spark):
    rows = events(1, 1, 1) + events(1, 2, 100, features=5)
    snapshot = make_snapshot(
        spark, accounts=[{"account_id": 1, "name": "A"}], product_events=rows
    )
    assert values(
        adoption.top_accounts(snapshot.fct_product_usage), "latest_tier", "total_events"
    ) == [("Rare", 101)]
