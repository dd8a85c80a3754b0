from datetime import date

import pytest

from dealmill.errors import RecordTooLargeError
from dealmill.models.snapshot import Snapshot
from dealmill.outreach import context, queries
from dealmill.outreach.drafts import Templates, draft
from dealmill.plain_sql import statement
from dealmill.sources.scratch import pin
from tests.rows import (
    make_call,
    make_deal,
    events,
    lost_deal,
    make_open_deal,
    make_tracker,
    won_deal,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    name_of,
    list_queries,
    run_sql,
    make_snapshot,
    values,
)

CONTEXT_QUERIES = [
    query for query in list_queries(queries) if "context" in name_of(query)
]


@pytest.mark.parametrize(
    "query", [*CONTEXT_QUERIES, queries.search_briefings], ids=name_of
)
def test_context_query_matches_reference_sql(check_against_sql, query):
    check_against_sql(query)


def test_drafts_include_account_facts_and_searches_return_matching_draft(
    spark, on_each_dataset
):
    def check_dataset(data_dir: str) -> None:
        drafts = pin(queries.draft_emails(spark, data_dir))
        assert_matches_sql(
            drafts.drop("email_text"), statement("draft_choices"), data_dir
        )
        for row in drafts.filter("status = 'drafted'").collect():
            assert all(
                fact in row.email_text
                for fact in row.opening_facts.split("|")
                if fact != "unknown"
            )

        outreach_df = pin(queries.outreach_batch(spark, data_dir))
        assert_matches_sql(
            outreach_df.drop("email_text"), statement("outreach_choices"), data_dir
        )
        emails = dict(values(drafts, "account_id", "email_text"))
        for row in outreach_df.collect():
            expected = {
                "drafted": emails.get(row.account_id),
                "no_context": Templates.no_information,
                "no_match": None,
            }
            assert row.email_text == expected[row.status]

    on_each_dataset(check_dataset)


def test_briefings_and_pages_contain_all_entries_in_order(spark, datasets):
    marts = Snapshot.from_folder(spark, datasets["awkward"]).marts()
    records = context.briefings(marts).orderBy("account_id").collect()
    pages = (
        context.paginate_briefings(marts, entries_per_page=7)
        .orderBy("account_id", "page")
        .collect()
    )
    assert max(page.page for page in pages) > 5
    for name in ("deals", "calls", "leads"):
        assert all(len(page[name]) <= 7 for page in pages)
        expected = run_sql(
            statement(f"context_{name}") + " ORDER BY account_id, position",
            datasets["awkward"],
        )
        for rows in (records, pages):
            entries = [(row.account_id, *entry) for row in rows for entry in row[name]]
            assert entries == [tuple(row.values()) for row in expected.to_pylist()]


def test_large_account_returns_one_record_or_raises_above_max_entries(spark):
    calls = [make_call(call_id, opp_id=1) for call_id in range(10_001)]
    marts = make_snapshot(
        spark, accounts=[{"account_id": 1}], opportunities=[make_deal(1)], calls=calls
    ).marts()
    (record,) = context.briefings(marts).collect()
    assert (record.call_count, len(record.calls), len(record.deals)) == (
        10_001,
        10_001,
        1,
    )
    with pytest.raises(RecordTooLargeError, match="account 1 has 10002 entries"):
        context.briefings(marts, max_entries=10_001)


def test_briefings_include_only_requested_accounts_that_exist(spark):
    marts = make_snapshot(
        spark,
        accounts=[{"account_id": 1}, {"account_id": 2}],
        opportunities=[make_deal(1)],
    ).marts()
    (record,) = context.briefings(
        marts, make_df(spark, "account_id bigint", [(2,), (2,), (9,), (None,)])
    ).collect()
    assert (record.account_id, record.deals, record.calls, record.leads) == (
        2,
        [],
        [],
        [],
    )


def test_draft_selects_and_renders_each_opening_and_reason_template(spark):
    snapshot = make_snapshot(
        spark,
        accounts=[
            {"account_id": i, "name": name} for i, name in enumerate(["", *"ABCDEF"])
        ],
        opportunities=[
            make_open_deal(1, account_id=1, amount=12345, next_step="Send {amount}"),
            won_deal(9, account_id=1, close_date=date(2024, 12, 1)),
            lost_deal(2, account_id=2, next_step=""),
            make_open_deal(3, account_id=3, stage=None, amount=5),
        ],
        calls=[make_call(1, opp_id=2), make_call(2, opp_id=3)],
        call_trackers=[
            make_tracker(1, 1, "Buying Signal"),
            make_tracker(2, 2, "Objection"),
        ],
        product_events=events(4, 1, 6) + events(4, 2, 6, users=2),
        leads=[{"lead_id": 1, "converted_account_id": 5, "email": "made.up@e.example"}],
    )
    templates = Templates(
        deal_opening="{name}: {stage}, {amount}",
        usage_opening="{tier} with {active_users}",
        lead_opening="{lead_email} via {campaign}",
        account_opening="in {industry}",
        next_step_reason="next: {next_step}",
        interest_reason="interest",
        concern_reason="concern",
        trend_reason="trend",
        general_reason="general",
        fallbacks={"campaign": "us"},
    )
    unnamed_row, *drafts = (
        draft(context.account_highlights(snapshot.marts()), templates)
        .orderBy("account_id")
        .collect()
    )
    assert tuple(unnamed_row) == (
        0,
        "no_context",
        None,
        None,
        None,
        templates.no_information,
    )
    assert all(len(row.email_text.split("\n\n")) == 6 for row in drafts)
    assert [
        (row.opening_rule, row.reason_rule, *row.email_text.split("\n\n")[2:4])
        for row in drafts
    ] == [
        (1, 1, "A: Discovery, $12,345", "next: Send {amount}"),
        (1, 2, "B: Closed Lost, unknown", "interest"),
        (1, 3, "C: unknown, $5", "concern"),
        (2, 4, "Occasional with 2", "trend"),
        (3, 5, "made.up@e.example via us", "general"),
        (4, 5, "in unknown", "general"),
    ]
