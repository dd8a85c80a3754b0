import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dealmill.search import queries
from dealmill.search.catalog import discover_columns, infer_search_role
from dealmill.search.matching import PreparedSearches, SearchableRecords
from dealmill.search.requests import classify
from dealmill.search.resolution import Resolver
from dealmill.sources.scratch import scratch_path, scratch_scope
from tests.support import (
    assert_same_frames,
    final_plan,
    make_df,
    name_of,
    list_queries,
    make_snapshot,
    values,
)


def make_searches_df(spark, *texts: str | None) -> DataFrame:
    return make_df(spark, "search_text string", [(text,) for text in texts])


@pytest.mark.parametrize("query", list_queries(queries), ids=name_of)
def test_search_step_matches_brute_force_sql(check_against_sql, query):
    check_against_sql(query)


def test_inputs_are_classified_after_trimming(spark):
    classified = classify(
        make_searches_df(spark, " 42\n", " 42\n", "-42", "4@2", "", "٤٢", "4 2", None)
    )
    assert values(classified, "search_value", "input_type", "requests") == [
        ("", "name", 1),
        ("-42", "name", 1),
        ("4 2", "name", 1),
        ("42", "id", 2),
        ("4@2", "email", 1),
        ("٤٢", "id", 1),
    ]


@pytest.mark.parametrize(
    "table, column, role",
    [
        ("fct_funnel", "email_clicks", "email"),
        ("fct_funnel", "Converted_Account_ID", "accountId"),
        ("fct_funnel", "parent_account_id", "id"),
        ("stg_lead_activities", "activity_id", None),
        ("dim_accounts", "name", "accountName"),
        ("stg_opportunities", "name", None),
        ("emails.accounts", "region", None),
        ("deals", "opportunity_name", "opportunityName"),
    ],
)
def test_infers_search_role_from_table_and_column_names(table, column, role):
    assert infer_search_role(table, column) == role


def test_marts_and_staging_have_expected_searchable_column_counts(spark):
    snapshot = make_snapshot(spark)
    layers = (snapshot.marts(), snapshot.staging())
    assert [
        sum(1 for column in discover_columns(layer) if column.role) for layer in layers
    ] == [21, 25]


def test_new_table_is_searchable_and_exact_matches_rank_first(spark):
    rows = [(i, "acme inc") for i in range(1, 30)] + [
        (40, "ACME"),
        (41, "%"),
        (0, ""),
        (42, None),
    ]
    records = SearchableRecords(
        {"tickets": make_df(spark, "ticket bigint, company string", rows)}
    )
    matches = records.match(
        PreparedSearches.of(make_searches_df(spark, "Acme", "%", "__", "c_e%c")).values,
        k=3,
    )
    ids_by_search = defaultdict(list)
    for search_value, _, record_id in values(
        matches, "search_value", "match_rank", "record_id"
    ):
        ids_by_search[search_value].append(record_id)
    assert ids_by_search == {
        "acme": [40, 1, 2],
        "%": [41, 0, 1],
        "__": [1, 2, 3],
        "c_e%c": [1, 2, 3],
    }


def test_resolver_assigns_confidence_and_falls_back_to_staging(spark):
    # All names and email addresses are synthetic test data.
    snapshot = make_snapshot(
        spark,
        accounts=[
            {"account_id": 501, "name": "Apex Group"},
            {"account_id": 502, "name": "Apex"},
        ],
        contacts=[
            {"contact_id": 1, "account_id": 501, "email": "only.contact@apex.example"},
            {"contact_id": 2, "account_id": 501, "email": "both@nova.example"},
        ],
        leads=[
            {"lead_id": 801, "email": "lead@apex.example", "converted_account_id": 502},
            {"lead_id": 802, "email": "both@nova.example", "company": "Nova"},
            {
                "lead_id": 803,
                "first_name": "Orla",
                "company": "Gone Ltd",
                "converted_account_id": 999,
            },
        ],
    )
    emails = ("lead@apex.example", "only.contact@apex.example", "both@nova.example")
    searches = PreparedSearches.of(
        make_searches_df(spark, "501", "801", " APEX ", "orla", "zz", *emails)
    )
    candidates = Resolver(snapshot.marts(), snapshot.staging()).resolve(searches)
    assert values(
        candidates,
        "search_text",
        "candidate_rank",
        "account_id",
        "account_name",
        "confidence",
        "layer",
    ) == [
        (" APEX ", 1, 502, "Apex", 85, "marts"),
        (" APEX ", 2, 501, "Apex Group", 75, "marts"),
        ("501", 1, 501, "Apex Group", 90, "marts"),
        ("801", 1, 502, "Apex", 55, "marts"),
        ("both@nova.example", 1, None, "Nova", 80, "marts"),
        ("lead@apex.example", 1, 502, "Apex", 80, "marts"),
        ("only.contact@apex.example", 1, 501, "Apex Group", 80, "staging"),
        ("orla", 1, 999, "Gone Ltd", 45, "marts"),
    ]


def test_broad_searches_apply_top_k_before_shuffle_or_materialization(spark):
    tickets = spark.range(3000).selectExpr(
        "id", "concat('abcdefghijklmnopqrstuvwxyz ', id) AS company"
    )
    records = SearchableRecords({"tickets": tickets})
    searches = PreparedSearches.of(
        make_searches_df(spark, *"abcdefghijklmnopqrstuvwxyz")
    )
    with scratch_scope(spark):
        matches = records.match(searches.values)
        assert values(matches, "record_id") == sorted([*range(10)] * 26)
        assert re.search(
            r"Exchange hashpartitioning\(search_value.*\n.*WindowGroupLimit.*Partial",
            final_plan(matches),
        )
        assert final_plan(matches).count("Exchange hashpartitioning") == 1
        scratch_files = Path(
            scratch_path(spark, "x").removeprefix("file:")
        ).parent.rglob("*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in scratch_files) == 3000


@pytest.mark.parametrize(
    "texts, indexed",
    [(("17", "007", "-4", "shop 2"), 106), (("17", "1_"), 200), ((), 0)],
)
def test_index_prunes_numeric_values_that_cannot_match(spark, texts, indexed):
    tickets = spark.range(-5, 95).selectExpr(
        "id AS account_id", "concat('shop ', id) AS company"
    )
    records = SearchableRecords({"tickets": tickets})
    searches = PreparedSearches.of(make_searches_df(spark, *texts)).values
    pruned_records = records.within_reach(searches)
    assert pruned_records.index().count() == indexed
    assert_same_frames(pruned_records.match(searches), records.match(searches))
    assert records.within_reach(searches) is records


def test_tied_account_count_includes_matches_beyond_top_ten(spark):
    accounts = [{"account_id": i, "name": "Orchards"} for i in range(1, 27)]
    snapshot = make_snapshot(
        spark, accounts=[*accounts, {"account_id": 27, "name": "Orchards East"}]
    )
    searches = PreparedSearches.of(
        make_searches_df(spark, "orchards", "orch", "east", "_")
    )
    ties_df = Resolver(snapshot.marts(), snapshot.staging()).ambiguous(searches)
    assert values(
        ties_df,
        "search_text",
        "confidence",
        "tied_accounts",
        "first_account_id",
        "second_account_id",
    ) == [
        ("_", 75, 27, 1, 2),
        ("orch", 75, 27, 1, 2),
        ("orchards", 85, 26, 1, 2),
    ]
