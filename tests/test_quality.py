import pytest

from dealmill.models.staging import CLEANERS
from dealmill.quality import queries
from dealmill.quality.checks import check_report, check_violations, count_failures
from dealmill.quality.rules import NOT_NULL, RELATIONSHIPS, UNIQUE, Rule
from dealmill.sources.feeds import parquet_feeds
from dealmill.sources.store import TableStore
from tests.support import (
    AS_OF,
    assert_same_frames,
    make_df,
    name_of,
    list_queries,
    values,
)


@pytest.mark.parametrize("query", list_queries(queries), ids=name_of)
def test_quality_query_matches_reference_sql(check_against_sql, query):
    check_against_sql(query)


def test_counts_duplicates_per_value_and_nulls_and_orphans_per_row(spark):
    tables = {
        "parent": make_df(spark, "id bigint", [(1,), (1,), (1,), (None,), (None,)]),
        "child": make_df(spark, "parent_id bigint", [(9,), (9,), (1,), (None,)]),
    }
    rules = [
        Rule(NOT_NULL, "parent", "id"),
        Rule(UNIQUE, "parent", "id"),
        Rule(RELATIONSHIPS, "child", "parent_id", "parent", "id"),
    ]
    assert list(count_failures(tables, rules).values()) == [2, 1, 2]
    assert values(check_violations(tables, rules), "bad_value", "n_records") == [
        *[(None, 1)] * 2,
        (1, 3),
        *[(9, 1)] * 2,
    ]


def test_self_referencing_foreign_keys_are_checked_separately(spark):
    staff = [(1, None, 7), (2, 1, 7), (3, 8, 2), (None, 8, 9), (None, None, 9)]
    tables = {
        "staff": make_df(spark, "id bigint, manager_id int, mentor_id bigint", staff)
    }
    rules = [
        Rule(RELATIONSHIPS, "staff", "manager_id", "staff", "id"),
        Rule(RELATIONSHIPS, "staff", "mentor_id", "staff", "id"),
        Rule(NOT_NULL, "staff", "manager_id"),
        Rule(NOT_NULL, "staff", "mentor_id"),
        Rule(UNIQUE, "staff", "manager_id"),
    ]
    assert list(count_failures(tables, rules).values()) == [2, 4, 2, 0, 1]


def test_rules_support_string_columns(spark):
    tables = {
        "people": make_df(
            spark, "id bigint, name string", [(1, "Ada"), (2, "Ada"), (3, "ada")]
        )
    }
    rules = [Rule(UNIQUE, "people", "id"), Rule(UNIQUE, "people", "name")]
    assert values(check_report(tables, rules), "column_name", "should_error") == [
        ("id", False),
        ("name", True),
    ]
    assert values(check_violations(tables, rules), "bad_value", "n_records") == [
        ("Ada", 2)
    ]


@pytest.mark.parametrize("kind", ["positive", RELATIONSHIPS])
def test_invalid_rule_raises_value_error(kind):
    with pytest.raises(ValueError):
        Rule(kind, "accounts", "arr")


def test_quarantine_contains_dropped_rows_unchanged(spark, datasets, tmp_path):
    queries.staging_reconciliation(spark, datasets["awkward"], location=str(tmp_path))
    quarantine = TableStore(spark, str(tmp_path)).latest()
    for feed, raw_df in parquet_feeds(spark, datasets["awkward"]).items():
        valid_df = CLEANERS[feed].choose(CLEANERS[feed].usable(raw_df, AS_OF))
        assert_same_frames(
            valid_df.unionByName(quarantine[feed].drop("drop_reason")), raw_df
        )
