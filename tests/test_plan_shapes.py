"""Tests for physical plan properties that affect query scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from dealmill.models import queries as models
from dealmill.models.snapshot import MARTS, Snapshot
from dealmill.outreach import context
from dealmill.outreach import queries as outreach
from dealmill.plain_sql import statement
from dealmill.quality import queries as quality
from dealmill.reports import queries as reports
from dealmill.session import session_settings
from tests.support import assert_matches_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_feeds(df: DataFrame) -> set[str]:
    return {Path(file).stem for file in df.inputFiles()}


@pytest.mark.parametrize("name", [*MARTS, "highlights"])
def test_plan_has_no_cross_join_python_udf_forced_broadcast_or_single_partition(
    spark, datasets, name
):
    marts = Snapshot.from_folder(spark, datasets["tiny"]).marts()
    with session_settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(
            marts[name] if name in MARTS else context.account_highlights(marts)
        )
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Broadcast|SinglePartition", plan
    )


def test_staging_filters_are_pushed_down(spark, datasets):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(models.stg_product_events(spark, datasets["tiny"]))
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(product_user_id\).*LessThanOrEqual\(event_timestamp",
        plan,
    )


def test_deals_are_partially_deduplicated_before_shuffle(spark, datasets):
    plan = get_physical_plan(models.stg_opportunities(spark, datasets["tiny"]))
    assert re.search(
        r"Exchange hashpartitioning\(opp_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_usage_mart_scans_events_once(spark, datasets):
    assert (
        get_physical_plan(
            Snapshot.from_folder(spark, datasets["tiny"]).fct_product_usage
        ).count("FileScan")
        == 2
    )


def test_quality_report_scans_each_feed_once_without_joins(spark, datasets):
    plan = get_physical_plan(quality.quality_report(spark, datasets["tiny"]))
    assert plan.count("FileScan") == 12 and "Join" not in plan


def test_funnel_scans_touches_once_and_salts_null_join_keys(spark, datasets):
    with session_settings(spark, NO_BROADCASTS):
        plan = get_physical_plan(
            Snapshot.from_folder(spark, datasets["tiny"]).fct_funnel
        )
    assert plan.count("FileScan") == 4
    assert re.search(
        r"Exchange hashpartitioning\(xxhash64\(.*isnull\(converted_opp_id.* THEN lead_id",
        plan,
    )


def test_context_lists_rank_materialized_entries_and_leads_skip_deal_scan(
    spark, datasets, monkeypatch
):
    assert "Join" not in get_physical_plan(
        outreach.context_calls(spark, datasets["tiny"])
    )
    monkeypatch.setattr(context, "pin", lambda df: df)
    assert "opportunities" not in get_physical_plan(
        outreach.context_leads(spark, datasets["tiny"])
    )


@pytest.mark.parametrize(
    "query, feeds",
    [
        (reports.deal_summary, {"opportunities"}),
        (reports.win_loss, {"opportunities", "calls"}),
        (reports.filtered_deals, {"opportunities", "accounts", "calls"}),
        (reports.rep_commit, {"accounts", "opportunities"}),
        (reports.monthly_leads, {"leads"}),
        (reports.funnel_summary, {"leads", "opportunities"}),
        (reports.usage_overview, {"product_events"}),
    ],
)
def test_report_scans_only_required_feeds(spark, datasets, query, feeds):
    assert scanned_feeds(query(spark, datasets["tiny"])) == feeds


@pytest.mark.parametrize("name", MARTS)
def test_marts_match_reference_sql_with_broadcast_and_ansi_disabled(
    spark, datasets, name
):
    with session_settings(spark, {**NO_BROADCASTS, "spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(
            getattr(models, name)(spark, datasets["awkward"]),
            statement(name),
            datasets["awkward"],
        )
