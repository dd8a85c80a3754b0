"""Tests for shuffle volume, storage footprint and task sizing. All names and addresses are synthetic."""

import random
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrame

from dealmill.models.calls import call_topic_summary
from dealmill.models.snapshot import MARTS, Snapshot
from dealmill.operators.joins import apply_bloom_filter
from dealmill.operators.similarity import find_similar_texts
from dealmill.operators.substrings import choose_anchors, substring_join
from dealmill.plans.erasure import apply_erasure_requests
from dealmill.plans.journal import Journal
from dealmill.plans.refresh import refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.quality import queries as quality
from dealmill.search import queries as search
from dealmill.search import resolution
from dealmill.search.matching import PreparedSearches, SearchableRecords
from dealmill.session import session_settings, small_task_session
from dealmill.sources.layouts import Layout
from dealmill.sources.scratch import pin
from tests.rows import events, touch, make_tracker
from tests.support import (
    AS_OF,
    assert_same_frames,
    final_plan,
    make_df,
    make_snapshot,
    values,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Run the query with automatic broadcast joins disabled and return the row count of each shuffle."""

    def collect_shuffle_counts(node: object) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return collect_shuffle_counts(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        return node_counts + [
            count
            for i in range(node.children().size())
            for count in collect_shuffle_counts(node.children().apply(i))
        ]

    with session_settings(df.sparkSession, NO_BROADCASTS):
        df.collect()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


def spy_on_first_argument(monkeypatch, target: object, name: str) -> list:
    """Patch a function with a spy and return a list that records the first argument of each call."""
    original = getattr(target, name)
    captured_args = []

    def spy(first_arg: object, *args: object, **kwargs: object) -> object:
        captured_args.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return captured_args


def make_two_account_resolver(spark) -> resolution.Resolver:
    accounts_df = make_df(
        spark, "account_id bigint, name string", [(1, "North Mill"), (2, "South Mill")]
    )
    visits_df = spark.range(10).selectExpr(
        "id", "id % 2 + 1 AS account_id", "'Mill' AS company"
    )
    return resolution.Resolver(
        {"dim_accounts": accounts_df, "visits": visits_df},
        {"stg_accounts": accounts_df},
    )


def make_prepared_searches(spark, *texts: str) -> PreparedSearches:
    return PreparedSearches.of(
        make_df(spark, "search_text string", [(text,) for text in texts])
    )


def shops(spark) -> DataFrame:
    return spark.range(2000).selectExpr(
        "id AS account_id", "concat('shop@', id, '.example') AS company"
    )


def test_bloom_filter_has_no_false_negatives_across_key_types(spark):
    df = make_df(spark, "key int", [(None,), *((key,) for key in range(-500, 500))])
    keys_df = make_df(spark, "key bigint", [(None,), (-7,), (3,), (3,), (1 << 40,)])
    assert values(apply_bloom_filter(df, keys_df, ["key"]), "key") == [None, -7, 3]


@pytest.mark.parametrize(
    "texts, indexed",
    [
        (("%", "___", "1717", "12.ex"), 2041),
        (("shop@7.example", "8"), 2),
        (("", "shop@777.example"), 81),
    ],
)
def test_wildcard_and_email_searches_avoid_full_index(spark, texts, indexed):
    records = SearchableRecords({"shops": shops(spark)})
    searches = make_prepared_searches(spark, *texts).values
    pruned_records = records.within_reach(searches)
    assert pruned_records.index().count() == indexed
    assert_same_frames(pruned_records.match(searches), records.match(searches))


def test_probed_name_searches_index_only_matching_values(spark):
    records = SearchableRecords({"shops": shops(spark)})
    searches = make_prepared_searches(spark, "199_", "5", "zz").values
    pruned_records = records.within_reach(searches, probe=True)
    assert pruned_records.index().count() == 10 + 12 + 1
    assert_same_frames(pruned_records.match(searches), records.match(searches))


def test_unmatched_values_and_substrings_are_not_shuffled(spark):
    matches_df = SearchableRecords({"shops": shops(spark)}).match(
        make_prepared_searches(spark, "shop@7.example", "8").values
    )
    assert max(count_shuffled_rows(matches_df)) == 2

    anchored_df = pin(
        choose_anchors(make_df(spark, "pattern string", [("@1234.",)]), "pattern")
    )
    joined_df = substring_join(
        anchored_df, "pattern", shops(spark), "company", max_broadcast_bytes=0
    )
    assert max(count_shuffled_rows(joined_df)) <= 2000 and values(
        joined_df, "account_id"
    ) == [1234]


def test_touches_are_aggregated_per_lead_before_shuffle(spark):
    touches = [touch(i, 1, i % 3 or None, 1) for i in range(30)]
    snapshot = make_snapshot(
        spark,
        leads=[{"lead_id": 1}],
        lead_activities=touches,
        campaigns=[{"campaign_id": 2}],
    )
    leads_df = snapshot.touched_leads
    assert values(
        leads_df, "total_activities", "campaigns_touched", "first_campaign_id"
    ) == [(30, 2, 2)]
    exchanges = [
        line
        for line in final_plan(leads_df).splitlines()
        if "Exchange hashpartitioning(lead_id" in line
    ]
    assert exchanges and not any("campaign_id" in line for line in exchanges)


def test_erasure_shuffles_only_data_subject_rows(spark):
    leads = [
        {"lead_id": lead_id, "email": f"{lead_id}@a.example"} for lead_id in range(300)
    ]
    raw_feeds = make_snapshot(
        spark,
        leads=leads,
        lead_activities=[touch(n, n // 2, None, 1) for n in range(600)],
    ).raw
    retained_feeds = apply_erasure_requests(
        raw_feeds, make_df(spark, "email string", [("7@a.example",)])
    )
    for feed, rows_per_lead in (("leads", 1), ("lead_activities", 2)):
        assert max(count_shuffled_rows(retained_feeds[feed])) <= rows_per_lead
        assert values(retained_feeds[feed], "lead_id") == sorted(
            [*range(7), *range(8, 300)] * rows_per_lead
        )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(partition_by="kind"), Layout(bucket_by="id", buckets=2)]
)
def test_tables_are_written_with_zstd_compression(spark, tmp_path, layout):
    layout.write(spark.range(4).selectExpr("id", "id % 2 AS kind"), f"{tmp_path}/table")
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_call_topic_summary_uses_single_shuffle(spark):
    trackers = [make_tracker(i, 1, f"topic {i % 3}") for i in range(30)]
    trackers.append({**make_tracker(30, 1, "other"), "tracker_category": None})
    summary_df = call_topic_summary(
        make_snapshot(spark, call_trackers=trackers).staged("call_trackers")
    )
    assert len(count_shuffled_rows(summary_df)) == 1
    assert values(
        summary_df, "unique_topics", "unique_categories", "total_mentions"
    ) == [(4, 3, 31)]


def test_bucketed_write_can_skip_repartitioning(spark, tmp_path):
    Layout(bucket_by="id", buckets=4, gather_buckets=False).write(
        spark.range(0, 300, 1, 3), f"{tmp_path}/table"
    )
    assert len(list(tmp_path.glob("table/*.parquet"))) == 3 * 4
    assert values(spark.read.parquet(f"{tmp_path}/table"), "id") == list(range(300))


def test_restart_does_not_recompute_inputs_of_completed_marts(
    spark, tmp_path, monkeypatch
):
    def interrupt_before_usage_mart(step: str) -> None:
        if step == "marts.fct_opportunities":
            raise InterruptedError

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store_raw(make_snapshot(spark, product_events=events(1, 1, 3)).raw)
    run_dir = warehouse.folder.child("_run")
    with pytest.raises(InterruptedError):
        refresh(
            warehouse,
            AS_OF,
            blocking=(),
            journal=Journal(run_dir, 1, interrupt_before_usage_mart),
        )
    monkeypatch.setattr(
        Snapshot,
        "pin_shared",
        lambda snapshot: pytest.fail("the shared inputs were computed again"),
    )
    refresh(warehouse, AS_OF, blocking=(), journal=Journal(run_dir))
    marts = warehouse.marts.latest()
    assert set(marts) == set(MARTS) and values(
        marts["fct_product_usage"], "total_events"
    ) == [3]


def test_small_task_session_scales_partitions_without_changing_parent_session(spark):
    with session_settings(spark, {TASK_SIZE_KEYS[0]: "2MB", TASK_SIZE_KEYS[1]: "1g"}):
        original_conf = spark.conf.getAll
        small_session = small_task_session(spark, 1000)
        large_session = small_task_session(spark, 16 << 30)
        assert spark.conf.getAll == original_conf
    assert [
        int(large_session.conf.get(key))
        for key in (*TASK_SIZE_KEYS, SHUFFLE_PARTITIONS_KEY)
    ] == [2 << 20, 8 << 20, 1024]
    assert all(
        small_session.conf.get(key) == original_conf[key]
        for key in (SHUFFLE_PARTITIONS_KEY, "spark.sql.session.timeZone")
    )


def test_counts_ties_without_materializing_match_labels(spark, monkeypatch):
    pinned_dfs = spy_on_first_argument(monkeypatch, resolution, "pin")
    ties_df = make_two_account_resolver(spark).ambiguous(
        make_prepared_searches(spark, "mill")
    )
    assert values(ties_df, "confidence", "tied_accounts", "first_account_name") == [
        (75, 2, "North Mill")
    ]
    assert not {"matched_record", "matched_value", "reason"} & {
        column for df in pinned_dfs for column in df.columns
    }


def test_links_only_first_match_per_account_and_column(spark, monkeypatch):
    link_inputs = spy_on_first_argument(monkeypatch, resolution, "link_accounts")
    candidates_df = make_two_account_resolver(spark).resolve(
        make_prepared_searches(spark, "mill")
    )
    assert values(candidates_df, "candidate_rank", "account_id", "confidence") == [
        (1, 1, 75),
        (2, 2, 75),
    ]
    assert values(
        link_inputs[0].filter("table_name = 'visits'"), "account_id", "match_rank"
    ) == [(1, 1), (2, 2)]


def test_links_matches_once_per_normalized_search(spark, datasets, monkeypatch):
    link_inputs = spy_on_first_argument(monkeypatch, search, "link_accounts")
    assert not search.score_candidates(spark, datasets["tiny"]).isEmpty()
    assert ["search_text" in matches_df.columns for matches_df in link_inputs] == [
        False
    ]


def test_matching_uses_small_tasks_and_returns_result_in_caller_session(
    spark, datasets, monkeypatch
):
    searched_records = spy_on_first_argument(monkeypatch, SearchableRecords, "match")
    assert search.match_records(spark, datasets["tiny"]).sparkSession is spark
    assert [
        int(searched_records[0].index().sparkSession.conf.get(key))
        for key in TASK_SIZE_KEYS
    ] == [16 << 20, 8 << 20]


def test_signatures_of_unmatched_texts_are_not_shuffled(spark):
    rng = random.Random(6)
    names = [("".join(rng.choices(ascii_lowercase, k=20)),) for _ in range(500)]
    matches_df = find_similar_texts(
        make_df(spark, "text string", names),
        make_df(spark, "text string", names[:2]),
        0.8,
        k=3,
    )
    assert max(count_shuffled_rows(matches_df)) == len(names)
    assert values(matches_df, "left_text", "right_text") == sorted(
        name * 2 for name in names[:2]
    )


def test_quality_checks_use_small_tasks(spark, datasets, monkeypatch):
    check_inputs = spy_on_first_argument(monkeypatch, quality, "check_violations")
    assert quality.quality_violations(spark, datasets["tiny"]).sparkSession is spark
    assert [
        int(check_inputs[0]["product_events"].sparkSession.conf.get(key))
        for key in TASK_SIZE_KEYS
    ] == [16 << 20, 8 << 20]
