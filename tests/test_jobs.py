"""Tests for the load, refresh, export and dashboard jobs, including failure handling."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from dealmill.errors import (
    FeedError,
    MartCheckError,
    NotPublishedError,
    QualityGateError,
)
from dealmill.functions.dates import AS_OF_ENV_VAR
from dealmill.models.snapshot import MARTS, Snapshot
from dealmill.plain_sql import statement
from dealmill.plans import queries
from dealmill.plans.catalog import (
    describe_relations,
    publish_mart_folders,
    get_relations,
)
from dealmill.plans.dashboards import PAGES, store_reports
from dealmill.plans.export import export_warehouse
from dealmill.plans.indexing import publish_search_indexes, get_warehouse_resolver
from dealmill.plans.ingest import audit_load, load_feeds, audit_schema
from dealmill.plans.mart_checks import REPORT_TABLE, MartChecks
from dealmill.plans.optional_feeds import OptionalFeeds
from dealmill.plans.rebuild import rebuild, describe_stored_results
from dealmill.plans.refresh import refresh, refresh_strictly
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.rules import ENTITY_KEY_RULES, NOT_NULL, WORKBOOK_KEY_RULES, Rule
from dealmill.search.matching import PreparedSearches
from dealmill.sources.feeds import OPTIONAL_FEED_SCHEMAS, parquet_feeds
from dealmill.sources.plain_store import PlainStore
from dealmill.sources.store import TableStore
from tests.datasets import write_csv_feeds
from tests.rows import events, won_deal
from tests.support import (
    AS_OF,
    assert_matches_sql,
    assert_same_frames,
    make_df,
    name_of,
    list_queries,
    make_snapshot,
    values,
)

EARLIER_AS_OF = datetime(2024, 7, 1)


class SimulatedInterruption(Exception):
    pass


def stop_after(prefix: str) -> Callable[[str], None]:
    def on_step(step: str) -> None:
        if step.startswith(prefix):
            raise SimulatedInterruption

    return on_step


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def extracts(spark, tmp_path) -> PlainStore:
    return PlainStore(spark, str(tmp_path / "extracts"))


@pytest.fixture
def feed_dir(datasets, tmp_path) -> Path:
    write_csv_feeds(Path(datasets["awkward"]), tmp_path)
    return tmp_path


@pytest.mark.parametrize("query", list_queries(queries), ids=name_of)
def test_job_audit_matches_reference_sql(check_against_sql, query):
    check_against_sql(query)


def test_load_preserves_data_except_empty_strings_become_null(
    spark, datasets, feed_dir, warehouse
):
    row_counts = load_feeds(warehouse, str(feed_dir))
    assert warehouse.folder.names() == ["marts", "raw", "staging"]
    for feed, source_df in parquet_feeds(spark, datasets["awkward"]).items():
        assert_same_frames(warehouse.raw.latest()[feed], source_df.replace("", None))
        assert row_counts[feed] == source_df.count()


def test_load_overwrites_previous_load_only_on_success(tmp_path, warehouse):
    def load(content: str, schema: str | None) -> dict[str, int]:
        (tmp_path / "plans.csv").write_text(content)
        return load_feeds(warehouse, str(tmp_path), {"plans": schema})

    assert load("id,name\n1,old\n", None) == {"plans": 1}
    assert load("id,name\n1,né\n1,né\n2,\n", None) == {"plans": 3}
    with pytest.raises(Exception, match="must hold values of type bigint"):
        load("id,name\nx,y\n", "id bigint, name string")
    assert values(audit_load(warehouse)) == [
        ("plans", "id", 3, 0, 2, None),
        ("plans", "name", 3, 1, 1, 4),
    ]
    assert values(audit_schema(warehouse), "position", "data_type") == [
        (1, "bigint"),
        (2, "string"),
    ]


def test_counts_are_collected_on_write_without_breaking_ml_models(
    spark, tmp_path, warehouse
):
    (tmp_path / "plans.csv").write_text("id,odd.name\n1,a\n2,\n,\n")
    (tmp_path / "nothing.csv").write_text("id\n")
    assert load_feeds(warehouse, str(tmp_path), {"plans": None, "nothing": None}) == {
        "plans": 3,
        "nothing": 0,
    }
    audit_df = audit_schema(Warehouse(spark.newSession(), warehouse.folder.location))
    expected_counts = [
        ("nothing", "id", 0, 0),
        ("plans", "id", 3, 1),
        ("plans", "odd.name", 3, 2),
    ]
    assert (
        audit_df.inputFiles() == []
        and values(audit_df.drop("position", "data_type")) == expected_counts
    )
    warehouse.store_raw({"uncounted": spark.range(5)})
    assert values(audit_schema(warehouse).drop("position", "data_type")) == [
        *expected_counts,
        ("uncounted", "id", 5, 0),
    ]

    training_df = spark.range(4).select(
        array_to_vector(array("id")).alias("features"), (col("id") % 2).alias("label")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def test_errors_name_missing_feeds(tmp_path, warehouse):
    with pytest.raises(FeedError, match="accounts.csv"):
        load_feeds(warehouse, str(tmp_path))
    with pytest.raises(NotPublishedError, match="accounts"):
        refresh(warehouse, AS_OF)


def test_blocked_refresh_keeps_marts_and_exports_at_previous_snapshot(
    spark, datasets, warehouse, extracts
):
    dataset_dir = datasets["awkward"]
    warehouse.attach_parquet_feeds(dataset_dir)
    warnings = refresh(warehouse, EARLIER_AS_OF, ENTITY_KEY_RULES)
    published_tables = warehouse.marts.latest().tables

    with pytest.raises(QualityGateError) as exc_info:
        refresh(warehouse, AS_OF)
    assert exc_info.value.failures == {
        name: count for name, count in warnings.items() if count
    }
    assert warehouse.marts.latest().tables == published_tables
    assert warehouse.unused_folders() == []

    Warehouse(spark, warehouse.folder.location).register_views()
    assert_matches_sql(spark.table("stg_calls"), statement("stg_calls"), dataset_dir)
    for name, extract_df in export_warehouse(warehouse, extracts).items():
        assert_matches_sql(extract_df, statement(name, EARLIER_AS_OF), dataset_dir)


def test_clean_feeds_pass_strict_gate_but_custom_rule_can_block_refresh(
    spark, warehouse
):
    clean_snapshot = make_snapshot(
        spark, accounts=[{"account_id": 1}], opportunities=[won_deal(1, amount=70)]
    )
    warehouse.raw.publish(
        {feed: warehouse.raw.write(feed, df) for feed, df in clean_snapshot.raw.items()}
    )
    with pytest.raises(QualityGateError, match=r"accounts.name \(1\)"):
        refresh(warehouse, AS_OF, [Rule(NOT_NULL, "accounts", "name")])
    result_df = refresh_strictly(warehouse, AS_OF)
    assert set(values(result_df, "status", "failed_rules")) == {("published", 0)}
    assert ("dim_accounts", 1, 70) in values(
        result_df, "table_name", "row_count", "control_total"
    )


def test_rebuild_resumes_after_interruption_at_each_step(
    spark, datasets, feed_dir, warehouse, extracts
):
    run_rebuild = partial(
        rebuild, str(feed_dir), warehouse, extracts, blocking=ENTITY_KEY_RULES
    )
    with pytest.raises(SimulatedInterruption):
        run_rebuild(as_of=EARLIER_AS_OF, workers=3, on_step=stop_after("raw."))
    for step in ("load", "checks", "marts.", "marts.", "export."):
        with pytest.raises(SimulatedInterruption):
            run_rebuild(workers=2, on_step=stop_after(step))
        assert len(warehouse.marts.latest()) == (6 if step == "export." else 0)
        assert not extracts.latest()
    assert run_rebuild() == EARLIER_AS_OF

    raw = {
        feed: df.replace("", None)
        for feed, df in parquet_feeds(spark, datasets["awkward"]).items()
    }
    expected = {
        **Snapshot(raw, EARLIER_AS_OF).marts(),
        **Snapshot(raw, EARLIER_AS_OF).staging(),
    }
    for name, extract_df in extracts.latest().items():
        assert_same_frames(extract_df, expected[name])
    assert describe_stored_results(warehouse, extracts).count() == 26
    assert warehouse.unused_folders() == [] and extracts.unused_folders() == []


def test_changed_feeds_after_failure_start_new_run_with_new_as_of(
    datasets, tmp_path, warehouse, extracts, monkeypatch
):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    write_csv_feeds(Path(datasets["empty"]), tmp_path)
    accounts_path = tmp_path / "accounts.csv"
    header = accounts_path.read_bytes()
    accounts_path.write_bytes(header + b"1,A,,,,,,\r\n" * 2)
    with pytest.raises(QualityGateError):
        rebuild(str(tmp_path), warehouse, extracts, EARLIER_AS_OF)
    accounts_path.write_bytes(header + b"1,A,,,,,,\r\n")
    assert rebuild(str(tmp_path), warehouse, extracts) > AS_OF
    assert values(extracts.latest()["dim_accounts"], "name") == ["A"]

    # After a run completes, the next call starts a new run instead of resuming.
    with pytest.raises(SimulatedInterruption):
        rebuild(
            str(tmp_path), warehouse, extracts, workers=1, on_step=stop_after("raw.")
        )


def test_extracts_are_plain_parquet_and_dashboards_are_replaced_atomically(
    spark, datasets, extracts, tmp_path
):
    dataset_dir = datasets["tiny"]
    report_store = TableStore(spark, str(tmp_path / "results"))
    for as_of in (EARLIER_AS_OF, AS_OF):
        queries.export_report_sources(spark, dataset_dir, as_of, extracts.location)
    assert len(extracts.latest()) == 8
    for name in extracts.latest():
        assert_matches_sql(
            spark.read.parquet(f"{extracts.location}/{name}"),
            statement(name),
            dataset_dir,
        )

    reports = store_reports(extracts, report_store, segment="SMB")
    assert len(reports) == sum(map(len, PAGES.values())) == 33
    assert set(values(reports["deals.filtered_deals"], "account_segment")) == {"SMB"}
    for name in reports.keys() - {"deals.filtered_deals"}:
        assert_matches_sql(reports[name], statement(name.split(".")[1]), dataset_dir)

    extracts.publish(
        {"fct_opportunities": extracts.write("fct_opportunities", spark.range(1))}
    )
    with pytest.raises(AnalysisException):
        store_reports(extracts, report_store)
    assert report_store.latest().tables == reports.tables


def test_stable_names_point_to_latest_refresh_even_if_mart_checks_fail(
    spark, warehouse
):
    warehouse.store_raw(make_snapshot(spark, accounts=[{"account_id": 5}]).raw)
    refresh(warehouse, EARLIER_AS_OF, mart_checks=MartChecks(rules=()))
    publish_mart_folders(warehouse)

    usage_events = events(1, 1, 1) + events(1, 2, 1) + events(9, 1, 1)
    warehouse.store_raw(
        make_snapshot(
            spark, accounts=[{"account_id": 1}] * 2, product_events=usage_events
        ).raw
    )
    with pytest.raises(MartCheckError):
        refresh(warehouse, AS_OF, blocking=(), mart_checks=MartChecks())
    report_df = warehouse.checks.latest()[REPORT_TABLE]
    assert report_df.count() == 20
    assert values(report_df.filter("status != 'pass'")) == [
        ("relationships", "fct_product_usage", "account_id", 5, 1, "warn"),
        ("unique", "dim_accounts", "account_id", 2, 1, "error"),
        ("unique", "fct_product_usage", "account_id,usage_month", 5, 2, "error"),
    ]

    reopened_warehouse = Warehouse(spark.newSession(), warehouse.folder.location)
    assert len(get_relations(reopened_warehouse)) == 30 and set(MARTS) < set(
        warehouse.published.folder.names()
    )
    assert values(
        spark.read.parquet(warehouse.folder.resolve("published/dim_accounts")),
        "account_id",
    ) == [1, 1]
    assert ("marts", "fct_product_usage", "usage_month", 6, "date", 5) in values(
        describe_relations(reopened_warehouse)
    )


def test_search_uses_stored_index_and_ignores_blocked_refresh_snapshot(
    spark, warehouse
):
    def load(email: str, copies: int) -> None:
        contacts = [{"contact_id": 1, "account_id": 1, "email": email}] * copies
        warehouse.store_raw(
            make_snapshot(spark, accounts=[{"account_id": 1}], contacts=contacts).raw
        )

    # The email addresses are synthetic.
    load("old@a.example", copies=1)
    refresh(warehouse, AS_OF)
    load("new@a.example", copies=2)
    with pytest.raises(QualityGateError):
        refresh(warehouse, AS_OF)
    publish_search_indexes(warehouse)

    resolver = get_warehouse_resolver(warehouse)
    searches = PreparedSearches.of(
        make_df(spark, "search_text string", [("old@a.example",), ("new@a.example",)])
    )
    assert values(resolver.resolve(searches), "search_text", "layer") == [
        ("old@a.example", "staging")
    ]
    assert all(
        "/search/marts/" in file
        for file in resolver.records["marts"].index().inputFiles()
    )


def test_duplicate_workbook_blocks_optional_mart_but_orphan_rows_only_warn(
    spark, tmp_path, warehouse
):
    def write_feeds(**rows_by_feed: str) -> str:
        for feed, schema in OPTIONAL_FEED_SCHEMAS.items():
            header = ",".join(column.split()[0] for column in schema.split(","))
            (tmp_path / f"{feed}.csv").write_text(
                f"{header}\n{rows_by_feed.get(feed, '')}"
            )
        return str(tmp_path)

    optional_feeds = OptionalFeeds(warehouse)
    usage_csv = "1,1,,,,7,,,view,-60,0,2024-05-01\n2,1,,,,7,,,view,60,0,2030-01-01\n"
    report = values(
        optional_feeds.refresh(
            write_feeds(bi_usage=usage_csv), AS_OF, WORKBOOK_KEY_RULES
        )
    )
    assert len(report) == 19
    assert {
        ("relationships", "bi_usage", 2, 2),
        ("staging", "stg_bi_usage", 1, None),
    } < set(report)
    with pytest.raises(QualityGateError, match="unique:bi_workbooks"):
        optional_feeds.refresh(
            write_feeds(bi_workbooks="7,,,\n7,,,\n"), AS_OF, WORKBOOK_KEY_RULES
        )
    assert values(
        optional_feeds.layers.marts.latest()["fct_bi_usage"], "total_duration_minutes"
    ) == [1.0]

    warehouse.store_raw({"accounts": make_snapshot(spark).raw["accounts"]})
    relations = get_relations(warehouse)
    assert (
        len(relations),
        relations["marts.fct_bi_usage"].count(),
        relations["staging.stg_bi_workbooks"].count(),
    ) == (10, 1, 2)
