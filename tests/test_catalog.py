"""Tests for registering warehouse layers in the Spark catalog, and for partitioning and bucketing optimizations."""

import re
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from dealmill.cli import main
from dealmill.concurrency import map_concurrently
from dealmill.errors import JobError, NotPublishedError
from dealmill.plain_sql import statement
from dealmill.plans.catalog import (
    CALLS_AND_USAGE_SQL,
    publish_mart_folders,
    query_warehouse,
    profile_searchable_columns,
)
from dealmill.plans.ingest import load_feeds
from dealmill.plans.refresh import refresh
from dealmill.plans.warehouse import LAYERS, Warehouse
from dealmill.quality.rules import ENTITY_KEY_RULES
from dealmill.session import session_settings
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.layouts import Layout
from dealmill.sources.sql_names import replace_views
from dealmill.streaming.upserts import Delivery
from dealmill.streaming.usage import merge_usage
from tests.rows import make_call, events
from tests.support import (
    AS_OF,
    assert_matches_sql,
    final_plan,
    make_df,
    rows_scanned,
    run_sql,
    make_snapshot,
    values,
)


@pytest.fixture(scope="module")
def location(spark, datasets, tmp_path_factory) -> Iterator[str]:
    """Yield the path of a shared, refreshed warehouse. Tests must not modify it."""
    warehouse_dir = tmp_path_factory.mktemp("catalog") / "sales' warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir))
    warehouse.attach_parquet_feeds(datasets["awkward"])
    refresh(warehouse, AS_OF, ENTITY_KEY_RULES)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in warehouse_dir.rglob("*")
    }
    yield str(warehouse_dir)
    assert {
        path: path.stat().st_mtime_ns for path in warehouse_dir.rglob("*")
    } == initial_mtimes


def test_new_session_resolves_all_tables_by_name(spark, datasets, location):
    new_session = Warehouse.open(spark.newSession(), location).spark
    identifiers = [
        (layer, table.name)
        for layer in LAYERS
        for table in new_session.catalog.listTables(layer)
    ]

    def check_table(identifier: tuple[str, str]) -> None:
        sql = (
            f"FROM {identifier[1]}"
            if identifier[0] == "raw"
            else statement(identifier[1])
        )
        assert_matches_sql(
            new_session.table(".".join(identifier)), sql, datasets["awkward"]
        )

    assert len(identifiers) == 30
    map_concurrently(spark, check_table, identifiers)


def test_information_schema_describes_all_tables_and_layouts(spark, location):
    columns_df = query_warehouse(
        spark, location, "FROM information_schema.columns"
    ).drop("null_count")
    assert values(columns_df) == sorted(
        (layer, table.name, column, position, data_type)
        for layer in LAYERS
        for table in spark.catalog.listTables(layer)
        if not table.isTemporary
        for position, (column, data_type) in enumerate(
            spark.table(f"{layer}.{table.name}").dtypes, start=1
        )
    )
    tables_df = spark.table("information_schema.tables")
    expected_counts = [
        ("marts", "BASE TABLE", 6),
        ("raw", "BASE TABLE", 12),
        ("staging", "VIEW", 12),
    ]
    assert (
        values(tables_df.groupBy("table_schema", "table_type").count())
        == expected_counts
    )
    layouts_df = tables_df.filter(
        "size_bytes > 0 AND coalesce(partitioned_by, bucketed_by) IS NOT NULL"
    )
    assert values(
        layouts_df, "table_name", "partitioned_by", "bucketed_by", "buckets"
    ) == [
        ("fct_calls", None, "opp_id", 4),
        ("fct_opportunities", None, "opp_id", 4),
        ("fct_product_usage", "usage_month", None, None),
    ]


def test_information_schema_reports_row_and_null_counts_after_load(spark, tmp_path):
    (tmp_path / "Notes.csv").write_text("id,rep's note\n1,\n2,yes\n3,\n")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.store_raw({"calls": make_df(spark, FEED_SCHEMAS["calls"], [])})
    load_feeds(
        Warehouse.open(spark, warehouse.folder.location), str(tmp_path), {"Notes": None}
    )
    tables_df = spark.table("information_schema.tables")
    assert values(tables_df, "table_name", "row_count") == [
        ("calls", None),
        ("notes", 3),
    ]
    columns_df = spark.sql(
        "SELECT column_name, null_count FROM information_schema.columns WHERE table_name = 'notes'"
    )
    assert values(columns_df) == [("id", 0), ("rep's note", 2)]


def test_external_information_schema_is_not_modified(spark, location):
    spark.sql("DROP DATABASE IF EXISTS information_schema CASCADE")
    spark.sql("CREATE DATABASE information_schema")
    Warehouse.open(spark, location)
    is_untouched = not spark.catalog.tableExists("information_schema.columns")
    spark.sql("DROP DATABASE information_schema CASCADE")
    assert is_untouched


def test_searchable_columns_are_discovered_from_the_catalog(spark, datasets, location):
    profiles = profile_searchable_columns(
        Warehouse(spark.newSession(), location)
    ).collect()
    assert [sum(row.layer == layer for row in profiles) for layer in LAYERS] == [
        0,
        25,
        21,
    ]
    for row in profiles:
        table = run_sql(statement(row.table_name), datasets["awkward"])
        value_counts = Counter(
            str(value).lower()
            for value in table[row.position - 1].drop_null().to_pylist()
        )
        assert table.column_names[row.position - 1] == row.column_name
        assert row[-3:] == (
            value_counts.total(),
            len(value_counts),
            max(value_counts.values(), default=0),
        )


def test_usage_month_filter_prunes_to_one_partition(spark, location):
    month_df = query_warehouse(
        spark,
        location,
        "SELECT * FROM marts.fct_product_usage WHERE usage_month = '2024-06-01';",
    )
    assert rows_scanned(month_df, "fct_product_usage", "numFiles") == 1
    assert rows_scanned(month_df, "usage_month=2024-06-01") == month_df.count() > 0


def test_join_on_usage_month_uses_dynamic_partition_pruning(spark, location, tmp_path):
    months_df = spark.sql(
        "VALUES (DATE '2024-06-01', 'open'), (DATE '2024-07-01', 'shut') AS m(usage_month, books)"
    )
    months_df.write.parquet(f"{tmp_path}/months")
    from_clause = (
        f"marts.fct_product_usage JOIN parquet.`{tmp_path}/months` USING (usage_month)"
    )
    result_df = query_warehouse(
        spark, location, f"SELECT * FROM {from_clause} WHERE books = 'open'"
    )
    assert rows_scanned(
        result_df, "fct_product_usage", "numPartitions"
    ) == 1 and "dynamicpruning" in final_plan(result_df)


def test_bucketed_join_of_calls_and_deals_avoids_shuffle(spark, location):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        join_sql = "SELECT call_id, cycle_days FROM marts.fct_calls JOIN marts.fct_opportunities USING (opp_id)"
        join_plan, report_plan = (
            final_plan(query_warehouse(spark, location, sql))
            for sql in (join_sql, CALLS_AND_USAGE_SQL)
        )
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan
    assert (
        report_plan.count("Bucketed: true") == 2
        and "hashpartitioning(opp_id" not in report_plan
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, id, 7) AS key", "xxhash64(id) AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}
    ):
        Layout(bucket_by="key", buckets=4).write(skewed_df, f"{tmp_path}/table")
    bucket_ids = [
        re.search(r"_(\d{5})\.", file.name)[1]
        for file in tmp_path.glob("table/*.parquet")
    ]
    assert (
        sorted(map(bucket_ids.count, set(bucket_ids)))[:3] == [1, 1, 1]
        and len(bucket_ids) > 5
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 60_000


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW raw.calls",
        "WITH c AS (FROM raw.calls) INSERT INTO raw.calls FROM c",
        "SET a=b",
        "SELECT (",
        "",
    ],
)
def test_rejects_non_query_statements(spark, location, sql):
    with pytest.raises(JobError, match="no query"):
        query_warehouse(spark, location, sql)


def test_data_cannot_be_overwritten_or_deleted_through_catalog(spark, location):
    Warehouse.open(spark, location)
    with pytest.raises(AnalysisException, match="view"):
        spark.sql(
            "INSERT OVERWRITE marts.dim_reps SELECT * FROM marts.dim_reps LIMIT 0"
        )
    for database in (*LAYERS, "dealmill_folders"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    assert query_warehouse(spark, location, "FROM marts.dim_reps").count() > 0


def test_rejects_external_database_and_empty_location(spark, tmp_path):
    spark.sql("CREATE DATABASE theirs")
    with pytest.raises(JobError, match="already has a database theirs"):
        replace_views(spark, "theirs", {}, str(tmp_path))
    with pytest.raises(NotPublishedError):
        Warehouse.open(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_catalog_tracks_loads_refreshes_and_merges_without_affecting_existing_dataframes(
    spark, location, tmp_path
):
    existing_df = query_warehouse(spark, location, "FROM marts.fct_calls")
    warehouse = Warehouse(spark, str(tmp_path))
    calls = [make_call(1), make_call(2, call_date=datetime(2024, 8, 1))]
    warehouse.store_raw(
        make_snapshot(
            spark, calls=calls, product_events=events(None, 1, 2) + events(1, 1, 2)
        ).raw
    )
    Warehouse.open(spark, str(tmp_path))
    assert not spark.catalog.tableExists("marts.fct_calls") and existing_df.count() > 2

    for as_of, expected_ids in ((datetime(2024, 7, 1), [1]), (AS_OF, [1, 2])):
        refresh(warehouse, as_of)
        assert [
            values(spark.table(name), "call_id")
            for name in ("staging.stg_calls", "marts.fct_calls")
        ] == [expected_ids] * 2
    warehouse.store_raw(
        {"calls": make_df(spark, FEED_SCHEMAS["calls"], [make_call(3)])}
    )
    assert [
        values(spark.table(name), "call_id")
        for name in ("raw.calls", "staging.stg_calls")
    ] == [[3], [1, 2]]

    for name, rows in {
        "first": events(None, 1, 3),
        "second": events(None, 1, 4) + events(1, 2, 1),
    }.items():
        batch_df = make_df(spark, FEED_SCHEMAS["product_events"], rows)
        merge_usage(
            warehouse.marts,
            batch_df,
            spark.table("staging.stg_accounts"),
            Delivery(name),
        )
    sql = "SELECT account_id, month(usage_month), total_events FROM marts.fct_product_usage"
    assert values(query_warehouse(spark, str(tmp_path), sql)) == [
        (None, 1, 9),
        (1, 1, 2),
        (1, 2, 1),
    ]
    assert all(
        "usage_month=" in file
        for file in warehouse.marts.latest()["fct_product_usage"].inputFiles()
    )


def test_merge_updates_catalog_and_published_path_without_copying_other_marts(
    spark, tmp_path
):
    location = str(tmp_path / "warehouse")
    batch_path = str(tmp_path / "delivery")
    warehouse = Warehouse(spark, location)
    warehouse.store_raw(make_snapshot(spark, product_events=events(1, 1, 2)).raw)
    refresh(Warehouse.open(spark, location), AS_OF)
    before = publish_mart_folders(warehouse).tables
    make_df(spark, FEED_SCHEMAS["product_events"], events(1, 1, 3)).write.parquet(
        batch_path
    )
    for _ in range(2):
        assert (
            main(
                [
                    "merge-usage",
                    "--warehouse",
                    location,
                    "--store",
                    f"{location}/marts",
                    batch_path,
                ]
            )
            == 0
        )

    usage_dfs = spark.table("marts.fct_product_usage"), spark.read.parquet(
        f"{location}/published/fct_product_usage"
    )
    assert [values(df, "total_events") for df in usage_dfs] == [[5], [5]]
    after = warehouse.published.latest().tables
    assert [name for name in after if after[name] != before[name]] == [
        "fct_product_usage"
    ]
