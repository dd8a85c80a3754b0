import json
from pathlib import Path

from dealmill.cli import main
from dealmill.plain_sql import statement
from dealmill.sources.feeds import parquet_path, read_feed
from dealmill.sources.store import TableStore
from tests.datasets import write_csv_feeds
from tests.support import assert_matches_sql


def test_end_to_end_from_csv_feeds_to_email_draft(spark, datasets, tmp_path, capsys):
    write_csv_feeds(Path(datasets["tiny"]), tmp_path)
    (tmp_path / "roster.txt").write_text("owner_id,rep_name\n1,First Rep\n")
    (tmp_path / "wording.json").write_text(json.dumps({"sign_off": "Yours, Sales"}))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    as_of_args = ["--as-of", "2025-01-01"]

    assert main(["refresh", *warehouse_args, *as_of_args]) == 1
    assert main(["load", "--feeds", str(tmp_path), *warehouse_args]) == 0
    assert main(["refresh", *warehouse_args, *as_of_args]) == 1
    assert (
        main(
            [
                "refresh",
                *warehouse_args,
                *as_of_args,
                "--block",
                "entity-keys",
                "--roster",
                str(tmp_path / "roster.txt"),
            ]
        )
        == 0
    )
    assert main(["sql", *warehouse_args, "SELECT rep_name FROM dim_reps"]) == 0
    assert "First Rep" in capsys.readouterr().out
    assert (
        main(["sql", *warehouse_args, "SELECT upper(rep_name) FROM marts.dim_reps"])
        == 0
    )
    assert "FIRST REP" in capsys.readouterr().out
    history_args = ["--store", str(tmp_path / "history")]
    snapshot_path = str(tmp_path / "rebuilt")
    assert main(["record-deals", *warehouse_args, *history_args]) == 0
    assert (
        main(
            [
                "deal-history",
                *history_args,
                "--on",
                "2025-01-02",
                "--out",
                snapshot_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(snapshot_path).count()
        == spark.table("staging.stg_opportunities").count()
    )
    assert (
        main(
            [
                "query",
                "stage_distribution",
                "--data",
                str(tmp_path / "warehouse" / "raw"),
            ]
        )
        == 0
    )
    assert "Prospecting" in capsys.readouterr().out

    drafts_path = str(tmp_path / "drafts")
    assert (
        main(
            [
                "outreach",
                *warehouse_args,
                "--templates",
                str(tmp_path / "wording.json"),
                "--out",
                drafts_path,
                "3",
                "qqq",
            ]
        )
        == 0
    )
    matched, unmatched = (
        spark.read.parquet(drafts_path).orderBy("search_text").collect()
    )
    assert (
        matched.account_id,
        matched.email_text.endswith("Yours, Sales"),
        unmatched.status,
    ) == (3, True, "no_match")


def test_merge_usage_deduplicates_batches_by_path(spark, datasets, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["attach", "--data", datasets["tiny"], *warehouse_args]) == 0
    batch_path = parquet_path(datasets["tiny"], "product_events")
    command = [
        "merge-usage",
        *warehouse_args,
        "--store",
        str(tmp_path / "usage"),
        "--as-of",
        "2025-01-01",
        batch_path,
    ]
    assert main(command) == 0 and main(command) == 0
    usage_df = TableStore(spark, str(tmp_path / "usage")).latest()["fct_product_usage"]
    assert_matches_sql(usage_df, statement("fct_product_usage"), datasets["tiny"])


def test_stream_processes_available_files_and_stops(spark, datasets, tmp_path):
    inbox_path = str(tmp_path / "inbox")
    store_path = str(tmp_path / "deals")
    read_feed(spark, datasets["tiny"], "opportunities").write.parquet(inbox_path)
    assert main(["stream-deals", "--inbox", inbox_path, "--store", store_path]) == 0
    deals_df = TableStore(spark, store_path).latest()["current_deals"]
    assert_matches_sql(deals_df, statement("stg_opportunities"), datasets["tiny"])


def test_event_time_stream_applies_options_and_cannot_restart_after_finish(
    spark, datasets, tmp_path
):
    inbox_path = str(tmp_path / "inbox")
    store_path = str(tmp_path / "alerts")
    read_feed(spark, datasets["tiny"], "stage_history").write.parquet(inbox_path)
    command = [
        "stream-stalls",
        "--inbox",
        inbox_path,
        "--store",
        store_path,
        "--days",
        "45",
        "--as-of",
        "2025-01-01",
    ]
    assert main([*command, "--lateness", "1.5", "--finish"]) == 0 and main(command) == 1
    alerts_df = TableStore(spark, store_path).latest()["stalled_deals"]
    assert_matches_sql(
        alerts_df,
        statement("stalled_deals").replace("30 DAYS", "45 DAYS"),
        datasets["tiny"],
    )


def test_runs_query_by_name(spark, datasets, capsys):
    assert main(["query", "segment_deals", "--data", datasets["tiny"]]) == 0
    assert "Mid-Market" in capsys.readouterr().out
    assert main(["query", "no_such_query", "--data", datasets["tiny"]]) == 1
