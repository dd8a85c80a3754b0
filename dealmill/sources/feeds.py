"""Schemas and readers for the twelve raw feeds, plus schemas for the four optional feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealmill.session import small_task_session
from dealmill.sources.folders import Folder
from dealmill.sources.layouts import parquet_codec
from dealmill.sources.lazy import LazyTables
from dealmill.sources.store import TableStore

# Columns are in file order. The first column is the record key; all columns are nullable.
FEED_SCHEMAS = {
    "accounts": """
        account_id bigint, name string, industry string, employee_count bigint, arr bigint, region string,
        owner_id bigint, created_at timestamp_ntz""",
    "opportunities": """
        opp_id bigint, account_id bigint, owner_id bigint, name string, stage string, amount bigint,
        close_date date, created_date date, lead_source string, forecast_category string, is_won boolean,
        is_closed boolean, competitor string, loss_reason string, days_in_stage bigint, next_step string,
        opportunity_type string, created_at timestamp_ntz""",
    "stage_history": """
        stage_history_id bigint, opp_id bigint, stage string, entered_at timestamp_ntz,
        exited_at timestamp_ntz, days_in_stage bigint""",
    "contacts": """
        contact_id bigint, account_id bigint, first_name string, last_name string, email string, phone string,
        title string, role string, created_at timestamp_ntz""",
    "contact_roles": """
        contact_role_id bigint, contact_id bigint, opp_id bigint, role string, is_primary boolean""",
    "leads": """
        lead_id bigint, first_name string, last_name string, email string, company string, source string,
        status string, score bigint, converted_opp_id bigint, converted_account_id bigint,
        converted_date date, created_at timestamp_ntz""",
    "calls": """
        call_id bigint, opp_id bigint, owner_id bigint, call_date timestamp_ntz, duration_minutes bigint,
        direction string, call_type string, disposition string, num_participants bigint,
        talk_ratio_rep double, longest_monologue_sec bigint, question_count bigint,
        next_steps_mentioned boolean""",
    "call_trackers": """
        tracker_id bigint, call_id bigint, tracker_name string, tracker_category string, mention_count bigint""",
    "campaigns": """
        campaign_id bigint, name string, channel string, type string, status string, cost bigint,
        start_date date, end_date date, created_at timestamp_ntz""",
    "lead_activities": """
        activity_id bigint, lead_id bigint, campaign_id bigint, activity_type string,
        activity_date timestamp_ntz, utm_source string""",
    "product_users": """
        product_user_id bigint, account_id bigint, email string, role string, plan_tier string,
        signup_date date, last_active_date date, is_active boolean""",
    "product_events": """
        event_id bigint, product_user_id bigint, account_id bigint, feature string, action string,
        event_timestamp timestamp_ntz""",
}
OPTIONAL_FEED_SCHEMAS = {
    "bi_usage": """
        event_id bigint, bi_user_id bigint, user_name string, user_role string, user_team string,
        workbook_id bigint, workbook_name string, workbook_category string, action string,
        duration_seconds bigint, queries_run bigint, event_time timestamp_ntz""",
    "bi_workbooks": """
        workbook_id bigint, name string, category string, type string""",
    "chat_channels": """
        channel_id bigint, channel_name string, opp_id bigint, account_id bigint, num_members bigint,
        is_archived boolean, created_at timestamp_ntz""",
    "chat_messages": """
        message_id bigint, channel_id bigint, sender string, message_type string, word_count bigint,
        response_time_minutes bigint, has_mention boolean, has_emoji_reaction boolean, sent_at timestamp_ntz""",
}


def csv_path(feed_dir: str, feed: str) -> str:
    return f"{feed_dir}/{feed}.csv"


def parquet_path(data_dir: str, feed: str) -> str:
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<feed>.parquet`` with the feed's declared schema."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(parquet_path(data_dir, feed))


def parquet_feeds(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    """Return the feeds in a folder of ``<feed>.parquet`` datasets, or in a warehouse's ``raw`` folder.

    Feeds are loaded lazily, so only those that are accessed need to exist.
    """
    release = TableStore(spark, data_dir).latest()
    return (
        release
        if release.number
        else LazyTables(FEED_SCHEMAS, lambda feed: read_feed(spark, data_dir, feed))
    )


def feed_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a ``small_task_session`` sized for the Parquet feeds in ``data_dir``, with output compression set."""
    folder = Folder(spark, data_dir)
    files = [f"{feed}.parquet" for feed in FEED_SCHEMAS]
    session = small_task_session(
        spark, sum(folder.size_of(file) for file in files if folder.has(file))
    )
    session.conf.set("spark.sql.parquet.compression.codec", parquet_codec(spark))
    return session
