"""Models for optional feeds from internal tools: the BI dashboard usage log and deal chat."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealmill.functions.columns import named
from dealmill.functions.dates import month_of
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import (
    count_by_label,
    count_rows,
    coalesce_zero,
    rounded_mean,
    rounded_ratio,
)
from dealmill.models.staging import FeedCleaner
from dealmill.operators.joins import lookup_join
from dealmill.sources.store import TableStore
from dealmill.vocabulary import WORKBOOK_ACTIONS

clean_bi_usage = FeedCleaner(
    required=("event_id",), event_time="event_time", unsigned=("duration_seconds",)
)
clean_bi_workbooks = FeedCleaner(required=("workbook_id",))
clean_chat_channels = FeedCleaner(required=("channel_id", "channel_name"))
clean_chat_messages = FeedCleaner(
    required=("message_id", "channel_id"),
    event_time="sent_at",
    unsigned=("response_time_minutes",),
)
OPTIONAL_CLEANERS = {
    "bi_usage": clean_bi_usage,
    "bi_workbooks": clean_bi_workbooks,
    "chat_channels": clean_chat_channels,
    "chat_messages": clean_chat_messages,
}

_USER_COLUMNS = ["bi_user_id", "user_name", "user_role", "user_team"]
_WORKBOOK_COLUMNS = {
    "workbook_name": "name",
    "workbook_category": "category",
    "workbook_type": "type",
}


def refresh_bi_usage(
    store: TableStore, usage_log: DataFrame, workbooks: DataFrame, as_of: datetime
) -> DataFrame:
    """Clean the raw usage log and workbook feeds, replace ``fct_bi_usage`` in the store and return it."""
    return store.replace(
        "fct_bi_usage",
        fct_bi_usage(clean_bi_usage(usage_log, as_of), clean_bi_workbooks(workbooks)),
    )


def fct_bi_usage(usage: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Aggregate the cleaned log by user, workbook and month into action counts, durations and an engagement tier."""
    total_seconds = coalesce_zero(F.sum("duration_seconds"))
    measures = {
        "total_events": count_rows(),
        **count_by_label("action", WORKBOOK_ACTIONS),
        "total_duration_seconds": total_seconds,
        "total_duration_minutes": rounded_ratio(total_seconds, lit(60), 1),
        "avg_duration_seconds": coalesce_zero(rounded_mean("duration_seconds", 1)),
        "total_queries_run": coalesce_zero(F.sum("queries_run")),
    }
    monthly = usage.groupBy(
        *_USER_COLUMNS, "workbook_id", month_of("event_time").alias("usage_month")
    ).agg(*named(**measures))
    events = col("total_events")
    tier = first_matching_label(
        {
            "Power User": events >= 20,
            "Regular": events >= 10,
            "Occasional": events >= 3,
        },
        "Rare",
    )
    enriched = lookup_join(
        monthly,
        workbooks.select("workbook_id", *named(**_WORKBOOK_COLUMNS)),
        "workbook_id",
    )
    return enriched.select(
        *_USER_COLUMNS,
        "workbook_id",
        *_WORKBOOK_COLUMNS,
        "usage_month",
        *measures,
        tier.alias("engagement_tier")
    )
