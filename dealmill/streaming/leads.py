"""Maintain each lead's engagement measures and first-touch campaign from a stream of marketing touches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    count_if,
    isnull,
    lit,
    size,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from dealmill.models.funnel import (
    engagement_measures,
    first_campaign_measures,
    with_campaign,
)
from dealmill.models.staging import CLEANERS
from dealmill.sources.store import TableStore
from dealmill.streaming.runner import Inbox, start_stream
from dealmill.streaming.upserts import upsert_sink

ENGAGEMENT_TABLE = "lead_engagement"

_NUM_SALT_BUCKETS = 64


def start_lead_engagement(
    inbox: Inbox, campaigns: DataFrame, store: TableStore, as_of: datetime | None = None
) -> StreamingQuery:
    """Upsert into ``lead_engagement`` in ``store``. A late-arriving earlier touch updates first-touch attribution.

    Args:
        campaigns: The cleaned campaigns, treated as static.
        as_of: Touches after this time are dropped. Defaults to the micro-batch timestamp.
    """
    cleaned = CLEANERS["lead_activities"](
        inbox.read(store.spark, "lead_activities"), as_of
    )
    touches = with_campaign(cleaned, campaigns, "left")
    # A lead's set of known campaigns is bounded by the static table. Unmatched ids are unbounded,
    # so each is counted through one extra row instead of being collected into the set.
    unmatched_campaigns = _deduplicate_lead_campaigns(
        touches.filter(isnull("campaign"))
    )
    campaigns_touched = size(collect_set("campaign.campaign_id")) + count_if(
        "is_first_meeting"
    )
    by_lead = touches.unionByName(
        unmatched_campaigns, allowMissingColumns=True
    ).groupBy("lead_id")
    leads = by_lead.agg(
        *engagement_measures(campaigns_touched), *first_campaign_measures()
    )
    return start_stream(
        leads, inbox, store.location, upsert_sink(store, ENGAGEMENT_TABLE, ["lead_id"])
    )


def _deduplicate_lead_campaigns(touches: DataFrame) -> DataFrame:
    """Emit one row per distinct (lead, campaign id) pair across all batches.

    Streaming deduplication has no map-side combine, so a salted pass runs first to reduce
    skew from hot pairs.
    """
    pairs = touches.select("lead_id", "campaign_id").dropna()
    partially_deduplicated = (
        pairs.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
    )
    return partially_deduplicated.dropDuplicates().select(
        "lead_id", lit(True).alias("is_first_meeting")
    )
