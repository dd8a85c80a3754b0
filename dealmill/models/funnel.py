"""The funnel fact table and the marketing touch rollups. Inputs are staging views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    struct,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.labels import holds
from dealmill.functions.measures import count_distinct_low_cardinality, count_by_label
from dealmill.operators.joins import lookup_join
from dealmill.vocabulary import MQL_STATUSES, SQL_STATUSES, TOUCH_TYPES

TOUCH_ORDER = ("activity_date", "activity_id", "campaign_id")

_FIRST_CAMPAIGN_COLUMNS = {
    "first_campaign_id": "campaign_id",
    "first_campaign_name": "name",
    "first_campaign_channel": "channel",
    "first_campaign_type": "type",
    "first_campaign_cost": "cost",
}
_DEAL_OUTCOME_COLUMNS = {
    f"opp_{name}": name
    for name in ("stage", "amount", "is_won", "is_closed", "close_date", "created_date")
}

FUNNEL_COLUMNS = f"""
    lead_id first_name last_name email company lead_source lead_status lead_score lead_created_at
    converted_opp_id converted_account_id converted_date is_converted
    total_activities campaigns_touched first_activity_date last_activity_date {" ".join(TOUCH_TYPES)}
    {" ".join(_FIRST_CAMPAIGN_COLUMNS)} {" ".join(_DEAL_OUTCOME_COLUMNS)}
    reached_mql reached_sql reached_opportunity reached_closed_won
""".split()


def engagement_measures(campaign_count: Column) -> list[Column]:
    """Return lead engagement aggregates. The caller supplies the campaign count, as it differs for streaming."""
    return named(
        total_activities=count("activity_id"),
        campaigns_touched=campaign_count,
        first_activity_date=F.min("activity_date"),
        last_activity_date=F.max("activity_date"),
        **count_by_label("activity_type", TOUCH_TYPES),
    )


def lead_engagement(activities: DataFrame) -> DataFrame:
    """Aggregate touches per lead: counts in total and by type, distinct campaigns, and first and last dates."""
    return activities.groupBy("lead_id").agg(
        *engagement_measures(count_distinct("campaign_id"))
    )


def with_campaign(activities: DataFrame, campaigns: DataFrame, how: str) -> DataFrame:
    """Join each touch to its campaign, adding the attributes as a ``campaign`` struct column."""
    campaign_lookup = campaigns.select(
        "campaign_id", struct(*_FIRST_CAMPAIGN_COLUMNS.values()).alias("campaign")
    )
    return lookup_join(activities, campaign_lookup, "campaign_id", how)


def first_campaign_measures() -> list[Column]:
    """Return first-touch campaign aggregates for ``with_campaign`` output, ignoring unmatched touches."""
    first_campaign = min_by(
        "campaign", when(isnotnull("campaign"), struct(*TOUCH_ORDER))
    )
    return [
        first_campaign[field].alias(name)
        for name, field in _FIRST_CAMPAIGN_COLUMNS.items()
    ]


def first_touch_attribution(activities: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attribute each lead to its earliest touch with a known campaign, breaking ties by lowest activity id."""
    return (
        with_campaign(activities, campaigns, "inner")
        .groupBy("lead_id")
        .agg(*first_campaign_measures())
    )


def flagged_leads(leads: DataFrame) -> DataFrame:
    """Add funnel flags from each lead's own fields. Flags are independent: a later step doesn't imply earlier ones."""
    has_deal = col("converted_opp_id").isNotNull()
    funnel_flags = {
        "is_converted": has_deal,
        "reached_mql": holds(col("status").isin(*MQL_STATUSES)),
        "reached_sql": holds(col("status").isin(*SQL_STATUSES)),
        "reached_opportunity": has_deal,
    }
    column_renames = {
        name: f"lead_{name}" for name in ("source", "status", "score", "created_at")
    }
    return leads.withColumns(funnel_flags).withColumnsRenamed(column_renames)


def with_touches(
    leads: DataFrame, activities: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add engagement metrics and the first-touch campaign to each lead. Leads with no touches get zero counts."""
    measures = (
        *engagement_measures(count_distinct_low_cardinality("campaign_id")),
        *first_campaign_measures(),
    )
    touch_summary = (
        with_campaign(activities, campaigns, "left").groupBy("lead_id").agg(*measures)
    )
    return leads.join(touch_summary, "lead_id", "left").fillna(
        0, ["total_activities", "campaigns_touched", *TOUCH_TYPES]
    )


def with_outcome(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the state of the deal that each lead converted to, and whether it was won."""
    outcomes = deals.select(*named(converted_opp_id="opp_id", **_DEAL_OUTCOME_COLUMNS))
    leads_with_outcomes = lookup_join(
        leads, outcomes, "converted_opp_id", spread_by="lead_id"
    )
    return leads_with_outcomes.withColumn(
        "reached_closed_won", holds(col("opp_is_won"))
    )


def fct_funnel(
    leads_with_outcomes: DataFrame, activities: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Enrich the output of ``with_outcome`` with touch metrics. Touches are joined last to shuffle them only once."""
    return with_touches(leads_with_outcomes, activities, campaigns).selectExpr(
        *FUNNEL_COLUMNS
    )
