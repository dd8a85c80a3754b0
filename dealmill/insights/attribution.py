"""Conversion and revenue attribution for campaigns and channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label, holds
from dealmill.functions.measures import count_rows, coalesce_zero, relative_change
from dealmill.models.funnel import TOUCH_ORDER
from dealmill.operators.joins import lookup_join
from dealmill.operators.markov import compute_pass_through_probabilities
from dealmill.operators.rollups import join_rollups
from dealmill.operators.sequences import with_next_value
from dealmill.sources.scratch import pin

# Markov states for a lead's path. Channel names are prefixed to avoid collisions with the reserved states.
_START = "start"
_CONVERTED = "converted"
_DROPPED = "dropped"
_CHANNEL_PREFIX = "via "


def campaign_return(campaigns: DataFrame, funnel: DataFrame) -> DataFrame:
    """Compute cost per lead and ROI for each campaign using first-touch attribution.

    A won deal's amount is split equally among its leads with a first-touch campaign to avoid double counting.
    """
    won_deal_id = when(col("reached_closed_won"), col("converted_opp_id"))
    attributed_leads = funnel.dropna(subset="first_campaign_id")
    campaign_deals = attributed_leads.groupBy(
        *named(campaign_id="first_campaign_id", won_deal=won_deal_id)
    ).agg(
        *named(
            leads=count_rows(),
            conversions=count_if("reached_opportunity"),
            amount=F.max(when(col("reached_closed_won"), col("opp_amount"))),
        )
    )
    # Each deal's window partition has one row per campaign, regardless of its lead count.
    revenue_share = (
        col("amount").cast("double")
        * col("leads")
        / F.sum("leads").over(Window.partitionBy("won_deal"))
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("leads", "conversions", "won_revenue")
    )
    totals = (
        campaign_deals.withColumn("won_revenue", revenue_share)
        .groupBy("campaign_id")
        .agg(*sum_exprs)
    )
    revenue = coalesce_zero("won_revenue")
    return join_rollups(
        campaigns.select("campaign_id", "channel", "cost"), "campaign_id", [totals]
    ).withColumns(
        {
            "won_revenue": revenue,
            "cost_per_lead": try_divide("cost", "leads"),
            "return_on_cost": relative_change(revenue, col("cost")),
        }
    )


def channel_removal_attribution(
    leads: DataFrame, activities: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Attribute conversions by removal effect: the drop in conversion probability when a channel is removed.

    Each lead's touches up to conversion form a channel path, and the transitions across all paths define
    a Markov chain. Removing a channel eliminates exactly the converting paths that pass through it.
    """
    touches = pin(_path_touches(leads, activities, campaigns))
    transitions = pin(_count_channel_transitions(touches))
    probabilities = compute_pass_through_probabilities(transitions, _START, _CONVERTED)
    baseline_prob = (
        probabilities.filter(col("state") == _START).agg(F.sum("chance")).scalar()
    )
    total_drop = (
        probabilities.filter(col("state") != _START).agg(F.sum("chance")).scalar()
    )
    conversions = (
        transitions.filter(col("target") == _CONVERTED).agg(F.sum("count")).scalar()
    )

    reach = touches.groupBy("channel").agg(
        count_distinct("lead_id").alias("leads_touched")
    )
    channel_stats = reach.join(probabilities, _state("channel") == col("state"), "left")
    prob_drop = coalesce_zero("chance")
    attribution_columns = named(
        removal_effect=try_divide(prob_drop, baseline_prob),
        attributed_conversions=conversions * try_divide(prob_drop, total_drop),
    )
    return channel_stats.select("channel", "leads_touched", *attribution_columns)


def _path_touches(
    leads: DataFrame, activities: DataFrame, campaigns: DataFrame
) -> DataFrame:
    touches = lookup_join(
        activities,
        campaigns.select("campaign_id", "channel").dropna(),
        "campaign_id",
        "inner",
    )
    outcomes = leads.select(
        "lead_id", "converted_date", isnotnull("converted_opp_id").alias("converted")
    )
    is_after_conversion = holds(
        col("activity_date").cast("date") > col("converted_date")
    )
    eligible_touches = lookup_join(touches, outcomes, "lead_id", "inner").filter(
        ~is_after_conversion
    )
    return eligible_touches.select("lead_id", "converted", "channel", *TOUCH_ORDER)


def _count_channel_transitions(touches: DataFrame) -> DataFrame:
    steps = with_next_value(touches, "lead_id", TOUCH_ORDER, "channel", "next_channel")
    target = coalesce(
        _state("next_channel"),
        first_matching_label({_CONVERTED: col("converted")}, _DROPPED),
    )
    transitions = (
        steps.groupBy(*named(source=_state("channel"), target=target))
        .count()
        .filter("source != target")
    )
    # A channel's inflow equals its outflow, so any outflow beyond the inflow from other channels counts path starts.
    signed_counts = array(
        struct(*named(target="source", count="count")),
        struct(*named(target="target", count=-col("count"))),
    )
    net_outflow = (
        transitions.select(inline(signed_counts))
        .groupBy("target")
        .agg(F.sum("count").alias("count"))
    )
    return transitions.unionByName(
        net_outflow.filter(col("count") > 0).withColumn("source", lit(_START))
    )


def _state(channel_column: str) -> Column:
    return concat(lit(_CHANNEL_PREFIX), channel_column)
