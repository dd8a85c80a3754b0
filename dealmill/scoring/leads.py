"""Predict each lead's conversion probability from its first two weeks of activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from dealmill.functions.columns import named
from dealmill.functions.dates import day, quarter_start
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import count_by_label, count_rows
from dealmill.models.funnel import TOUCH_ORDER
from dealmill.operators.joins import lookup_join
from dealmill.operators.rollups import join_rollups
from dealmill.scoring.classifier import ScoringResult, fit_and_score, log_scale_features
from dealmill.vocabulary import ACTIVITY_TYPES

EARLY_PERIOD = timedelta(days=14)


def score_leads(
    leads: DataFrame, activities: DataFrame, campaigns: DataFrame, as_of: datetime
) -> ScoringResult:
    """Score all leads, training on those more than four quarters old and testing on the next three quarters.

    Inputs are staging views. Lead status and score rise as a lead converts, so only its source and
    early touches are used as features to avoid target leakage.
    """
    created_date = col("created_at").cast("date")
    split_rules = {
        "train": created_date < day(quarter_start(as_of, -4)),
        "test": created_date < day(quarter_start(as_of, -1)),
    }
    label = when(split_rules["test"], isnotnull("converted_opp_id"))
    labelled_leads = leads.select(
        "lead_id",
        "source",
        *named(split=first_matching_label(split_rules, "score"), label=label),
    )

    activity_type_by_col = {
        activity_type.lower().replace(" ", "_") + "_touches": activity_type
        for activity_type in ACTIVITY_TYPES
    }
    lead_touches = lookup_join(
        activities, leads.select("lead_id", "created_at"), "lead_id", "inner"
    )
    early_touches = lead_touches.filter(
        col("activity_date") < col("created_at") + EARLY_PERIOD
    )
    enriched_touches = lookup_join(
        early_touches, campaigns.select("campaign_id", "channel", "type"), "campaign_id"
    )
    first_touch = F.min(struct(*TOUCH_ORDER, "channel", "type"))
    touch_features = enriched_touches.groupBy("lead_id").agg(
        *named(
            early_touches=count_rows(),
            **count_by_label("activity_type", activity_type_by_col),
        ),
        *named(
            first_channel=first_touch["channel"],
            first_campaign_type=first_touch["type"],
        ),
    )
    return fit_and_score(
        join_rollups(labelled_leads, "lead_id", [touch_features]),
        keep=["lead_id", "split", "label", "early_touches"],
        numbers=log_scale_features("early_touches", *activity_type_by_col),
        categories=["source", "first_channel", "first_campaign_type"],
        probability="conversion_probability",
    )
