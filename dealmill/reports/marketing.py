"""Reports for the funnel page, covering lead conversion and revenue. ``funnel`` is ``fct_funnel``.

Revenue is attributed at the lead grain, so a deal is counted once for each lead that converted to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, try_divide

from dealmill.functions.columns import named
from dealmill.functions.dates import month_of
from dealmill.functions.labels import first_matching_label, label_sort_key
from dealmill.functions.measures import count_rows, rounded_ratio, sum_where

# One entry per stage transition: (rate column, chart label, from-stage count column, to-stage count column).
_FUNNEL_TRANSITIONS = (
    ("lead_to_mql_pct", "Lead → MQL", "total_leads", "mqls"),
    ("mql_to_sql_pct", "MQL → SQL", "mqls", "sqls"),
    ("sql_to_opp_pct", "SQL → Opp", "sqls", "opportunities"),
    ("opp_to_won_pct", "Opp → Won", "opportunities", "closed_won"),
)

# Inclusive upper bound on the activity count of each engagement bucket; the last bucket starts at 16.
_BUCKET_LIMITS = {
    "0 activities": 0,
    "1-3 activities": 3,
    "4-7 activities": 7,
    "8-15 activities": 15,
}
_LAST_BUCKET = "15+ activities"


def funnel_summary(funnel: DataFrame) -> DataFrame:
    """Return one row of lead counts per stage and stage-to-stage conversion rates, which may exceed 1."""
    rates = {
        rate_col: try_divide(to_col, from_col)
        for rate_col, _, from_col, to_col in _FUNNEL_TRANSITIONS
    }
    return _count_funnel_stages(funnel).withColumns(rates)


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """Return the four stage-to-stage conversion rates as labelled percentages, rounded to one decimal place."""
    rates = {
        label: rounded_ratio(col(to_col) * 100, col(from_col), 1)
        for _, label, from_col, to_col in _FUNNEL_TRANSITIONS
    }
    return (
        _count_funnel_stages(funnel)
        .select(*named(**rates))
        .unpivot([], None, "stage", "conversion_rate")
    )


def source_performance(funnel: DataFrame) -> DataFrame:
    """Aggregate lead volume, MQLs, conversions and won revenue by lead source."""
    measures = named(
        total_leads=count_rows(),
        mqls=count_if("reached_mql"),
        converted=_converted_count(),
        won=count_if("reached_closed_won"),
        won_revenue=_won_revenue(),
        conversion_rate_pct=_converted_count() / count_rows(),
    )
    by_source = funnel.dropna(subset="lead_source").groupBy("lead_source")
    return by_source.agg(*measures).orderBy(desc("total_leads"), "lead_source")


def channel_roi(funnel: DataFrame) -> DataFrame:
    """Aggregate leads, conversions and won revenue by channel, using first-touch attribution."""
    measures = named(
        leads_touched=count_rows(),
        conversions=_converted_count(),
        revenue_influenced=_won_revenue(),
        conversion_rate_pct=_converted_count() / count_rows(),
    )
    attributed_leads = funnel.withColumn(
        "channel", col("first_campaign_channel")
    ).dropna(subset="channel")
    return (
        attributed_leads.groupBy("channel")
        .agg(*measures)
        .orderBy(desc("revenue_influenced"), "channel")
    )


def monthly_leads(funnel: DataFrame) -> DataFrame:
    """Count new leads by creation month, and how many of each cohort qualified or converted at any later time."""
    measures = named(
        new_leads=count_rows(),
        mqls=count_if("reached_mql"),
        converted=_converted_count(),
    )
    return (
        funnel.groupBy(month_of("lead_created_at").alias("month"))
        .agg(*measures)
        .orderBy(asc_nulls_last("month"))
    )


def engagement_vs_conversion(funnel: DataFrame) -> DataFrame:
    """Bucket leads by marketing activity count and compute each bucket's conversion rate."""
    rules = {
        bucket: col("total_activities") <= limit
        for bucket, limit in _BUCKET_LIMITS.items()
    }
    measures = named(
        lead_count=count_rows(),
        converted=_converted_count(),
        conversion_rate_pct=_converted_count() / count_rows(),
    )
    by_bucket = funnel.groupBy(
        first_matching_label(rules, _LAST_BUCKET).alias("engagement_bucket")
    )
    return by_bucket.agg(*measures).orderBy(
        label_sort_key("engagement_bucket", _BUCKET_LIMITS)
    )


def campaign_type_perf(funnel: DataFrame) -> DataFrame:
    """Aggregate leads, MQLs, conversions and won revenue by campaign type, using first-touch attribution."""
    measures = named(
        leads=count_rows(),
        mqls=count_if("reached_mql"),
        converted=_converted_count(),
        revenue=_won_revenue(),
    )
    attributed_leads = funnel.withColumn(
        "campaign_type", col("first_campaign_type")
    ).dropna(subset="campaign_type")
    return (
        attributed_leads.groupBy("campaign_type")
        .agg(*measures)
        .orderBy(desc("revenue"), "campaign_type")
    )


def _count_funnel_stages(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        *named(
            total_leads=count_rows(),
            mqls=count_if("reached_mql"),
            sqls=count_if("reached_sql"),
            opportunities=_converted_count(),
            closed_won=count_if("reached_closed_won"),
        )
    )


def _converted_count() -> Column:
    return count_if("reached_opportunity")


def _won_revenue() -> Column:
    return sum_where(col("reached_closed_won"), "opp_amount")
