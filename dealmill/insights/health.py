"""Churn and expansion signals for paying accounts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.functions.columns import named
from dealmill.functions.dates import day, quarter_start
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import relative_change, sum_where
from dealmill.operators.rollups import join_rollups


def account_health(
    accounts: DataFrame, usage: DataFrame, calls: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each paying account's usage across the last two complete quarters and add recent call signals.

    The inputs are ``dim_accounts``, ``fct_product_usage`` and ``fct_calls``.
    """
    prior_start, recent_start, end = (
        day(quarter_start(as_of, offset)) for offset in (-2, -1, 0)
    )
    month = col("usage_month")
    call_date = col("call_date").cast("date")
    quarterly_totals = named(
        recent_events=sum_where(month >= recent_start, "total_events"),
        prior_events=sum_where(month < recent_start, "total_events"),
    )
    signal_columns = ("risk_mentions", "buying_signal_mentions")
    recent_calls = calls.filter((call_date >= recent_start) & (call_date < end))
    rollups = [
        usage.filter((month >= prior_start) & (month < end))
        .groupBy("account_id")
        .agg(*quarterly_totals),
        recent_calls.groupBy("account_id").agg(
            *(F.sum(name).alias(name) for name in signal_columns)
        ),
    ]
    paying_accounts = accounts.filter(col("arr") > 0).select(
        "account_id", "segment", "arr", "open_amount", "champion_count"
    )

    recent = col("recent_events")
    prior = col("prior_events")
    state_conditions = {
        "inactive": recent + prior == 0,
        "silent": recent == 0,
        "declining": recent < prior,
        "growing": recent > prior,
    }
    trend_columns = named(
        usage_change=relative_change(recent, prior),
        usage_state=first_matching_label(state_conditions, "steady"),
    )
    return join_rollups(paying_accounts, "account_id", rollups).select(
        *paying_accounts.columns, recent, prior, *trend_columns, *signal_columns
    )
