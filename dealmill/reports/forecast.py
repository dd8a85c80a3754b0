"""Reports for the forecast page. ``deals`` is ``fct_opportunities`` and ``reps`` is ``dim_reps``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count_if, desc, lit, when

from dealmill.functions.columns import named
from dealmill.functions.dates import quarter_of
from dealmill.functions.labels import (
    is_closed,
    is_lost,
    is_open,
    is_won,
    label_sort_key,
)
from dealmill.functions.measures import count_rows, mean_where, sum_where
from dealmill.reports.outcomes import win_rate
from dealmill.vocabulary import FORECAST_CATEGORIES, FORECAST_WEIGHTS

_LEADERBOARD_COLUMNS = """
    rep_name closed_won_revenue open_amount commit_amount best_case_amount won_deals win_rate avg_deal_size
    total_calls completed_calls
""".split()


def forecast_summary(deals: DataFrame) -> DataFrame:
    """Aggregate open and booked deals by forecast category, highest confidence first."""
    forecast_deals = deals.filter(is_open() | (col("forecast_category") == "Closed"))
    measures = named(
        deal_count=count_rows(),
        total_amount=F.sum("amount"),
        avg_deal_size=avg("amount"),
    )
    totals = forecast_deals.groupBy("forecast_category").agg(*measures)
    return totals.orderBy(
        label_sort_key("forecast_category", FORECAST_CATEGORIES), "forecast_category"
    )


def weighted_forecast(
    deals: DataFrame, weights: Mapping[str, float] = FORECAST_WEIGHTS
) -> DataFrame:
    """Return unweighted and weighted open amounts by forecast category. A missing weight is treated as 0."""
    totals = (
        deals.filter(is_open())
        .groupBy("forecast_category")
        .agg(F.sum("amount").alias("unweighted"))
    )
    weighted = lit(0.0)
    for category, weight in weights.items():
        # Decimal arithmetic keeps a weight such as 0.9 exact.
        product = col("unweighted") * lit(str(weight)).cast("decimal(17,12)")
        weighted = when(
            col("forecast_category") == category, product.cast("double")
        ).otherwise(weighted)
    sort_key = label_sort_key("forecast_category", weights)
    return totals.withColumn("weighted", weighted).orderBy(
        sort_key, "forecast_category"
    )


def quarterly_trends(deals: DataFrame) -> DataFrame:
    """Sum won, open and lost amounts by quarter of the actual or expected close date."""
    measures = named(
        closed_won=sum_where(is_won(), "amount"),
        still_open=sum_where(is_open(), "amount"),
        closed_lost=sum_where(is_lost(), "amount"),
        won_count=count_if(is_won()),
    )
    return (
        deals.groupBy(quarter_of("close_date").alias("quarter"))
        .agg(*measures)
        .orderBy("quarter")
    )


def rep_performance(reps: DataFrame) -> DataFrame:
    """Rank reps by closed-won revenue."""
    return reps.select(*_LEADERBOARD_COLUMNS).orderBy(
        desc("closed_won_revenue"), "rep_name"
    )


def rep_commit(reps: DataFrame) -> DataFrame:
    """Return reps with a positive commit or best-case amount, ordered by commit amount descending."""
    reps_with_forecast = reps.filter(
        (col("commit_amount") > 0) | (col("best_case_amount") > 0)
    )
    report = reps_with_forecast.select(
        "rep_name",
        "commit_amount",
        "best_case_amount",
        "open_amount",
        "closed_won_revenue",
    )
    return report.orderBy(desc("commit_amount"), "rep_name")


def source_win_rate(deals: DataFrame) -> DataFrame:
    """Return win rate, won revenue and average days to win by the deal's lead source."""
    measures = named(
        deals=count_rows(),
        won=count_if(is_won()),
        won_revenue=sum_where(is_won(), "amount"),
        win_rate_pct=win_rate(),
        avg_cycle_days=mean_where(is_won(), "cycle_days"),
    )
    by_source = deals.dropna(subset="lead_source").groupBy("lead_source")
    return by_source.agg(*measures).orderBy(desc("won_revenue"), "lead_source")


def velocity_by_segment(deals: DataFrame) -> DataFrame:
    """Return the average sales cycle of won and lost deals by account segment, shortest won cycle first."""
    measures = named(
        avg_won_cycle_days=mean_where(is_won(), "cycle_days"),
        avg_lost_cycle_days=mean_where(is_lost(), "cycle_days"),
        avg_won_amount=mean_where(is_won(), "amount"),
    )
    by_segment = deals.filter(is_closed()).groupBy("account_segment")
    return by_segment.agg(*measures).orderBy(
        asc_nulls_last("avg_won_cycle_days"), "account_segment"
    )
