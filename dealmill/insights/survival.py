"""Survival analysis of deal time to close, with open deals treated as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, product

from dealmill.functions.columns import named
from dealmill.functions.labels import holds, is_closed, is_won
from dealmill.functions.measures import count_rows


def close_curves(deals: DataFrame, group_by: str = "account_segment") -> DataFrame:
    """Estimate the probability that a deal is open, won or lost by each observed closing age, per group.

    Uses the Aalen-Johansen estimator for competing risks. Averages over closed deals are biased low,
    since slow deals are still open. Here an open deal is ``at_risk`` up to its age and then censored.
    Closed deals that aren't won count as lost, and negative ages are excluded. ``deals`` is
    ``fct_opportunities``. It is pre-aggregated by age, so a window partition has at most one row per day.
    """
    outcomes = named(
        won=count_if(is_closed() & is_won()),
        lost=count_if(is_closed() & ~holds(is_won())),
    )
    grouped_by_age = deals.filter("cycle_days >= 0").groupBy(
        group_by, *named(age_days="cycle_days")
    )
    age_window = Window.partitionBy(group_by).orderBy("age_days")
    at_risk = F.sum("deals").over(
        Window.partitionBy(group_by).orderBy(desc("age_days"))
    )
    event_table = (
        grouped_by_age.agg(count_rows().alias("deals"), *outcomes)
        .withColumn("at_risk", at_risk)
        .filter("won + lost > 0")
    )

    survival_curve = event_table.withColumn(
        "open_share", product(expr("(at_risk - won - lost) / at_risk")).over(age_window)
    )
    weighted = survival_curve.withColumn(
        "weight", lag("open_share", default=1.0).over(age_window) / col("at_risk")
    )
    cumulative_incidence = {
        f"{name}_share": F.sum(col(name) * col("weight")).over(age_window)
        for name in ("won", "lost")
    }
    return weighted.select(
        group_by,
        "age_days",
        "at_risk",
        "won",
        "lost",
        "open_share",
        *named(**cumulative_incidence),
    )
