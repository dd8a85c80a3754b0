"""The sales rep dimension and its supporting rollups. Inputs are staging views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_distinct, count_if, lit

from dealmill.functions.columns import named
from dealmill.functions.labels import is_closed, is_lost, is_open, is_won
from dealmill.functions.measures import (
    count_rows,
    mean_where,
    coalesce_zero,
    rounded_ratio,
    sum_where,
)
from dealmill.models.calls import is_completed
from dealmill.operators.rollups import join_rollups

ROSTER_SCHEMA = "owner_id bigint, rep_name string"


def build_default_roster(accounts: DataFrame) -> DataFrame:
    """Build a default roster of distinct account owners, named ``Rep <id>``, since there is no rep feed."""
    owners = accounts.select("owner_id").dropna().distinct()
    return owners.withColumn(
        "rep_name", concat(lit("Rep "), col("owner_id").cast("string"))
    )


def rep_deal_metrics(deals: DataFrame) -> DataFrame:
    """Aggregate deals per owner: counts by status, booked and forecast amounts, win rate and distinct accounts.

    The commit and best-case amounts depend only on forecast category, regardless of whether a deal is open.
    """
    category = col("forecast_category")
    return deals.groupBy("owner_id").agg(
        *named(
            total_opportunities=count_rows(),
            open_opportunities=count_if(is_open()),
            won_deals=count_if(is_won()),
            lost_deals=count_if(is_lost()),
            open_amount=coalesce_zero(sum_where(is_open(), "amount")),
            closed_won_revenue=coalesce_zero(sum_where(is_won(), "amount")),
            commit_amount=coalesce_zero(sum_where(category == "Commit", "amount")),
            best_case_amount=coalesce_zero(
                sum_where(category == "Best Case", "amount")
            ),
            avg_deal_size=mean_where(is_won(), "amount"),
            win_rate=coalesce_zero(
                rounded_ratio(count_if(is_won()), count_if(is_closed()), 3)
            ),
            accounts_worked=count_distinct("account_id"),
        )
    )


def rep_call_metrics(calls: DataFrame) -> DataFrame:
    """Aggregate calls per owner: counts, and the average duration, talk ratio and questions of completed calls."""
    return calls.groupBy("owner_id").agg(
        *named(
            total_calls=count_rows(),
            completed_calls=count_if(is_completed()),
            avg_call_duration=mean_where(is_completed(), "duration_minutes"),
            avg_talk_ratio=mean_where(is_completed(), "talk_ratio_rep"),
            avg_questions_per_call=mean_where(is_completed(), "question_count"),
        )
    )


def dim_reps(roster: DataFrame, deals: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per roster entry. Reps with no activity get zeros, and owners not on the roster are excluded."""
    rollups = [rep_deal_metrics(deals), rep_call_metrics(calls)]
    reps = join_rollups(roster.select("owner_id", "rep_name"), "owner_id", rollups)
    return reps.withColumn("win_rate", coalesce_zero("win_rate"))
