"""Win/loss analysis reports for the deals page. ``deals`` is ``fct_opportunities``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, try_divide

from dealmill.functions.columns import named
from dealmill.functions.labels import (
    first_matching_label,
    is_closed,
    is_lost,
    is_won,
    label_sort_key,
)
from dealmill.functions.measures import count_rows
from dealmill.functions.text import to_like_pattern
from dealmill.operators.joins import lookup_join
from dealmill.vocabulary import CLOSED_STAGES, OPEN_STAGES

_DEAL_LIST_COLUMNS = """
    opp_id opp_name account_name account_segment stage amount close_date total_calls competitor cycle_days
""".split()


def win_rate() -> Column:
    """Return the ratio of won deals to closed deals, or null if there are no closed deals."""
    return try_divide(count_if(is_won()), count_if(is_closed()))


def win_loss(deals: DataFrame) -> DataFrame:
    """Aggregate deal count, amount, sales cycle length and calls by outcome (won, lost or open)."""
    outcome = first_matching_label({"Won": is_won(), "Lost": is_lost()}, "Open")
    measures = named(
        deal_count=count_rows(),
        total_amount=F.sum("amount"),
        avg_deal_size=avg("amount"),
        avg_cycle_days=avg("cycle_days"),
        avg_calls_per_deal=avg("total_calls"),
    )
    return (
        deals.groupBy(outcome.alias("outcome"))
        .agg(*measures)
        .orderBy(desc("total_amount"), "outcome")
    )


def win_rate_segment(deals: DataFrame) -> DataFrame:
    """Compute the win rate by account segment, highest first."""
    measures = named(
        won=count_if(is_won()),
        lost=count_if(is_lost()),
        total_closed=count_if(is_closed()),
        win_rate_pct=win_rate(),
    )
    return (
        deals.groupBy("account_segment")
        .agg(*measures)
        .orderBy(desc("win_rate_pct"), "account_segment")
    )


def loss_reasons(deals: DataFrame) -> DataFrame:
    """Aggregate lost deal count and amount by non-null loss reason, most frequent first."""
    lost_with_reason = deals.filter(is_lost()).dropna(subset="loss_reason")
    measures = named(
        deal_count=count_rows(),
        total_amount_lost=F.sum("amount"),
        avg_deal_size=avg("amount"),
    )
    return (
        lost_with_reason.groupBy("loss_reason")
        .agg(*measures)
        .orderBy(desc("deal_count"), "loss_reason")
    )


def competitor_analysis(deals: DataFrame) -> DataFrame:
    """Compute wins, losses, win rate and average competitor mentions in a deal's calls, by competitor."""
    measures = named(
        deals=count_rows(),
        won=count_if(is_won()),
        lost=count_if(is_lost()),
        win_rate_pct=win_rate(),
        avg_competitor_mentions=avg("competitor_mentions"),
    )
    return (
        deals.dropna(subset="competitor")
        .groupBy("competitor")
        .agg(*measures)
        .orderBy(desc("deals"), "competitor")
    )


def call_insights(deals: DataFrame) -> DataFrame:
    """Average call metrics and topic mentions for won and lost deals, weighting each closed deal equally."""
    outcome = first_matching_label({"Won": is_won()}, "Lost")
    measures = named(
        avg_calls=avg("total_calls"),
        avg_total_minutes=avg("total_call_minutes"),
        avg_rep_talk_ratio=avg("avg_talk_ratio"),
        avg_questions=avg("avg_questions_per_call"),
        avg_next_steps_calls=avg("calls_with_next_steps"),
        avg_competitor_mentions=avg("competitor_mentions"),
        avg_pricing_mentions=avg("pricing_mentions"),
        avg_risk_mentions=avg("risk_mentions"),
    )
    return deals.filter(is_closed()).groupBy(outcome.alias("outcome")).agg(*measures)


def stage_conversion(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the fraction of deals reaching each stage that were eventually won. Both inputs are staging views.

    The outcome comes from ``deals`` because a lost deal's stage history can also contain the won stage.
    """
    deal_stages = (
        history.filter(~col("stage").isin(*CLOSED_STAGES))
        .select("opp_id", "stage")
        .distinct()
    )
    by_stage = lookup_join(
        deal_stages, deals.select("opp_id", "is_won"), "opp_id", "inner"
    ).groupBy("stage")
    won_count = count_if(is_won())
    rates = by_stage.agg(
        *named(
            total_deals=count_rows(),
            eventually_won=won_count,
            pct_eventually_won=won_count / count_rows(),
        )
    )
    return rates.orderBy(label_sort_key("stage", OPEN_STAGES), "stage")


def filtered_deals(deals: DataFrame, segment: str = "%", k: int = 50) -> DataFrame:
    """Return the ``k`` largest deals whose segment fully matches ``segment`` (``%`` and ``_`` are LIKE wildcards)."""
    matching_deals = deals.filter(col("account_segment").like(to_like_pattern(segment)))
    return (
        matching_deals.select(*_DEAL_LIST_COLUMNS)
        .orderBy(desc("amount"), "opp_id")
        .limit(k)
    )
