"""The call fact table and the call and topic rollups. Inputs are staging views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from dealmill.functions.columns import named
from dealmill.functions.measures import (
    count_distinct_low_cardinality,
    count_rows,
    mean_where,
    coalesce_zero,
    sum_where,
)
from dealmill.models.accounts import select_account_attributes
from dealmill.operators.joins import lookup_join
from dealmill.operators.rollups import join_rollups
from dealmill.vocabulary import TOPIC_CATEGORIES

CALL_COLUMNS = """
    call_id call_date duration_minutes direction call_type disposition num_participants talk_ratio_rep
    longest_monologue_sec question_count next_steps_mentioned
    opp_id opp_name opp_stage opp_amount forecast_category account_id account_name industry region owner_id
    unique_topics unique_categories total_mentions competitor_mentions pricing_mentions risk_mentions
    security_mentions buying_signal_mentions objection_mentions technical_mentions
""".split()


def is_completed() -> Column:
    """Return a predicate that matches completed calls."""
    return col("disposition") == "Completed"


def call_topic_summary(trackers: DataFrame) -> DataFrame:
    """Aggregate trackers per call: distinct topic and category counts, and mentions in total and by category."""
    mention_measures = {
        measure: coalesce_zero(
            sum_where(col("tracker_category").isin(*categories), "mention_count")
        )
        for measure, categories in TOPIC_CATEGORIES.items()
    }
    return trackers.groupBy("call_id").agg(
        *named(
            unique_topics=count_distinct_low_cardinality("tracker_name"),
            unique_categories=count_distinct_low_cardinality("tracker_category"),
            total_mentions=coalesce_zero(F.sum("mention_count")),
            **mention_measures,
        )
    )


def join_call_topics(calls: DataFrame, trackers: DataFrame) -> DataFrame:
    """Join each call to its topic summary, filling in zeros for calls with no detected topics."""
    return join_rollups(calls, "call_id", [call_topic_summary(trackers)])


def deal_call_stats(calls: DataFrame) -> DataFrame:
    """Aggregate calls per deal: counts, completed-call duration and talk ratio, and first and last call dates."""
    return calls.groupBy("opp_id").agg(*_call_measures())


def deal_topic_mentions(calls: DataFrame, trackers: DataFrame) -> DataFrame:
    """Sum topic mentions by category across each deal's calls. Deals with no detected topics are omitted."""
    return (
        calls.join(call_topic_summary(trackers), "call_id")
        .groupBy("opp_id")
        .agg(*_topic_totals())
    )


def deal_call_summary(calls_with_topics: DataFrame) -> DataFrame:
    """Compute the ``deal_call_stats`` and ``deal_topic_mentions`` measures in one pass over ``join_call_topics``."""
    return calls_with_topics.groupBy("opp_id").agg(*_call_measures(), *_topic_totals())


def fct_calls(
    calls_with_topics: DataFrame, deals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Enrich the output of ``join_call_topics`` with deal and account attributes, which are null if unmatched."""
    deal_columns = named(opp_name="name", opp_stage="stage", opp_amount="amount")
    deals = deals.select("opp_id", *deal_columns, "forecast_category", "account_id")
    # Join accounts to deals first so that the larger calls table is shuffled only once.
    deals_with_accounts = lookup_join(
        deals, select_account_attributes(accounts), "account_id"
    )
    return lookup_join(calls_with_topics, deals_with_accounts, "opp_id").selectExpr(
        *CALL_COLUMNS
    )


def _call_measures() -> list[Column]:
    return named(
        total_calls=count_rows(),
        completed_calls=count_if(is_completed()),
        total_call_minutes=coalesce_zero(sum_where(is_completed(), "duration_minutes")),
        avg_talk_ratio=mean_where(is_completed(), "talk_ratio_rep"),
        avg_questions_per_call=mean_where(is_completed(), "question_count"),
        calls_with_next_steps=count_if("next_steps_mentioned"),
        first_call_date=F.min("call_date"),
        last_call_date=F.max("call_date"),
    )


def _topic_totals() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in TOPIC_CATEGORIES]
