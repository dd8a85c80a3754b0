"""Stage durations and transitions. ``history`` is ``stg_stage_history`` and ``deals`` is ``fct_opportunities``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, percentile_approx

from dealmill.concurrency import run_concurrently
from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label, is_lost, is_open, is_won
from dealmill.functions.measures import count_rows, coalesce_zero, sum_where
from dealmill.operators.joins import lookup_join
from dealmill.operators.markov import AbsorbingChain
from dealmill.operators.sequences import with_next_value
from dealmill.sources.literals import literal_table
from dealmill.vocabulary import CLOSED_STAGES, LOST_STAGE, OPEN_STAGES, WON_STAGE

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def stage_duration_percentiles(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the count, mean, median and p90 of completed stage durations in days, by segment and stage."""
    completed_stages = history.dropna(subset=["exited_at", "days_in_stage"]).filter(
        ~col("stage").isin(*CLOSED_STAGES)
    )
    durations = lookup_join(
        completed_stages, deals.select("opp_id", "account_segment"), "opp_id", "inner"
    )
    quantiles = percentile_approx("days_in_stage", [0.5, 0.9], QUANTILE_ACCURACY)
    measures = named(
        stays=count_rows(),
        avg_days=avg("days_in_stage"),
        p50_days=quantiles[0],
        p90_days=quantiles[1],
    )
    return durations.groupBy("account_segment", "stage").agg(*measures)


def stage_moves(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Count transitions from each open stage to another open stage, won or lost, by segment.

    The final outcome comes from ``deals``. The last stage of a deal with no outcome yields no transition.
    """
    open_history = history.filter(col("stage").isin(*OPEN_STAGES)).dropna(
        subset="entered_at"
    )
    order_by = ["entered_at", "stage_history_id", "stage"]
    stage_pairs = with_next_value(
        open_history.select("opp_id", *order_by),
        "opp_id",
        order_by,
        "stage",
        "next_stage",
    )
    outcome = first_matching_label({WON_STAGE: is_won(), LOST_STAGE: is_lost()}).alias(
        "ending"
    )
    joined = lookup_join(
        stage_pairs,
        deals.select("opp_id", "account_segment", outcome),
        "opp_id",
        "inner",
    )
    transitions = joined.withColumn(
        "next_stage", coalesce("next_stage", "ending")
    ).filter("next_stage != stage")
    return transitions.groupBy("account_segment", "stage", "next_stage").agg(
        count_rows().alias("moves")
    )


def stage_win_probability(history: DataFrame, deals: DataFrame) -> DataFrame:
    """Estimate the win probability and probability-weighted open amount per segment and open stage.

    Each segment is a Markov chain over the observed transitions, which accounts for skips and regressions.
    """
    open_amounts = [
        coalesce_zero(sum_where(is_open() & (col("stage") == stage), "amount"))
        for stage in OPEN_STAGES
    ]
    # Safe to collect: segments and stages are fixed lists, so both results have a few dozen rows at any scale.
    transition_counts, segment_amounts = run_concurrently(
        deals.sparkSession,
        lambda: stage_moves(history, deals).collect(),
        lambda: deals.groupBy("account_segment").agg(*open_amounts).collect(),
    )
    rows = []
    for segment, *amounts in segment_amounts:
        transitions = {
            (row.stage, row.next_stage): row.moves
            for row in transition_counts
            if row.account_segment == segment
        }
        chain = AbsorbingChain(transitions, WON_STAGE)
        for stage, amount in zip(OPEN_STAGES, amounts):
            outgoing_count = sum(
                count for (source, _), count in transitions.items() if source == stage
            )
            rows.append((segment, stage, outgoing_count, chain.chance(stage), amount))
    schema = "account_segment string, stage string, moves bigint, win_probability double, open_amount bigint"
    probabilities = literal_table(deals.sparkSession, schema, rows)
    return probabilities.withColumn(
        "expected_amount", col("open_amount") * col("win_probability")
    )
