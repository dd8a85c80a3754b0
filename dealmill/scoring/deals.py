"""Predict each deal's win probability."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from dealmill.functions.dates import day, quarter_start
from dealmill.functions.labels import first_matching_label, holds, is_closed, is_won
from dealmill.scoring.classifier import ScoringResult, fit_and_score, log_scale_features
from dealmill.vocabulary import STAKEHOLDER_ROLES, TOPIC_CATEGORIES

# Stage, forecast category, loss reason, next step and all close-related columns are excluded to avoid target leakage.
_SIZE_FEATURES = ("amount", "employee_count", "account_arr")
_CALL_FEATURES = (
    "total_calls",
    "completed_calls",
    "total_call_minutes",
    "avg_questions_per_call",
)
_STAKEHOLDER_FEATURES = (
    "stakeholder_count",
    "primary_contact_count",
    *STAKEHOLDER_ROLES,
)
_CATEGORICAL_FEATURES = (
    "lead_source",
    "competitor",
    "opportunity_type",
    "industry",
    "region",
    "account_segment",
)


def score_deals(deals: DataFrame, as_of: datetime) -> ScoringResult:
    """Score ``fct_opportunities``, training on closed deals and holding out those closed in the last two quarters."""
    in_train_period = col("close_date") < day(quarter_start(as_of, -2))
    split = first_matching_label(
        {"train": is_closed() & in_train_period, "test": is_closed()}, "score"
    )
    examples = deals.withColumns(
        {"split": split, "label": when(is_closed(), holds(is_won()))}
    )
    numeric_features = {
        **log_scale_features(
            *_SIZE_FEATURES, *_CALL_FEATURES, *TOPIC_CATEGORIES, *_STAKEHOLDER_FEATURES
        ),
        "talk_ratio": col("avg_talk_ratio"),
        "held_share": try_divide("completed_calls", "total_calls"),
        "next_step_share": try_divide("calls_with_next_steps", "total_calls"),
    }
    return fit_and_score(
        examples,
        ["opp_id", "split", "label"],
        numeric_features,
        _CATEGORICAL_FEATURES,
        "win_probability",
    )
