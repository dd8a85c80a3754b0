"""Predict each active account's probability of churn, defined as no product usage in the next quarter."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    lag,
    lead,
    month,
    months_between,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.dates import day, quarter_of, quarter_start
from dealmill.functions.labels import first_matching_label, holds, size_segment
from dealmill.functions.measures import count_rows, sum_where
from dealmill.scoring.classifier import ScoringResult, fit_and_score, log_scale_features

_TRAINING_QUARTERS = 3


def score_churn(
    monthly_usage: DataFrame, accounts: DataFrame, as_of: datetime
) -> ScoringResult:
    """Fit and apply the churn model, with one example per account and quarter with usage.

    Each example's ``cutoff`` is the start of the following quarter. The cutoff at the start of
    ``as_of``'s quarter is scored, the previous one is held out for testing, and the three before
    that are used for training. ``monthly_usage`` has one row per account and month.
    """
    score_cutoff = day(quarter_start(as_of))
    test_cutoff = day(quarter_start(as_of, -1))
    earliest_cutoff = day(quarter_start(as_of, -1 - _TRAINING_QUARTERS))
    cutoff = col("cutoff")
    split = first_matching_label(
        {"score": cutoff == score_cutoff, "test": cutoff == test_cutoff}, "train"
    )
    label = when(cutoff < score_cutoff, ~col("active_next_quarter"))
    quarterly_usage = active_quarters(monthly_usage).filter(
        cutoff.between(earliest_cutoff, score_cutoff)
    )
    account_usage = quarterly_usage.join(accounts, "account_id")
    examples = account_usage.withColumns(
        {"split": split, "label": label, "segment": size_segment()}
    )

    recent_events = col("recent_events")
    count_cols = (
        "recent_events",
        "first_month_events",
        "last_month_events",
        "prior_events",
        "peak_users",
        "peak_features",
    )
    numeric_features = {
        **log_scale_features(*count_cols, "active_months", "employee_count", "arr"),
        "months_since_use": months_between("cutoff", "last_active_month"),
        "first_month_share": col("first_month_events") / recent_events,
        "last_month_share": col("last_month_events") / recent_events,
        "share_of_half_year": recent_events / (recent_events + col("prior_events")),
    }
    output_cols = ["account_id", "cutoff", "split", "label", "recent_events"]
    return fit_and_score(
        examples, output_cols, numeric_features, ["segment"], "churn_probability"
    )


def active_quarters(monthly_usage: DataFrame) -> DataFrame:
    """Aggregate usage by account and active quarter, keyed by the first day of the next quarter (``cutoff``).

    Also adds the previous quarter's event count and a flag for activity in the next quarter.
    """
    month_in_quarter = (month("usage_month") - 1) % 3
    quarterly_usage = monthly_usage.groupBy(
        "account_id", add_months(quarter_of("usage_month"), 3).alias("cutoff")
    ).agg(
        *named(
            recent_events=F.sum("total_events"),
            first_month_events=sum_where(month_in_quarter == 0, "total_events"),
            last_month_events=sum_where(month_in_quarter == 2, "total_events"),
            active_months=count_rows(),
            last_active_month=F.max("usage_month"),
            peak_users=F.max("active_users"),
            peak_features=F.max("unique_features_used"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("cutoff")
    active_prior_quarter = lag("cutoff").over(account_window) == add_months(
        "cutoff", -3
    )
    return quarterly_usage.withColumns(
        {
            "prior_events": when(
                active_prior_quarter, lag("recent_events").over(account_window)
            ).otherwise(0),
            "active_next_quarter": holds(
                lead("cutoff").over(account_window) == add_months("cutoff", 3)
            ),
        }
    )
