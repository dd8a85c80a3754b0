"""Point-in-time snapshots of open deals at the start of each month, reconstructed from the stage history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_date,
    month,
    sequence,
    when,
    year,
)

from dealmill.functions.dates import day
from dealmill.functions.labels import is_closed
from dealmill.operators.ranking import first_per_key
from dealmill.vocabulary import CLOSED_STAGES

SNAPSHOT_COLUMNS = "snapshot_date opp_id owner_id account_segment amount stage days_in_stage age_days".split()


def open_deals_by_month(
    deals: DataFrame, stage_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per deal and month start (``snapshot_date``) on which it was open, up to ``as_of``.

    ``stage`` is the last open stage entered before that date, and ``days_in_stage`` is the days since entry;
    both are null if there is none. ``age_days`` counts from deal creation. Other columns keep current values.

    Stage history is first deduplicated to the latest entry per deal and month. The resulting intervals are
    exploded into monthly rows only after the last shuffle.
    """
    entries = stage_history.filter(~col("stage").isin(*CLOSED_STAGES)).dropna(
        subset="entered_at"
    )
    entries_with_month = entries.withColumn(
        "since", _month_index(col("entered_at")) + 1
    )
    latest = first_per_key(
        entries_with_month,
        ["opp_id", "since"],
        [desc("entered_at"), desc("stage_history_id"), "stage"],
    )
    transitions = latest.select(
        "opp_id", "since", "stage", col("entered_at").cast("date").alias("entered")
    )
    # Add a null placeholder row per deal to cover the period before its first recorded stage.
    transitions = transitions.unionByName(
        deals.select("opp_id"), allowMissingColumns=True
    )
    intervals = transitions.withColumn(
        "until", lead("since").over(Window.partitionBy("opp_id").orderBy("since")) - 1
    )

    first_month = greatest("since", _month_index(col("created_date")) + 1)
    last_month = least(
        "until",
        when(is_closed(), _month_index(col("close_date"))),
        _month_index(day(as_of)),
    )
    open_intervals = (
        deals.drop("stage").join(intervals, "opp_id").filter(first_month <= last_month)
    )
    deal_months = open_intervals.withColumn(
        "month", explode(sequence(first_month, last_month))
    )
    date = make_date(floor(col("month") / 12), col("month") % 12 + 1, lit(1))
    durations = {
        "days_in_stage": datediff(date, "entered"),
        "age_days": datediff(date, "created_date"),
    }
    snapshots = deal_months.withColumns(
        {
            "snapshot_date": date,
            **{name: days.cast("bigint") for name, days in durations.items()},
        }
    )
    return snapshots.drop("since", "until", "entered", "month")


def fct_deal_snapshots(
    deals: DataFrame, stage_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the ``open_deals_by_month`` mart from ``fct_opportunities`` and the stage history staging view."""
    return open_deals_by_month(deals, stage_history, as_of).select(*SNAPSHOT_COLUMNS)


def _month_index(timestamp: Column) -> Column:
    return 12 * year(timestamp.cast("date")) + month(timestamp.cast("date")) - 1
