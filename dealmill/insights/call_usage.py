"""Account product usage around each sales call. Inputs are staging views.

Calls map to accounts through their deal. Calls without a known deal are retained but match no events.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, explode, lit, when

from dealmill.functions.columns import named
from dealmill.functions.dates import day
from dealmill.functions.measures import relative_change, sum_where
from dealmill.operators.joins import lookup_join
from dealmill.operators.timelines import as_of_join, sum_over_intervals
from dealmill.sources.scratch import pin

LIFT_DAYS = 14

_CALL_COLUMNS = ("call_id", "opp_id", "call_date", "call_type")


def last_use_before_calls(
    calls: DataFrame, deals: DataFrame, events: DataFrame
) -> DataFrame:
    """As-of join each call to its account's latest product event, with the calendar days since as ``idle_days``.

    Timestamp ties are broken by the highest event id. The event columns are null if no event matches.
    """
    event_columns = named(
        last_used_at="event_timestamp", last_event_id="event_id", last_feature="feature"
    )
    account_calls = _join_accounts(calls, deals)
    matched = as_of_join(
        account_calls,
        events.select("account_id", *event_columns),
        "account_id",
        ("call_date", "last_used_at"),
    )
    idle_days = datediff(
        col("call_date").cast("date"), col("last_used_at").cast("date")
    )
    return matched.withColumn("idle_days", idle_days.cast("bigint"))


def usage_around_calls(
    calls: DataFrame,
    deals: DataFrame,
    events: DataFrame,
    as_of: datetime,
    days: int = LIFT_DAYS,
) -> DataFrame:
    """Count the account's product events in the ``days`` before and after each call, excluding the call date.

    ``usage_lift_pct`` is the relative change as a fraction. It is null if there were no events before
    the call, or if the post-call window is incomplete at ``as_of``.
    """
    call_date = col("call_date").cast("date")
    is_after = col("is_after")
    exploded_calls = _join_accounts(calls, deals).withColumn(
        "is_after", explode(lit([False, True]))
    )
    start = date_add(call_date, when(is_after, 1).otherwise(-days))
    periods = exploded_calls.withColumns({"start": start, "end": date_add(start, days)})
    dated_events = events.withColumn("used_on", col("event_timestamp").cast("date"))
    event_counts = sum_over_intervals(
        periods,
        dated_events,
        "account_id",
        "used_on",
        ("start", "end"),
        {"events": lit(1)},
    )

    totals = named(
        events_before=sum_where(~is_after, "events"),
        events_after=sum_where(is_after, "events"),
    )
    change = relative_change(col("events_after"), col("events_before"))
    lift = when(date_add(call_date, days) < day(as_of), change)
    return (
        event_counts.groupBy(*_CALL_COLUMNS, "account_id")
        .agg(*totals)
        .withColumn("usage_lift_pct", lift)
    )


def _join_accounts(calls: DataFrame, deals: DataFrame) -> DataFrame:
    deal_accounts = deals.select("opp_id", "account_id")
    return pin(
        lookup_join(
            calls.select(*_CALL_COLUMNS), deal_accounts, "opp_id", spread_by="call_id"
        )
    )
