"""Pipeline waterfall: a breakdown of open amount changes between consecutive deal snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label, holds
from dealmill.functions.measures import count_rows, coalesce_zero
from dealmill.vocabulary import CLOSED_STAGES, LOST_STAGE, WON_STAGE


def open_amount_waterfall(transitions: DataFrame) -> DataFrame:
    """Aggregate ``deals`` and ``amount_change`` by snapshot and ``movement``, with the snapshot's ``open_amount``.

    The input is ``History.transitions``. A deal is open in any stage but the two closed ones, and null
    amounts count as 0. Each changed deal that was or is open gets the first matching movement, so a
    snapshot's changes sum exactly to its total open amount minus the previous snapshot's.
    """
    before, after = col("before"), col("after")
    change = _open_deal_amount(after) - _open_deal_amount(before)
    movement_conditions = {
        "created": before.isNull(),
        "removed": after.isNull(),
        "reopened": ~_is_open(before),
        "won": after["stage"] == WON_STAGE,
        "lost": after["stage"] == LOST_STAGE,
        "raised": change > 0,
        "lowered": change < 0,
        "pushed_out": after["close_date"] > before["close_date"],
        "pulled_in": after["close_date"] < before["close_date"],
    }
    open_transitions = transitions.filter(_is_open(before) | _is_open(after))
    grouped = open_transitions.groupBy(
        "taken_on",
        first_matching_label(movement_conditions, "edited").alias("movement"),
    )
    totals = grouped.agg(*named(deals=count_rows(), amount_change=F.sum(change)))
    # An unpartitioned window is safe here: aggregation leaves at most ten rows per snapshot.
    return totals.withColumn(
        "open_amount", F.sum("amount_change").over(Window.orderBy("taken_on"))
    )


def _is_open(deal: Column) -> Column:
    return deal.isNotNull() & ~holds(deal["stage"].isin(*CLOSED_STAGES))


def _open_deal_amount(deal: Column) -> Column:
    return coalesce_zero(when(_is_open(deal), deal["amount"]))
