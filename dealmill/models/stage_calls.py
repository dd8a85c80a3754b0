"""Point-in-time join of sales calls to deal stages. Inputs are staging views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from dealmill.functions.columns import named
from dealmill.operators.intervals import point_in_interval_join

_CALL_COLUMNS = ("call_id", "opp_id", "owner_id", "call_date", "disposition")
_STAGE_INTERVAL_COLUMNS = ("stage", "entered_at", "exited_at")


def fct_stage_calls(calls: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Return one row per call and stage interval containing it. An unmatched call gets one row with null stage columns.

    ``covering_stays`` is the call's number of matching intervals, ``days_into_stage`` the calendar days since
    the interval began, and ``call_number`` the call's position in the interval, ordered by time and then id.
    Intervals may overlap. Duplicate history rows count once.
    """
    intervals = stage_history.select("opp_id", *_STAGE_INTERVAL_COLUMNS)
    joined = point_in_interval_join(
        calls.select(*_CALL_COLUMNS),
        intervals,
        "opp_id",
        "call_date",
        _STAGE_INTERVAL_COLUMNS[1:],
    )
    days = datediff(col("call_date").cast("date"), col("entered_at").cast("date")).cast(
        "bigint"
    )
    metrics = named(
        covering_stays="covering", days_into_stage=days, call_number="number"
    )
    return joined.select(*_CALL_COLUMNS, *_STAGE_INTERVAL_COLUMNS, *metrics)
