"""Backtest a stage-weighted forecast against past quarters."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from dealmill.functions.columns import named
from dealmill.functions.dates import day, quarter_of, quarter_start
from dealmill.functions.labels import is_closed, is_won
from dealmill.functions.measures import count_rows, coalesce_zero, sum_where
from dealmill.models.deal_history import open_deals_by_month


def forecast_backtest(
    deals: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare forecast and actual wins by stage for deals open at the start of each completed quarter.

    The forecast is the open amount times the stage's win rate over all prior quarters, and is null for
    a stage with no history. Inputs are staging views.
    """
    quarter = col("snapshot_date")
    is_past_quarter_start = (quarter == quarter_of("snapshot_date")) & (
        quarter < day(quarter_start(as_of))
    )
    open_deals = open_deals_by_month(deals, history, as_of).filter(
        is_past_quarter_start
    )
    won_in_quarter = is_closed() & is_won() & (quarter_of("close_date") == quarter)
    outcomes = open_deals.groupBy(quarter.alias("quarter"), "stage").agg(
        *named(
            open_deals=count_rows(),
            open_amount=coalesce_zero(F.sum("amount")),
            won_deals=count_if(won_in_quarter),
            won_amount=coalesce_zero(sum_where(won_in_quarter, "amount")),
        )
    )
    prior_window = (
        Window.partitionBy("stage")
        .orderBy("quarter")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.sum("open_deals").over(prior_window)
    rates = {
        "past_cases": coalesce_zero(prior_count),
        "win_rate": F.sum("won_deals").over(prior_window) / prior_count,
    }
    forecast = col("open_amount") * col("win_rate")
    forecast_columns = {
        "forecast_amount": forecast,
        "forecast_ratio": try_divide(forecast, "won_amount"),
    }
    return outcomes.withColumns(rates).withColumns(forecast_columns)
