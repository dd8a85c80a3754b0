"""Open pipeline and won revenue reports for the overview page. ``deals`` is ``fct_opportunities``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc

from dealmill.functions.columns import named
from dealmill.functions.dates import month_of
from dealmill.functions.labels import is_open, is_won, label_sort_key
from dealmill.functions.measures import count_rows, mean_where, sum_where
from dealmill.vocabulary import OPEN_STAGES


def deal_summary(deals: DataFrame) -> DataFrame:
    """Return one row of KPIs: deal counts, open amount, won revenue, and average size and sales cycle of won deals."""
    return deals.agg(
        *named(
            total_opportunities=count_rows(),
            open_deals=count_if(is_open()),
            won_deals=count_if(is_won()),
            open_amount=sum_where(is_open(), "amount"),
            closed_won_revenue=sum_where(is_won(), "amount"),
            avg_won_deal_size=mean_where(is_won(), "amount"),
            avg_sales_cycle_days=mean_where(is_won(), "cycle_days"),
        )
    )


def stage_distribution(deals: DataFrame) -> DataFrame:
    """Aggregate open deal count and amount by stage, in sales pipeline order."""
    by_stage = deals.filter(is_open()).groupBy("stage")
    totals = by_stage.agg(*named(deal_count=count_rows(), total_amount=F.sum("amount")))
    return totals.orderBy(label_sort_key("stage", OPEN_STAGES), "stage")


def monthly_deals(deals: DataFrame) -> DataFrame:
    """Aggregate deals by creation month. Won revenue is attributed to the creation month, not the close month."""
    by_month = deals.groupBy(month_of("created_date").alias("month"))
    return by_month.agg(
        *named(**_amount_measures(), deals_created=count_rows())
    ).orderBy("month")


def segment_deals(deals: DataFrame) -> DataFrame:
    """Aggregate open amount, won revenue and average won deal size by account segment."""
    measures = named(
        deals=count_rows(),
        **_amount_measures(),
        avg_deal_size=mean_where(is_won(), "amount")
    )
    return (
        deals.groupBy("account_segment")
        .agg(*measures)
        .orderBy(desc("open_amount"), "account_segment")
    )


def region_deals(deals: DataFrame) -> DataFrame:
    """Aggregate open amount and won revenue by sales region, excluding deals with a null region."""
    by_region = deals.dropna(subset="region").groupBy("region")
    return by_region.agg(*named(deals=count_rows(), **_amount_measures())).orderBy(
        desc("open_amount"), "region"
    )


def _amount_measures() -> dict[str, Column]:
    return {
        "open_amount": sum_where(is_open(), "amount"),
        "closed_won": sum_where(is_won(), "amount"),
    }
