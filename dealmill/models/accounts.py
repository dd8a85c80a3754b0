"""The account dimension and its supporting rollups. Inputs are staging views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from dealmill.functions.columns import named
from dealmill.functions.labels import is_lost, is_open, is_won, size_segment
from dealmill.functions.measures import count_rows, mean_where, coalesce_zero, sum_where
from dealmill.operators.rollups import join_rollups


def account_deal_stats(deals: DataFrame) -> DataFrame:
    """Aggregate deals per account: counts and amounts by status, and the first and last creation dates."""
    return deals.groupBy("account_id").agg(
        *named(
            total_opportunities=count_rows(),
            open_opportunities=count_if(is_open()),
            won_opportunities=count_if(is_won()),
            lost_opportunities=count_if(is_lost()),
            open_amount=coalesce_zero(sum_where(is_open(), "amount")),
            closed_won_revenue=coalesce_zero(sum_where(is_won(), "amount")),
            avg_won_deal_size=mean_where(is_won(), "amount"),
            first_opp_date=F.min("created_date"),
            last_opp_date=F.max("created_date"),
        )
    )


def account_contact_stats(contacts: DataFrame) -> DataFrame:
    """Count contacts, champions and economic buyers per account."""
    return contacts.groupBy("account_id").agg(
        *named(
            contact_count=count_rows(),
            champion_count=count_if(col("role") == "Champion"),
            economic_buyer_count=count_if(col("role") == "Economic Buyer"),
        )
    )


def dim_accounts(
    accounts: DataFrame, deals: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per account with its deal totals, contact counts and size segment."""
    rollups = [account_deal_stats(deals), account_contact_stats(contacts)]
    return join_rollups(accounts, "account_id", rollups).withColumn(
        "segment", size_segment()
    )


def select_account_attributes(accounts: DataFrame) -> DataFrame:
    """Select the account attributes used in fact tables, aliased to their fact table column names."""
    return accounts.select(
        "account_id",
        *named(account_name="name", account_arr="arr"),
        "industry",
        "employee_count",
        "region"
    )
