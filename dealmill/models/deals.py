"""The deal fact table and its stakeholder and lead attribution rollups. Inputs are staging views."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from dealmill.functions.columns import named
from dealmill.functions.dates import day
from dealmill.functions.labels import is_closed, size_segment
from dealmill.functions.measures import count_by_label, count_rows
from dealmill.models.accounts import select_account_attributes
from dealmill.models.calls import deal_call_summary
from dealmill.operators.joins import lookup_join
from dealmill.operators.rollups import join_rollups
from dealmill.vocabulary import STAKEHOLDER_ROLES, TOPIC_CATEGORIES

DEAL_COLUMNS = f"""
    opp_id opp_name stage amount close_date created_date lead_source forecast_category is_won is_closed
    competitor loss_reason days_in_stage next_step opportunity_type
    account_id account_name industry employee_count account_arr region account_segment owner_id
    total_calls completed_calls total_call_minutes avg_talk_ratio avg_questions_per_call
    calls_with_next_steps first_call_date last_call_date {" ".join(TOPIC_CATEGORIES)}
    stakeholder_count {" ".join(STAKEHOLDER_ROLES)} primary_contact_count
    attributed_lead_id attributed_lead_source cycle_days created_at
""".split()


def deal_stakeholders(contact_roles: DataFrame) -> DataFrame:
    """Count stakeholders per deal, in total and by role."""
    return contact_roles.groupBy("opp_id").agg(
        *named(
            stakeholder_count=count_rows(),
            **count_by_label("role", STAKEHOLDER_ROLES),
            primary_contact_count=count_if("is_primary"),
        )
    )


def deal_lead_attribution(leads: DataFrame) -> DataFrame:
    """Return the minimum id and source among each deal's converted leads. The two may come from different leads."""
    converted_leads = leads.select(
        *named(opp_id="converted_opp_id"), "lead_id", "source"
    ).dropna(subset="opp_id")
    return converted_leads.groupBy("opp_id").agg(
        *named(
            attributed_lead_id=F.min("lead_id"), attributed_lead_source=F.min("source")
        )
    )


def timed_deals(deals: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``cycle_days``, the days from creation to the close date, or to ``as_of`` if the deal is not closed."""
    end_date = when(is_closed(), col("close_date")).otherwise(day(as_of))
    cycle_days = datediff(end_date, "created_date").cast("bigint")
    return deals.withColumnRenamed("name", "opp_name").withColumn(
        "cycle_days", cycle_days
    )


def with_activity(
    deals: DataFrame,
    calls_with_topics: DataFrame,
    contact_roles: DataFrame,
    leads: DataFrame,
) -> DataFrame:
    """Add call metrics, topic mentions, stakeholder counts and lead attribution to each deal.

    Every child table is aggregated to one row per deal first, so the three joins share the same
    partitioning, and the optimizer can prune joins whose columns are unused downstream.
    """
    enriched = join_rollups(
        deals,
        "opp_id",
        [deal_call_summary(calls_with_topics), deal_stakeholders(contact_roles)],
    )
    return enriched.join(deal_lead_attribution(leads), "opp_id", "left")


def with_account(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add account attributes and the size segment. Deals with no matching account default to the largest segment."""
    return lookup_join(
        deals, select_account_attributes(accounts), "account_id"
    ).withColumn("account_segment", size_segment())


def fct_opportunities(deals_with_activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich the output of ``with_activity`` with account attributes, returning one row per deal."""
    return with_account(deals_with_activity, accounts).selectExpr(*DEAL_COLUMNS)
