"""The person dimension: contacts, leads and product users matched by email. Inputs are staging views."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import (
    count_by_label,
    count_rows,
    coalesce_zero,
    sum_where,
)
from dealmill.functions.text import normalize_search_text
from dealmill.operators.joins import lookup_join
from dealmill.operators.rollups import join_rollups
from dealmill.vocabulary import PLACEHOLDER_EMAILS

# Record types in order of precedence for choosing a person's account, which is also their alphabetical order.
_RECORD_TYPES = {
    "contact_records": "contact",
    "lead_records": "lead",
    "user_records": "user",
}


def dim_people(
    staging: Mapping[str, DataFrame],
    ignored_emails: Collection[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Return one row per person with their account, record counts by type, and deal, touch and event counts.

    Email matching ignores case and surrounding whitespace. A record with a missing or ignored email
    is treated as a separate person, with a fallback key such as ``lead:7``.
    """

    def build_records(
        record_type: str, df: DataFrame, id_column: str, *extra_columns: str
    ) -> DataFrame:
        normalized_email = normalize_search_text("email")
        is_matchable = ~normalized_email.isin(
            [normalize_search_text(lit(email)) for email in ignored_emails]
        )
        person_key = coalesce(
            when(is_matchable, normalized_email),
            concat(lit(f"{record_type}:"), id_column),
        )
        return df.select(
            *named(person_key=person_key, kind=lit(record_type), id=id_column),
            "account_id",
            *extra_columns,
        )

    def build_records_with_activity(
        record_type: str,
        df: DataFrame,
        id_column: str,
        activity_view: str,
        time_column: str,
    ) -> DataFrame:
        activity = (
            staging[activity_view]
            .groupBy(id_column)
            .agg(*named(actions=count_rows(), last_active_at=F.max(time_column)))
        )
        return build_records(
            record_type,
            df.join(activity, id_column, "left"),
            id_column,
            "actions",
            "last_active_at",
        )

    def sum_actions(record_type: str) -> Column:
        return coalesce_zero(sum_where(col("kind") == record_type, "actions"))

    contacts = build_records("contact", staging["stg_contacts"], "contact_id")
    staged_leads = staging["stg_leads"].withColumnRenamed(
        "converted_account_id", "account_id"
    )
    leads = build_records_with_activity(
        "lead", staged_leads, "lead_id", "stg_lead_activities", "activity_date"
    )
    staged_users = staging["stg_product_users"]
    users = build_records_with_activity(
        "user", staged_users, "product_user_id", "stg_product_events", "event_timestamp"
    )

    measures = named(
        account_id=min_by(
            "account_id", when(isnotnull("account_id"), struct("kind", "id"))
        ),
        **count_by_label("kind", _RECORD_TYPES),
        total_activities=sum_actions("lead"),
        total_events=sum_actions("user"),
        last_active_at=F.max("last_active_at"),
    )
    people = (
        leads.union(users)
        .unionByName(contacts, allowMissingColumns=True)
        .groupBy("person_key")
        .agg(*measures)
    )
    roles = lookup_join(
        staging["stg_contact_roles"].select(*named(id="contact_id"), "opp_id"),
        contacts,
        "id",
        "inner",
    )
    deal_counts = roles.groupBy("person_key").agg(
        count_distinct("opp_id").alias("deal_count")
    )
    metric_columns = (
        "deal_count",
        "total_activities",
        "total_events",
        "last_active_at",
    )
    return join_rollups(people, "person_key", [deal_counts]).select(
        "person_key", "account_id", *_RECORD_TYPES, *metric_columns
    )
