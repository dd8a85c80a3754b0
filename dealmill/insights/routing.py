"""Lead-to-account matching and routing to account owners. Inputs are staging views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows
from dealmill.functions.text import non_empty, normalize_search_text
from dealmill.operators.joins import lookup_join
from dealmill.sources.scratch import pin


def route_leads(
    leads: DataFrame, accounts: DataFrame, contacts: DataFrame, users: DataFrame
) -> DataFrame:
    """Match unconverted leads to accounts, returning the first matching ``method`` and its ``candidates`` count.

    ``email`` matches the address of a contact or product user. ``domain`` matches an account with more
    than half of the known addresses at the lead's domain, which rules out public email providers.
    ``company`` matches the account name. A lead is assigned only if there is exactly one candidate.
    """
    owners = accounts.select("account_id", "owner_id")
    raw_emails = contacts.select("account_id", "email").unionByName(
        users.select("account_id", "email")
    )
    account_emails = pin(
        lookup_join(
            _with_email_domain(raw_emails).dropna().distinct(),
            owners,
            "account_id",
            "inner",
        )
    )
    domain_totals = account_emails.groupBy("domain").agg(
        count_distinct("email").alias("addresses")
    )
    account_domain_counts = lookup_join(
        account_emails.groupBy("domain", "account_id", "owner_id").count(),
        domain_totals,
        "domain",
    )
    candidates_by_method = {
        "email": account_emails,
        "domain": account_domain_counts.filter(2 * col("count") > col("addresses")),
        "company": accounts.withColumn(
            "company", non_empty(normalize_search_text("name"))
        ),
    }

    unconverted = leads.filter(
        isnull("converted_opp_id") & isnull("converted_account_id")
    )
    routed = _with_email_domain(
        unconverted.select(
            "lead_id", "email", normalize_search_text("company").alias("company")
        )
    )
    for method, candidates in candidates_by_method.items():
        unique_match_fields = {
            name: when(count_rows() == 1, F.min(name)) for name in owners.columns
        }
        match_struct = struct(
            *named(method=lit(method), candidates=count_rows(), **unique_match_fields)
        )
        matches = candidates.groupBy(method).agg(match_struct.alias(f"by_{method}"))
        routed = lookup_join(routed, matches, method, spread_by="lead_id")
    first_matches = routed.withColumn(
        "verdict", coalesce(*(f"by_{method}" for method in candidates_by_method))
    )
    return first_matches.select("lead_id", "verdict.*").fillna(
        {"method": "none", "candidates": 0}
    )


def _with_email_domain(df: DataFrame) -> DataFrame:
    """Normalize ``email`` and add its ``domain``. Both are null if nothing follows the last ``@``."""
    address = normalize_search_text("email")
    domain = non_empty(substring_index(address, "@", -1))
    return df.withColumns(
        {"email": when(domain.isNotNull(), address), "domain": domain}
    )
