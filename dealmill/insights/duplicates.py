"""Entity resolution for accounts and company names. Inputs are staging views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows, coalesce_zero
from dealmill.functions.text import normalize_search_text, collapse_whitespace
from dealmill.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from dealmill.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    splittable_join,
    union_all,
)
from dealmill.operators.ranking import top_k_per_key
from dealmill.operators.similarity import find_similar_texts


def similar_account_names(
    leads: DataFrame, accounts: DataFrame, threshold: float = 0.8, k: int = 3
) -> DataFrame:
    """Fuzzy match each lead company name to the top ``k`` accounts that meet the similarity ``threshold``.

    Uses cosine similarity of trigram sets, ignoring case and spacing. Ties are broken by the lowest account id.
    """
    companies = (
        leads.select("company")
        .dropna()
        .distinct()
        .withColumn("text", collapse_whitespace(normalize_search_text("company")))
    )
    account_names = accounts.select(
        "account_id",
        *named(
            account_name="name", text=collapse_whitespace(normalize_search_text("name"))
        )
    )
    pairs = find_similar_texts(
        companies, account_names, threshold, k, tie_break="account_id"
    )

    # Among accounts with the same name, only the k lowest ids can reach the top k.
    candidates = top_k_per_key(
        account_names.dropna(subset="text"), ["text"], ["account_id"], k, "namesake"
    )
    matches = splittable_join(
        pairs, candidates.withColumnRenamed("text", "right_text"), ["right_text"]
    )
    # For a given company this is monotonic in the similarity, and equal ratios tie exactly in floating point.
    rank_score = col("shared") * col("shared") / col("right_size")
    top_matches = top_k_per_key(
        matches, ["left_text"], [rank_score.desc(), "account_id"], k, "match_rank"
    )
    similarity = col("shared") / sqrt(col("left_size") * col("right_size"))
    company_matches = splittable_join(
        companies.withColumnRenamed("text", "left_text"), top_matches, ["left_text"]
    )
    return company_matches.select(
        "company",
        "match_rank",
        "account_id",
        "account_name",
        similarity.alias("similarity"),
    )


def related_account_groups(
    accounts: DataFrame, contacts: DataFrame, users: DataFrame
) -> DataFrame:
    """Group accounts into connected components linked by shared names or emails.

    Each account gets its group's id (the lowest account id), size and total recurring revenue.
    """
    account_emails = (
        contacts.select("account_id", "email")
        .unionByName(users.select("account_id", "email"))
        .dropna()
    )
    sources = {
        "name": accounts,
        "email": null_safe_semi_join(account_emails, accounts, ["account_id"]),
    }
    match_keys = union_all(
        table.select(
            "account_id", *named(kind=lit(column), value=normalize_search_text(column))
        )
        for column, table in sources.items()
    )
    edges = build_edges_by_shared_value(
        match_keys.filter(col("value") != ""), "account_id", ["kind", "value"]
    )
    components = connected_components(edges).withColumnRenamed("node", "account_id")
    members = accounts.join(components, "account_id", "left").select(
        "account_id", coalesce("component", "account_id").alias("group_id"), "arr"
    )
    totals = members.groupBy("group_id").agg(
        *named(group_size=count_rows(), group_arr=coalesce_zero(F.sum("arr")))
    )
    return lookup_join(members.drop("arr"), totals, "group_id")
