"""Extract search requests and classify them by input type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import count_rows
from dealmill.functions.text import normalize_search_text


def extract_searches(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Extract the user-entered strings to resolve to accounts: lead company names and sign-up emails."""
    companies = raw_tables["leads"].select(*named(search_text="company"))
    return companies.unionByName(
        raw_tables["product_users"].select(*named(search_text="email"))
    )


def classify(searches: DataFrame) -> DataFrame:
    """Return the normalised ``search_value``, ``input_type`` and ``requests`` count per distinct ``search_text``."""
    request_counts = (
        searches.dropna(subset="search_text")
        .groupBy("search_text")
        .agg(count_rows().alias("requests"))
    )
    normalised = request_counts.withColumn(
        "search_value", normalize_search_text("search_text")
    )
    return normalised.select(
        "search_text", "search_value", input_type().alias("input_type"), "requests"
    )


def input_type() -> Column:
    """Classify ``search_value`` as an ``email``, an ``id`` (Unicode decimal digits only) or a ``name``."""
    value = col("search_value")
    return first_matching_label(
        {"email": value.contains("@"), "id": value.rlike(r"\A\p{Nd}+\z")}, "name"
    )
