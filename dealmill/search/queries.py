"""Entry points that run each account resolution step on a directory of Parquet feeds.

By default, the searches are the company names entered by leads and the sign-up emails of
product users.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dealmill.models.snapshot import Snapshot
from dealmill.operators.joins import union_all
from dealmill.search.catalog import get_searchable_values
from dealmill.search.matching import PreparedSearches
from dealmill.search.requests import classify, extract_searches
from dealmill.search.resolution import link_accounts, prepare_snapshot, score_matches
from dealmill.sources.feeds import parquet_feeds
from dealmill.sources.scratch import frees_scratch

_MATCH_KEY = ("search_text", "table_name", "column_name", "match_rank")


def classify_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct search as an email, an id or a name."""
    return classify(extract_searches(parquet_feeds(spark, data_dir)))


def search_index(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all searchable values in the marts and staging layers."""
    snapshot = Snapshot.from_folder(spark, data_dir, as_of)
    layers = {"marts": snapshot.marts(), "staging": snapshot.staging()}
    return union_all(
        get_searchable_values(layers[name]).select(lit(name).alias("layer"), "*")
        for name in layers
    )


@frees_scratch
def match_records(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top ten mart records per search and column."""
    searches, matches = _mart_matches(
        spark, Snapshot.in_small_tasks(spark, data_dir, as_of)
    )
    detail_columns = ("role", "record_id", "usage_month", "matched_value", "is_exact")
    return searches.for_each_spelling(matches).select(*_MATCH_KEY, *detail_columns)


@frees_scratch
def score_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the matched mart records that link to an account, each with a confidence, reason and label."""
    snapshot = Snapshot.in_small_tasks(spark, data_dir, as_of)
    searches, matches = _mart_matches(spark, snapshot)
    scored = score_matches(
        searches.for_each_spelling(link_accounts(matches, snapshot.dim_accounts))
    )
    detail_columns = (
        "account_id",
        "account_name",
        "confidence",
        "reason",
        "matched_value",
        "matched_record",
    )
    return scored.select(*_MATCH_KEY, *detail_columns)


@frees_scratch
def resolve_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    searches: DataFrame | None = None,
) -> DataFrame:
    """Return ranked candidate accounts for each search from the marts, falling back to staging."""
    prepared, resolver = prepare_snapshot(
        spark, Snapshot.in_small_tasks(spark, data_dir, as_of), searches
    )
    return resolver.resolve(prepared)


@frees_scratch
def ambiguous_searches(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return searches that match multiple accounts equally well and need manual review before outreach."""
    searches, resolver = prepare_snapshot(
        spark, Snapshot.in_small_tasks(spark, data_dir, as_of).pin_deals()
    )
    return resolver.ambiguous(searches)


def _mart_matches(
    spark: SparkSession, snapshot: Snapshot
) -> tuple[PreparedSearches, DataFrame]:
    searches, resolver = prepare_snapshot(spark, snapshot)
    return searches, resolver.within_reach("marts", searches.values).match(
        searches.values
    )
