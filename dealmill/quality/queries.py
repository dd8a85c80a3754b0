"""Data quality jobs that run directly on a directory of Parquet feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealmill.models.snapshot import Snapshot
from dealmill.quality.checks import check_report, check_violations
from dealmill.quality.reconciliation import reconcile
from dealmill.quality.rules import RULES, Rule
from dealmill.sources.feeds import feed_session, parquet_feeds
from dealmill.sources.scratch import frees_scratch
from dealmill.sources.store import open_store


def quality_report(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the failure count for each not-null, unique and foreign key rule on the raw feeds."""
    return check_report(parquet_feeds(spark, data_dir), rules)


@frees_scratch
def quality_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """List the null keys, duplicate keys and orphan rows that violate the rules, for the feed owners to fix."""
    return check_violations(
        parquet_feeds(feed_session(spark, data_dir), data_dir), rules
    )


def staging_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    location: str | None = None,
) -> DataFrame:
    """Count each feed's retained rows and its dropped rows by drop reason.

    Dropped rows are quarantined at ``location`` (a scratch directory by default).
    """
    return reconcile(
        Snapshot.from_folder(spark, data_dir, as_of), open_store(spark, location)
    )
