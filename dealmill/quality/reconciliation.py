"""Raw-to-staging reconciliation: every raw row is either retained in staging or quarantined with a drop reason."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from dealmill.concurrency import map_concurrently
from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import count_rows
from dealmill.models.snapshot import Snapshot
from dealmill.models.staging import CLEANERS, FeedCleaner
from dealmill.operators.joins import null_safe_semi_join, null_safe_anti_join, union_all
from dealmill.sources.scratch import pin, scratch_scope
from dealmill.sources.store import StoredTable, TableStore


def get_dropped_rows(
    raw_df: DataFrame, cleaner: FeedCleaner, as_of: datetime
) -> DataFrame:
    """Return the unmodified rows that a cleaner drops, each tagged with the first matching ``drop_reason``."""
    reason = first_matching_label(
        {name: ~condition for name, condition in cleaner.conditions(as_of).items()}
    )
    invalid_df = raw_df.withColumn("drop_reason", reason).filter(
        col("drop_reason").isNotNull()
    )
    if cleaner.one_per_key is None:
        return invalid_df
    superseded_df = _get_superseded_rows(cleaner.usable(raw_df, as_of), cleaner)
    return invalid_df.unionByName(
        superseded_df.withColumn("drop_reason", lit("superseded"))
    )


def reconcile(snapshot: Snapshot, quarantine: TableStore) -> DataFrame:
    """Publish each feed's dropped rows to ``quarantine`` and return row counts by feed and outcome."""

    def quarantine_dropped_rows(feed: str) -> StoredTable:
        return quarantine.write(
            feed, get_dropped_rows(snapshot.raw[feed], CLEANERS[feed], snapshot.as_of)
        )

    with scratch_scope(quarantine.spark):
        written_tables = map_concurrently(
            quarantine.spark, quarantine_dropped_rows, CLEANERS
        )
    quarantined = quarantine.publish(
        written_tables, {"as_of": snapshot.as_of.isoformat()}
    )
    outcomes = union_all(
        df.select(*named(table_name=lit(feed), outcome=outcome))
        for feed in CLEANERS
        for df, outcome in (
            (snapshot.staged(feed), lit("kept")),
            (quarantined[feed], "drop_reason"),
        )
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        count_rows().alias("row_count")
    )


def _get_superseded_rows(valid_df: DataFrame, cleaner: FeedCleaner) -> DataFrame:
    """Return the rows removed by deduplication.

    A ``row_number`` window would send all rows for a key to one task. Instead, give each row with a duplicate
    key a unique ID, materialize the result to keep the IDs stable, and anti-join against the retained rows.
    """
    key = cleaner.one_per_key.key
    duplicate_keys = valid_df.groupBy(*key).count().filter(col("count") > 1)
    duplicates_df = pin(
        null_safe_semi_join(valid_df, duplicate_keys, key).withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    return null_safe_anti_join(
        duplicates_df, cleaner.choose(duplicates_df), ["_serial"]
    ).drop("_serial")
