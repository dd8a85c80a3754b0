"""Ingest product events, storing each id once in either the events table or the quarantine table.

A redelivered event is an exact duplicate, so it always falls in the same month as the original. Batches are
therefore deduplicated against the stored tables, with no time limit, reading back only the id column for
the batch's months. The same check makes replaying a fully or partially written batch idempotent.
"""

import secrets
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from dealmill.concurrency import run_concurrently
from dealmill.functions.columns import named
from dealmill.functions.dates import timestamp_ntz_or_now, month_of
from dealmill.functions.labels import first_matching_label
from dealmill.functions.measures import count_rows
from dealmill.operators.joins import null_safe_semi_join, null_safe_anti_join
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import pin, scratch_scope
from dealmill.streaming.runner import Inbox, start_stream

_EVENT_SCHEMA = FEED_SCHEMAS["product_events"]


class EventLanding:
    """Two plain Parquet tables under one location: ``events`` partitioned by month and ``quarantine`` by outcome."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def events(self) -> DataFrame:
        """Return the accepted events in their raw form."""
        return self._read("events", "event_month date").drop("event_month")

    def quarantine(self) -> DataFrame:
        """Return the rejected events, with the rejection reason in ``outcome``."""
        return self._read("quarantine", "outcome string")

    def summary(self) -> DataFrame:
        """Count stored events and distinct accounts by outcome and date."""
        stored = (
            self.events()
            .withColumn("outcome", lit("accepted"))
            .unionByName(self.quarantine())
        )
        by_day = stored.groupBy(
            "outcome", col("event_timestamp").cast("date").alias("event_date")
        )
        return by_day.agg(
            *named(events=count_rows(), accounts=count_distinct("account_id"))
        )

    def append_unseen(self, labeled_events: DataFrame) -> None:
        """Append the events labeled by ``with_outcome`` whose ids aren't already stored."""
        batch = labeled_events.withColumn("event_month", month_of("event_timestamp"))
        with scratch_scope(self.spark):
            # Duplicates are rare, so materializing their ids first lets the anti join avoid a shuffle.
            duplicate_ids = pin(
                null_safe_semi_join(
                    self._possible_repeats(batch),
                    batch.select("event_id").distinct(),
                    ["event_id"],
                )
            )
            new_events = pin(
                null_safe_anti_join(batch, duplicate_ids, ["event_id"]).distinct()
            )
            is_accepted = col("outcome") == "accepted"
            run_concurrently(
                self.spark,
                lambda: self._append(
                    "events",
                    new_events.filter(is_accepted).drop("outcome"),
                    "event_month",
                ),
                lambda: self._append(
                    "quarantine",
                    new_events.filter(~is_accepted).drop("event_month"),
                    "outcome",
                ),
            )

    def _append(self, name: str, rows: DataFrame, partition_col: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        writer = (
            rows.hint("rebalance", partition_col)
            .write.mode("append")
            .partitionBy(partition_col)
        )
        # Use a random attempt id: Hadoop commits everything in an attempt's directory, even a killed job's files.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.folder.resolve(name))

    def _possible_repeats(self, batch: DataFrame) -> DataFrame:
        """Return candidate duplicates: the stored ids within the batch's months and id range."""
        batch_stats = batch.agg(
            collect_set("event_month"), F.min("event_id"), F.max("event_id")
        )
        months, min_id, max_id = batch_stats.first()
        events = self._read(
            "events", "event_month date", {f"event_month={month}" for month in months}
        )
        stored_ids = events.select("event_id").unionByName(
            self.quarantine().select("event_id")
        )
        return stored_ids.filter(col("event_id").between(min_id, max_id))

    def _read(
        self, name: str, partition_ddl: str, include: Collection[str] | None = None
    ) -> DataFrame:
        folder = self.folder.child(name)
        schema = f"{_EVENT_SCHEMA}, {partition_ddl}"
        partitions = [
            entry
            for entry in folder.names()
            if "=" in entry and (include is None or entry in include)
        ]
        if not partitions:
            return literal_table(self.spark, schema, []).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", folder.location)
        return reader.parquet(*map(folder.resolve, partitions))


def with_outcome(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add an ``outcome`` column with each raw event's first matching rejection reason, or ``accepted``."""
    rejection_rules = {
        "no_user": col("product_user_id").isNull(),
        "no_time": col("event_timestamp").isNull(),
        "future": col("event_timestamp") > timestamp_ntz_or_now(as_of),
    }
    return events.withColumn(
        "outcome", first_matching_label(rejection_rules, "accepted")
    )


def start_event_ingest(
    inbox: Inbox, landing_zone: EventLanding, as_of: datetime | None = None
) -> StreamingQuery:
    """Start ingesting events. Those after ``as_of`` (default: the micro-batch timestamp) are quarantined."""
    labeled_events = with_outcome(
        inbox.read(landing_zone.spark, "product_events"), as_of
    )
    return start_stream(
        labeled_events,
        inbox,
        landing_zone.folder.location,
        lambda batch, _: landing_zone.append_unseen(batch),
    )
