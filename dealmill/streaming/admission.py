"""Classify incoming rows as on time or late before a watermark can silently drop them.

A stateless stream persists every micro-batch. A job's stateful stream then reads only the on-time
rows, which its watermark never drops::

    <store>/_stream/<feed>/admitted/batch=<number>/is_late=<true or false>/part-*.parquet
"""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealmill.functions.columns import named
from dealmill.functions.dates import timestamp_ntz_or_now
from dealmill.functions.labels import holds
from dealmill.models.staging import CLEANERS
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder
from dealmill.sources.scratch import scratch_scope
from dealmill.sources.store import TableStore
from dealmill.streaming.clock import microseconds, to_event_time
from dealmill.streaming.runner import Inbox, start_stream

log = logging.getLogger(__name__)

_PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class AdmissionFilter:
    """Stores the selected ``columns`` of a feed's cleaned rows whose ``time`` is at or before ``as_of``.

    A row is late if its event time is more than ``lateness`` behind the maximum seen in earlier micro-batches.
    """

    store: TableStore
    inbox: Inbox
    feed: str
    columns: tuple[str, ...]
    time: str
    lateness: timedelta
    as_of: datetime | None

    @property
    def clock(self) -> str:
        """The name of the event-time column added to admitted rows (see ``to_event_time``)."""
        return f"{self.time}_clock"

    def start(self, trigger_source: Inbox) -> StreamingQuery:
        self._admitted.create()
        return start_stream(
            self._arriving().select(*self.columns),
            trigger_source,
            self._folder.location,
            self._admit,
        )

    def punctual(self) -> DataFrame:
        """Return a stream of the on-time rows.

        Each trigger reads all new files, since a partial batch could advance the watermark past its remaining rows.
        """
        reader = self.store.spark.readStream.schema(self._schema())
        return reader.parquet(self._admitted.resolve("*/is_late=false")).withColumn(
            self.clock, to_event_time(self.time)
        )

    def rows(self) -> DataFrame:
        """Return all rows stored so far, including late rows."""
        return self._read(self._admitted).select(
            *self.columns, to_event_time(self.time).alias(self.clock)
        )

    def late_rows(self) -> DataFrame:
        return self._read(self._admitted).filter("is_late").select(*self.columns)

    def progress(self, batch_id: int | None = None) -> dict[str, int]:
        """Return the ``latest`` event time in microseconds and the cumulative ``late_rows`` count after a batch.

        Defaults to the most recent batch.
        """
        target_batch_id = (
            len(self._admitted.names()) - 1 if batch_id is None else batch_id
        )
        totals = (
            self._admitted.read_json(f"batch={target_batch_id}/{_PROGRESS_FILE}")
            if target_batch_id >= 0
            else {}
        )
        return {
            "latest": 0,
            "late_rows": 0,
            **{name: value for name, value in totals.items() if value is not None},
        }

    def _arriving(self) -> DataFrame:
        cleaned_df = CLEANERS[self.feed](
            self.inbox.read(self.store.spark, self.feed), self.as_of
        )
        return cleaned_df.filter(col(self.time) <= timestamp_ntz_or_now(self.as_of))

    def _with_latest(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to store, adding ``latest``: the event time in microseconds to measure lateness against."""
        return batch_df.withColumn("latest", lit(self.progress(batch_id - 1)["latest"]))

    def _totals(self, previous_progress: dict[str, int]) -> dict[str, Column]:
        """Return the aggregate expressions that compute updated progress from a batch's classified rows."""
        max_event_time = greatest(
            F.max(unix_micros(to_event_time(self.time))),
            lit(previous_progress["latest"]),
        )
        return {
            "latest": max_event_time,
            "late_rows": count_if("is_late") + previous_progress["late_rows"],
        }

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch partitioned by ``is_late``. Its folder is committed atomically, so replays are idempotent."""
        if self._admitted.has(f"batch={batch_id}"):
            return
        previous_progress = self.progress(batch_id - 1)
        staging_folder = self._folder.child(f"drafts/{uuid.uuid4().hex}")
        is_late = holds(
            col("latest") - col("microsecond") > microseconds(self.lateness)
        )
        with scratch_scope(batch_df.sparkSession):
            annotated_df = self._with_latest(
                batch_df.withColumn(
                    "microsecond", unix_micros(to_event_time(self.time))
                ),
                batch_id,
            )
            annotated_df.select(
                *self.columns, is_late.alias("is_late")
            ).write.partitionBy("is_late").parquet(staging_folder.location)
        updated_progress = (
            self._read(staging_folder)
            .agg(*named(**self._totals(previous_progress)))
            .first()
            .asDict()
        )
        staging_folder.create_json(_PROGRESS_FILE, updated_progress)
        self._admitted.move(staging_folder.location, f"batch={batch_id}")
        if late_count := updated_progress["late_rows"] - previous_progress["late_rows"]:
            log.warning(
                "batch %d of %s set rows aside that came later than allowed: %d",
                batch_id,
                self.feed,
                late_count,
            )

    @property
    def _folder(self) -> Folder:
        return self.store.folder.child(f"_stream/{self.feed}")

    @property
    def _admitted(self) -> Folder:
        return self._folder.child("admitted")

    def _schema(self) -> StructType:
        feed_schema = StructType.fromDDL(FEED_SCHEMAS[self.feed])
        return StructType([feed_schema[name] for name in self.columns])

    def _read(self, folder: Folder, *subfolders: str) -> DataFrame:
        reader = self.store.spark.read.schema(
            self._schema().add("batch", "long").add("is_late", "boolean")
        )
        paths = [folder.resolve(name) for name in subfolders] or [folder.location]
        return reader.option("basePath", folder.location).parquet(*paths)
