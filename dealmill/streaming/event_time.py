"""Base classes for event-time jobs: admission, watermarks, append-only output, corrections and finalization."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dealmill.errors import StreamEndedError
from dealmill.functions.dates import timestamp_ntz_or_now
from dealmill.functions.labels import first_matching_label
from dealmill.operators.joins import null_safe_semi_join, null_safe_anti_join, union_all
from dealmill.sources.folders import Folder
from dealmill.sources.scratch import pin
from dealmill.sources.store import TableStore
from dealmill.streaming.admission import AdmissionFilter
from dealmill.streaming.clock import format_duration, microseconds, to_event_time
from dealmill.streaming.runner import Inbox, start_stream
from dealmill.streaming.upserts import upsert_sink

_END_OF_TIME = 10**18
# Spark treats a row exactly on the watermark as late, and watermarks have millisecond precision.
_WATERMARK_STEP = timedelta(milliseconds=1)
_END_MARKER_FILE = "ended.json"


class EventTimeJob(ABC):
    """A stream that appends a row to ``table`` once no on-time row can change it. Late rows are stored separately."""

    table: ClassVar[str]
    store: TableStore
    lateness: timedelta
    as_of: datetime | None

    def run(self) -> None:
        """Start or resume the job. Return once all files are processed, unless the source has a trigger interval."""
        if self._marks.has(_END_MARKER_FILE):
            raise StreamEndedError(
                f"the stream of {self.table} in {self.store.location} was finished"
            )
        trigger_source = self._admissions()[0].inbox
        self._mark_clocks()
        with self._admitting(trigger_source) as admission_queries:
            await_streams(*admission_queries, self._append(trigger_source))

    def finish(self) -> None:
        """End the stream permanently: process all files, then advance the watermark to flush and evict all state."""
        trigger_source = replace(self._admissions()[0].inbox, interval=None)
        if not self._marks.has(_END_MARKER_FILE):
            with self._admitting(trigger_source):
                ended_at = (
                    self.as_of
                    or self.store.spark.range(1)
                    .select(timestamp_ntz_or_now(None))
                    .first()[0]
                )
                self._marks.create_json(
                    _END_MARKER_FILE,
                    {"all": _END_OF_TIME, "ended_at": ended_at.isoformat()},
                )
        await_streams(self._append(trigger_source))

    def stored(self) -> DataFrame:
        """Return the rows finalized so far."""
        return self.store.latest()[self.table]

    def late_rows(self) -> dict[str, DataFrame]:
        """Return the late rows, keyed by feed."""
        return {
            admission.feed: admission.late_rows() for admission in self._admissions()
        }

    def late_count(self) -> int:
        return sum(
            admission.progress()["late_rows"] for admission in self._admissions()
        )

    @abstractmethod
    def _admissions(self) -> list[AdmissionFilter]:
        """Return one admission filter per feed. The first filter's source sets the trigger for all queries."""

    @abstractmethod
    def _results(self) -> DataFrame:
        """Return the stream of finalized rows."""

    @contextmanager
    def _admitting(self, trigger_source: Inbox) -> Iterator[list[StreamingQuery]]:
        """Start the admission queries and yield the active ones. Without an interval, all finish before the yield."""
        with ExitStack() as stack:
            queries = []
            for admission in self._admissions():
                queries.append(admission.start(trigger_source))
                stack.callback(queries[-1].stop)
            while queries and not trigger_source.interval:
                queries.pop().awaitTermination()
            yield queries

    def _append(self, source: Inbox) -> StreamingQuery:
        return start_stream(
            self._results(),
            source,
            self.store.location,
            upsert_sink(self.store, self.table),
            "append",
        )

    @property
    def _marks(self) -> Folder:
        """The folder of marker files read with the data. Each advances event time for ``all`` or the named clocks."""
        return self.store.folder.child("_stream/marks")

    def _mark_clocks(self) -> None:
        """Write a marker that restores each feed's latest event time. Spark checkpoints only the minimum watermark."""
        latest_times = {
            admission.clock: admission.progress()["latest"]
            for admission in self._admissions()
        }
        if len(set(latest_times.values())) > 1:
            self._marks.create_json(f"{uuid.uuid4().hex}.json", latest_times)

    def _watermarked(
        self, admission: AdmissionFilter, predicate: Column | bool = True
    ) -> DataFrame:
        """Stream a feed's on-time rows that match ``predicate``. All rows and markers advance the watermark.

        The filter is a single comparison on the event-time column, so Spark can't push it below the watermark.
        """
        self._marks.create()
        rows = admission.punctual()
        time_col = admission.clock
        # Read markers with the rows' schema. Null literals would let the optimizer prune the other side of a join.
        schema = f"{rows.drop(time_col).schema.toNullable().toDDL()}, `all` bigint, {time_col} bigint"
        markers = self.store.spark.readStream.json(
            self._marks.location, schema, multiLine=True
        )
        marker_rows = markers.select(
            *admission.columns,
            timestamp_micros(coalesce("all", time_col)).alias(time_col),
        )
        watermarked = rows.unionByName(marker_rows).withWatermark(
            time_col, format_duration(self.lateness + _WATERMARK_STEP)
        )
        upper_bound = when(
            isnotnull(admission.time) & predicate, timestamp_micros(lit(_END_OF_TIME))
        )
        return watermarked.filter(col(time_col) < upper_bound)


class DealJob(EventTimeJob):
    """A job whose output rows each depend on a single deal, so late data is corrected by recomputing that deal.

    The stored table remains the record of what was reported. Only deals with late rows are recomputed.
    """

    def corrected(self) -> DataFrame:
        """Return the rows that would be finalized by now if no data had arrived late."""
        stored, deals = self.stored(), self._late_deals()
        return null_safe_anti_join(stored, deals, ["opp_id"]).unionByName(
            self._recomputed(deals)
        )

    def corrections(self) -> DataFrame:
        """Return the diff from ``stored`` to ``corrected``, with ``correction`` set to ``added`` or ``withdrawn``."""
        stored, deals = self.stored(), self._late_deals()
        rows_by_sign = {
            1: self._recomputed(deals),
            -1: null_safe_semi_join(stored, deals, ["opp_id"]),
        }
        signed = union_all(
            rows.withColumn("sign", lit(sign)) for sign, rows in rows_by_sign.items()
        )
        correction = first_matching_label(
            {"added": F.sum("sign") > 0, "withdrawn": F.sum("sign") < 0}
        )
        return (
            signed.groupBy(*stored.columns)
            .agg(correction.alias("correction"))
            .dropna(subset="correction")
        )

    @abstractmethod
    def _recomputed(self, deals: DataFrame) -> DataFrame:
        """Recompute the finalized rows for the given deals from all of their admitted input."""

    def _late_deals(self) -> DataFrame:
        return pin(
            union_all(rows.select("opp_id") for rows in self.late_rows().values())
            .dropna()
            .distinct()
        )

    def _has_passed(self, deadline_col: str) -> Column:
        """Check whether the deadline is before ``as_of`` and before any on-time row that may still arrive."""
        if self._marks.has(_END_MARKER_FILE):
            return col(deadline_col) < timestamp_ntz_or_now(
                datetime.fromisoformat(
                    self._marks.read_json(_END_MARKER_FILE)["ended_at"]
                )
            )
        min_feed_time = min(
            admission.progress()["latest"] for admission in self._admissions()
        )
        is_before_watermark = unix_micros(
            to_event_time(deadline_col)
        ) < min_feed_time - microseconds(self.lateness)
        return is_before_watermark & (
            col(deadline_col) < timestamp_ntz_or_now(self.as_of)
        )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait until any query terminates or fails, then stop the others."""
    try:
        while not any(query.awaitTermination(5) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()
