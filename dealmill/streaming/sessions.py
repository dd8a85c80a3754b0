"""Sessionize a stream of product events by user.

Lateness must not depend on how files are batched, so each event is admitted once and checked against
all preceding events, including those in its own batch. On-time events are grouped into session windows.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, session_window, size

from dealmill.functions.columns import named
from dealmill.functions.dates import timestamp_ntz_or_now
from dealmill.functions.measures import count_rows
from dealmill.operators.joins import null_safe_anti_join
from dealmill.operators.sequences import with_running_max
from dealmill.session import session_settings
from dealmill.sources.store import TableStore
from dealmill.streaming.admission import AdmissionFilter
from dealmill.streaming.clock import format_duration
from dealmill.streaming.event_time import EventTimeJob
from dealmill.streaming.runner import Inbox

_EVENT_COLUMNS = (
    "event_id",
    "product_user_id",
    "account_id",
    "feature",
    "action",
    "event_timestamp",
)
_COLUMNS = (
    "first_event_id product_user_id is_late started_at ended_at events features".split()
)
_EVENTS_PER_TASK = 250_000


@dataclass(frozen=True)
class ProductSessions(EventTimeJob):
    """Appends each session to ``product_sessions`` once no on-time event can change it, then evicts its state.

    Events are deduplicated by id and must have a user and a timestamp before ``as_of`` (default: the
    micro-batch timestamp). If files arrive in id order, results don't depend on batching. An event
    that arrives after higher ids is also checked for lateness against those events.

    Attributes:
        gap: The inactivity timeout. A longer gap starts a new session.
        lateness: An event is late if it lags any preceding event, from any user, by more than this.
    """

    table = "product_sessions"

    inbox: Inbox
    store: TableStore
    gap: timedelta = timedelta(minutes=30)
    lateness: timedelta = timedelta(days=30)
    as_of: datetime | None = None

    def late_events(self) -> DataFrame:
        """Return the late events in their raw form."""
        return self.late_rows()["product_events"]

    def sessions_and_late_events(self) -> DataFrame:
        """Return the finalized sessions, plus each late event as a single-event session flagged ``is_late``."""
        late_sessions = (
            self.late_events()
            .groupBy("product_user_id", "event_id")
            .agg(*_session_aggregates())
            .drop("event_id")
        )
        sessions = (
            self.stored()
            .withColumn("is_late", lit(False))
            .unionByName(late_sessions.withColumn("is_late", lit(True)))
        )
        return sessions.select(*_COLUMNS)

    def _admissions(self) -> list[AdmissionFilter]:
        time_limits = (self.lateness, self.as_of)
        return [
            _EventAdmissionFilter(
                self.store,
                self.inbox,
                "product_events",
                _EVENT_COLUMNS,
                "event_timestamp",
                *time_limits,
            )
        ]

    def _results(self) -> DataFrame:
        [admission] = self._admissions()
        window = session_window(admission.clock, format_duration(self.gap))
        return (
            self._watermarked(admission)
            .groupBy("product_user_id", window)
            .agg(*_session_aggregates())
            .drop("session_window")
        )


class _EventAdmissionFilter(AdmissionFilter):
    """Drops redelivered events, and also checks lateness against events with lower ids in the same batch."""

    def _arriving(self) -> DataFrame:
        events = self.inbox.read(self.store.spark, self.feed).dropna(
            subset=["event_id", "product_user_id"]
        )
        return events.filter(col(self.time) < timestamp_ntz_or_now(self.as_of))

    def _admit(self, batch: DataFrame, batch_id: int) -> None:
        """Admit a batch. The lateness check is a stateless sort, so shuffle partitions can scale with batch size."""
        spark = batch.sparkSession
        conf_key = "spark.sql.shuffle.partitions"
        num_partitions = max(
            int(spark.conf.get(conf_key)), batch.count() // _EVENTS_PER_TASK
        )
        with session_settings(spark, {conf_key: str(num_partitions)}):
            super()._admit(batch, batch_id)

    def _with_latest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        with_latest = with_running_max(
            self._unseen(batch, batch_id), ["event_id"], "microsecond", "latest"
        )
        return with_latest.withColumn(
            "latest", greatest("latest", lit(self.progress(batch_id - 1)["latest"]))
        )

    def _totals(self, previous: dict[str, int]) -> dict[str, Column]:
        return {
            **super()._totals(previous),
            "highest_id": greatest(F.max("event_id"), lit(previous.get("highest_id"))),
        }

    def _unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate within and across batches, skipping batches whose high-water mark is below the minimum id."""
        min_id = events.agg(F.min("event_id")).first()[0]

        def may_overlap(prior_batch_id: int) -> bool:
            max_id = self.progress(prior_batch_id).get("highest_id")
            return None not in (max_id, min_id) and max_id >= min_id

        overlapping_batches = [
            f"batch={prior_batch_id}"
            for prior_batch_id in takewhile(may_overlap, reversed(range(batch_id)))
        ]
        if not overlapping_batches:
            return events.distinct()
        seen_ids = (
            self._read(self._admitted, *overlapping_batches)
            .select("event_id")
            .filter(col("event_id") >= min_id)
        )
        return null_safe_anti_join(events.distinct(), seen_ids, ["event_id"])


def _session_aggregates() -> list[Column]:
    return named(
        first_event_id=F.min("event_id"),
        started_at=F.min("event_timestamp"),
        ended_at=F.max("event_timestamp"),
        events=count_rows(),
        features=size(collect_set("feature")).cast("bigint"),
    )
