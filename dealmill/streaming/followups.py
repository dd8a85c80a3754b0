"""Track whether a call followed each deal's entry into a stage, using the stage history and call streams.

This is a stream-stream outer join. The global watermark follows the slower stream, so no matches are lost
when one runs ahead. The join key is the deal plus a time bucket as long as the follow-up window. Each entry
is therefore compared with only two buckets of calls, and a skewed deal is spread across its buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, make_dt_interval

from dealmill.functions.dates import timestamp_ntz_or_now
from dealmill.functions.labels import first_matching_label
from dealmill.operators.joins import null_safe_semi_join
from dealmill.sources.store import TableStore
from dealmill.streaming.admission import AdmissionFilter
from dealmill.streaming.clock import period_index
from dealmill.streaming.event_time import DealJob
from dealmill.streaming.runner import Inbox
from dealmill.streaming.stalls import STAGE_TRANSITION_COLUMNS
from dealmill.vocabulary import CLOSED_STAGES

_CALL_COLUMNS = ("call_id", "opp_id", "call_date", "disposition")


@dataclass(frozen=True)
class StageFollowups(DealJob):
    """Appends to ``stage_followups`` each entry into an open stage, paired with every completed call within ``days``.

    A matched row has ``status`` ``called`` and is emitted as soon as both sides have arrived. An unmatched
    entry is ``missed`` once both streams have passed its deadline. Entries and calls are deduplicated.

    Attributes:
        history: The stage history source. It sets the trigger for both streams.
        lateness: How far out of event-time order rows may arrive. Later rows are stored separately and
            included in ``corrected``.
        as_of: Later rows are ignored, and only earlier deadlines can be missed. Defaults to the micro-batch timestamp.
    """

    table = "stage_followups"

    history: Inbox
    calls: Inbox
    store: TableStore
    days: int = 7
    lateness: timedelta = timedelta(0)
    as_of: datetime | None = None

    def _admissions(self) -> list[AdmissionFilter]:
        time_limits = (self.lateness, self.as_of)
        return [
            AdmissionFilter(
                self.store,
                self.history,
                "stage_history",
                STAGE_TRANSITION_COLUMNS,
                "entered_at",
                *time_limits
            ),
            AdmissionFilter(
                self.store,
                self.calls,
                "calls",
                _CALL_COLUMNS,
                "call_date",
                *time_limits
            ),
        ]

    def _results(self) -> DataFrame:
        return self._outcomes(
            self._watermarked,
            is_overdue=col("deadline") < timestamp_ntz_or_now(self.as_of),
        )

    def _recomputed(self, deals: DataFrame) -> DataFrame:
        def read_admitted_rows(
            admission: AdmissionFilter, predicate: Column
        ) -> DataFrame:
            return null_safe_semi_join(
                admission.rows().filter(predicate), deals, ["opp_id"]
            )

        return self._outcomes(
            read_admitted_rows, is_overdue=self._has_passed("deadline")
        )

    def _outcomes(
        self,
        read_rows: Callable[[AdmissionFilter, Column], DataFrame],
        is_overdue: Column,
    ) -> DataFrame:
        """Join entries to calls, in streaming or batch. Each call is exploded into its own and the previous bucket."""
        history, calls = self._admissions()
        entry_period, call_period = (
            period_index(admission.clock, self.days) for admission in (history, calls)
        )
        entries = (
            read_rows(history, ~col("stage").isin(*CLOSED_STAGES))
            .drop("stage_history_id")
            .dropDuplicates()
        )
        completed_calls = read_rows(
            calls, col("disposition") == "Completed"
        ).dropDuplicates()
        bucketed_calls = completed_calls.withColumn(
            "period", explode(array(call_period, call_period - 1))
        )

        # Spark uses this range condition, in seconds, to determine when a row can be evicted from state.
        entry_seconds, call_seconds = (
            col(admission.clock).cast("decimal(18, 6)")
            for admission in (history, calls)
        )
        join_conditions = [
            col("opp_id") == col("call_opp_id"),
            col("entry_period") == col("period"),
            call_seconds.between(
                entry_seconds, entry_seconds + int(timedelta(self.days).total_seconds())
            ),
        ]
        bucketed_entries = entries.withColumn("entry_period", entry_period)
        joined = bucketed_entries.join(
            bucketed_calls.withColumnRenamed("opp_id", "call_opp_id"),
            join_conditions,
            "left",
        )
        with_deadline = joined.withColumn(
            "deadline", col("entered_at") + make_dt_interval(lit(self.days))
        )
        status = first_matching_label(
            {"called": isnotnull("call_id"), "missed": is_overdue}
        )
        followups = with_deadline.select(
            "opp_id",
            "stage",
            "entered_at",
            "call_id",
            "call_date",
            status.alias("status"),
        )
        return followups.dropna(subset="status")
