"""Generate alerts for stalled deals from the stage history stream.

A deal's stage transitions form a session window whose gap is the inactivity timeout, in event time. Each
transition extends the window. When the watermark passes its end, Spark emits the deal once and evicts its
state. State holds only the latest transition, and skewed deals are pre-aggregated to that before the shuffle.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    equal_null,
    lead,
    lit,
    make_dt_interval,
    min_by,
    session_window,
    struct,
    when,
)

from dealmill.functions.columns import named
from dealmill.functions.dates import descending_time_key, timestamp_ntz_or_now
from dealmill.functions.labels import holds
from dealmill.operators.joins import null_safe_semi_join
from dealmill.sources.store import TableStore
from dealmill.streaming.admission import AdmissionFilter
from dealmill.streaming.clock import format_duration, period_index
from dealmill.streaming.event_time import DealJob
from dealmill.streaming.runner import Inbox
from dealmill.vocabulary import CLOSED_STAGES

STAGE_TRANSITION_COLUMNS = ("stage_history_id", "opp_id", "stage", "entered_at")


@dataclass(frozen=True)
class StalledDeals(DealJob):
    """Appends to ``stalled_deals`` each non-closing transition with no further transition of its deal within ``days``.

    An alert has ``opp_id``, the transition's ``entered_at`` and ``stage``, and ``alert_at``, when the timeout
    expired. A deal's rows with the same timestamp count as one transition, with the stage from the highest id.

    Attributes:
        lateness: How far out of ``entered_at`` order rows may arrive. Alerts are delayed by the same amount.
            Later rows are stored separately and included in ``corrected``.
        as_of: Later rows are ignored, and only alerts due earlier are raised. Defaults to the micro-batch timestamp.
    """

    table = "stalled_deals"

    inbox: Inbox
    store: TableStore
    days: int = 30
    lateness: timedelta = timedelta(0)
    as_of: datetime | None = None

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a deal has to rest for at least a day before it stalls")

    def _admissions(self) -> list[AdmissionFilter]:
        time_limits = (self.lateness, self.as_of)
        return [
            AdmissionFilter(
                self.store,
                self.inbox,
                "stage_history",
                STAGE_TRANSITION_COLUMNS,
                "entered_at",
                *time_limits
            )
        ]

    def _results(self) -> DataFrame:
        [admission] = self._admissions()
        window = session_window(admission.clock, format_duration(timedelta(self.days)))
        timed_out = (
            self._watermarked(admission)
            .groupBy("opp_id", window)
            .agg(*self._last_move())
        )
        return _build_alerts(
            timed_out.filter(col("alert_at") < timestamp_ntz_or_now(self.as_of))
        )

    def _recomputed(self, deals: DataFrame) -> DataFrame:
        """Recompute alerts from one row per deal and ``days``-long period, as only its last transition can time out."""
        [admission] = self._admissions()
        by_period = null_safe_semi_join(admission.rows(), deals, ["opp_id"]).groupBy(
            "opp_id", period_index(admission.clock, self.days)
        )
        periods = by_period.agg(
            *self._last_move(), F.min("entered_at").alias("first_at")
        )
        next_transition_at = lead("first_at").over(
            Window.partitionBy("opp_id").orderBy("first_at")
        )
        timed_out = periods.withColumn(
            "goes_on", holds(next_transition_at <= col("alert_at"))
        ).filter("NOT goes_on")
        return _build_alerts(timed_out.filter(self._has_passed("alert_at")))

    def _last_move(self) -> list[Column]:
        latest_first_key = struct(
            descending_time_key("entered_at"), bitwise_not("stage_history_id"), "stage"
        )
        return named(
            entered_at=F.max("entered_at"),
            stage=min_by("stage", latest_first_key),
            alert_at=F.max("entered_at") + make_dt_interval(lit(self.days)),
            closed_at=F.max(when(col("stage").isin(*CLOSED_STAGES), col("entered_at"))),
        )


def _build_alerts(timed_out: DataFrame) -> DataFrame:
    return timed_out.filter(~equal_null("closed_at", "entered_at")).select(
        "opp_id", "entered_at", "stage", "alert_at"
    )
