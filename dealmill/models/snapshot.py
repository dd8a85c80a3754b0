"""Build staging views and marts from a snapshot of the raw feeds."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealmill.concurrency import run_concurrently
from dealmill.functions.dates import resolve_snapshot_time
from dealmill.models import accounts, calls, deals, funnel, reps, usage
from dealmill.models.staging import CLEANERS
from dealmill.sources.feeds import feed_session, parquet_feeds
from dealmill.sources.json_feeds import UNDECLARED
from dealmill.sources.lazy import LazyTables
from dealmill.sources.scratch import pin

MARTS = (
    "dim_accounts",
    "dim_reps",
    "fct_calls",
    "fct_funnel",
    "fct_opportunities",
    "fct_product_usage",
)


class Snapshot:
    """All models for a point-in-time snapshot of the raw tables, as DataFrames built on first access.

    Args:
        raw: Raw tables keyed by feed name.
        as_of: Cutoff for dropping future rows and aging open deals. None is resolved by ``resolve_snapshot_time``.
        roster: Sales reps with columns ``owner_id, rep_name``. Defaults to the account owners.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        as_of: datetime | None,
        roster: DataFrame | None = None,
    ) -> None:
        self.raw = raw
        self.as_of = resolve_snapshot_time(as_of)
        self._roster = roster
        self._staged: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> "Snapshot":
        """Create a snapshot from a directory of ``<feed>.parquet`` files."""
        return cls(parquet_feeds(spark, data_dir), as_of)

    @classmethod
    def in_small_tasks(
        cls, spark: SparkSession, data_dir: str, as_of: datetime | None = None
    ) -> "Snapshot":
        """Like ``from_folder``, but run all work in a ``feed_session``. Use for jobs with high row fan-out."""
        return cls.from_folder(feed_session(spark, data_dir), data_dir, as_of)

    def staged(self, feed: str) -> DataFrame:
        """Return the cleaned view of a feed. Undeclared fields remain only in the raw table."""
        if feed not in self._staged:
            self._staged[feed] = CLEANERS[feed](
                self.raw[feed].drop(UNDECLARED), self.as_of
            )
        return self._staged[feed]

    def staging(self) -> Mapping[str, DataFrame]:
        """Return the twelve staging views, keyed by name."""
        return LazyTables(
            (f"stg_{feed}" for feed in CLEANERS),
            lambda name: self.staged(name.removeprefix("stg_")),
        )

    def marts(self) -> Mapping[str, DataFrame]:
        """Return the six marts, keyed by name."""
        return LazyTables(MARTS, lambda name: getattr(self, name))

    def pin_deals(self) -> "Snapshot":
        """Materialize the cleaned deals for jobs that read the marts repeatedly. Call before accessing the marts."""
        self._staged["opportunities"] = pin(self.staged("opportunities"))
        return self

    def pin_shared(self) -> "Snapshot":
        """Materialize the two expensive inputs shared by several marts. Call before accessing the marts."""
        cleaned_deals = self.staged("opportunities")
        topic_calls = self.topic_calls
        materialized = run_concurrently(
            cleaned_deals.sparkSession,
            lambda: pin(cleaned_deals),
            lambda: pin(topic_calls),
        )
        self._staged["opportunities"], self.topic_calls = materialized
        return self

    @cached_property
    def topic_calls(self) -> DataFrame:
        return calls.join_call_topics(
            self.staged("calls"), self.staged("call_trackers")
        )

    @cached_property
    def timed_deals(self) -> DataFrame:
        """The ``fct_opportunities`` columns derived from the opportunities feed alone."""
        return deals.timed_deals(self.staged("opportunities"), self.as_of)

    @cached_property
    def placed_deals(self) -> DataFrame:
        """``fct_opportunities`` without the call, stakeholder and lead columns."""
        return deals.with_account(self.timed_deals, self.staged("accounts"))

    @cached_property
    def active_deals(self) -> DataFrame:
        """``fct_opportunities`` without the account columns."""
        roles = self.staged("contact_roles")
        leads = self.staged("leads")
        return deals.with_activity(self.timed_deals, self.topic_calls, roles, leads)

    @cached_property
    def flagged_leads(self) -> DataFrame:
        """The ``fct_funnel`` columns derived from the leads feed alone."""
        return funnel.flagged_leads(self.staged("leads"))

    @cached_property
    def touched_leads(self) -> DataFrame:
        """``fct_funnel`` without the deal columns."""
        return funnel.with_touches(
            self.flagged_leads, self.staged("lead_activities"), self.staged("campaigns")
        )

    @cached_property
    def lead_outcomes(self) -> DataFrame:
        """``fct_funnel`` without the marketing touch columns."""
        return funnel.with_outcome(self.flagged_leads, self.staged("opportunities"))

    @cached_property
    def monthly_usage(self) -> DataFrame:
        return usage.account_monthly_usage(self.staged("product_events"))

    @cached_property
    def rated_usage(self) -> DataFrame:
        """``fct_product_usage`` without the account columns."""
        return usage.rated_usage(self.monthly_usage)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return accounts.dim_accounts(
            self.staged("accounts"),
            self.staged("opportunities"),
            self.staged("contacts"),
        )

    @cached_property
    def dim_reps(self) -> DataFrame:
        roster = (
            reps.build_default_roster(self.staged("accounts"))
            if self._roster is None
            else self._roster
        )
        return reps.dim_reps(roster, self.staged("opportunities"), self.staged("calls"))

    @cached_property
    def fct_calls(self) -> DataFrame:
        return calls.fct_calls(
            self.topic_calls, self.staged("opportunities"), self.staged("accounts")
        )

    @cached_property
    def fct_funnel(self) -> DataFrame:
        return funnel.fct_funnel(
            self.lead_outcomes, self.staged("lead_activities"), self.staged("campaigns")
        )

    @cached_property
    def fct_opportunities(self) -> DataFrame:
        return deals.fct_opportunities(self.active_deals, self.staged("accounts"))

    @cached_property
    def fct_product_usage(self) -> DataFrame:
        return usage.fct_product_usage(self.monthly_usage, self.staged("accounts"))
