"""Staging layer: validate, deduplicate and repair raw rows.

Each feed's rules are declared once. Both the cleaned view and the dropped-row audit are derived
from that declaration, which keeps them consistent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct

from dealmill.functions.dates import descending_time_key, timestamp_ntz_or_now
from dealmill.functions.repairs import clamp, email_or_null
from dealmill.operators.ranking import first_per_key


@dataclass(frozen=True)
class DeduplicationRule:
    """Keep one row per key: the one with the lowest ``by`` value, or the latest timestamp if ``latest`` is set."""

    key: tuple[str, ...]
    by: str
    latest: bool = False

    def order(self, columns: list[str]) -> list[Column]:
        """Return the sort order within a key. The remaining raw columns break ties deterministically."""
        primary_sort = (
            desc_nulls_last(self.by) if self.latest else asc_nulls_last(self.by)
        )
        return [primary_sort, *map(asc_nulls_last, self.tie_breakers(columns))]

    def precedence(self, columns: list[str]) -> Column:
        """Encode ``order`` as a struct whose minimum is the row to keep, since streaming queries can't sort."""
        primary_sort = descending_time_key(self.by) if self.latest else col(self.by)
        sort_keys = [primary_sort, *map(col, self.tie_breakers(columns))]
        return struct(
            *(part for sort_key in sort_keys for part in (sort_key.isNull(), sort_key))
        )

    def tie_breakers(self, columns: list[str]) -> list[str]:
        return [name for name in columns if name not in (*self.key, self.by)]


@dataclass(frozen=True)
class FeedCleaner:
    """Cleaning rules for one feed. Calling an instance drops invalid rows, deduplicates, then repairs values.

    Attributes:
        required: Columns that must be non-null.
        period: Start and end columns that must both be non-null, with start <= end.
        event_time: Timestamp column that must be non-null and no later than ``as_of`` (default: now).
        one_per_key: Deduplication rule. If None, duplicates are kept.
        unsigned: Numeric columns replaced by their absolute value.
        ranges: The (min, max) bounds to clamp each numeric column to. The max may be None.
        emails: Email columns that are set to null if malformed.
    """

    required: tuple[str, ...]
    period: tuple[str, str] | None = None
    event_time: str | None = None
    one_per_key: DeduplicationRule | None = None
    unsigned: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[float, float | None]] = field(default_factory=dict)
    emails: tuple[str, ...] = ()

    def __call__(self, raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
        return self.repair(self.choose(self.usable(raw, as_of)))

    def conditions(self, as_of: datetime | None = None) -> dict[str, Column]:
        """Return the conditions a valid row must satisfy, in order, keyed by rejection reason."""
        non_null_columns = [
            *self.required,
            *(self.period or ()),
            *filter(None, [self.event_time]),
        ]
        conditions = {
            "missing_field": reduce(
                and_, (col(name).isNotNull() for name in non_null_columns)
            )
        }
        if self.period:
            conditions["bad_dates"] = col(self.period[0]) <= col(self.period[1])
        if self.event_time:
            conditions["future"] = col(self.event_time) <= timestamp_ntz_or_now(as_of)
        return conditions

    def usable(self, raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
        return raw.filter(reduce(and_, self.conditions(as_of).values()))

    def choose(self, df: DataFrame) -> DataFrame:
        if self.one_per_key is None:
            return df
        return first_per_key(
            df, self.one_per_key.key, self.one_per_key.order(df.columns)
        )

    def repairs(self) -> dict[str, Column]:
        return {
            **{name: F.abs(name) for name in self.unsigned},
            **{name: clamp(name, *bounds) for name, bounds in self.ranges.items()},
            **{name: email_or_null(name) for name in self.emails},
        }

    def repair(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.repairs())


CLEANERS = {
    "accounts": FeedCleaner(
        required=("account_id",), unsigned=("employee_count", "arr")
    ),
    "opportunities": FeedCleaner(
        required=("opp_id", "account_id"),
        period=("created_date", "close_date"),
        one_per_key=DeduplicationRule(("opp_id",), by="created_at", latest=True),
        unsigned=("amount",),
        ranges={"days_in_stage": (0, 365)},
    ),
    "stage_history": FeedCleaner(
        required=("stage_history_id", "opp_id", "stage"),
        ranges={"days_in_stage": (0, None)},
    ),
    "contacts": FeedCleaner(required=("contact_id", "account_id"), emails=("email",)),
    "contact_roles": FeedCleaner(
        required=("contact_role_id", "contact_id", "opp_id"),
        one_per_key=DeduplicationRule(("contact_id", "opp_id"), by="contact_role_id"),
    ),
    "leads": FeedCleaner(required=("lead_id",), unsigned=("score",), emails=("email",)),
    "calls": FeedCleaner(
        required=("call_id",),
        event_time="call_date",
        unsigned=("duration_minutes", "longest_monologue_sec"),
        ranges={"talk_ratio_rep": (0.0, 1.0)},
    ),
    "call_trackers": FeedCleaner(
        required=("tracker_id", "call_id", "tracker_name"), unsigned=("mention_count",)
    ),
    "campaigns": FeedCleaner(required=("campaign_id",), unsigned=("cost",)),
    "lead_activities": FeedCleaner(
        required=("activity_id", "lead_id"), event_time="activity_date"
    ),
    "product_users": FeedCleaner(
        required=("product_user_id", "account_id"),
        one_per_key=DeduplicationRule(
            ("product_user_id",), by="signup_date", latest=True
        ),
        emails=("email",),
    ),
    "product_events": FeedCleaner(
        required=("event_id", "product_user_id"), event_time="event_timestamp"
    ),
}
