"""Per-account context and briefings built from the marts.

Every function takes the marts by name and, optionally, a table with an ``account_id`` column that
filters the accounts. Without one it covers all accounts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from dealmill.concurrency import map_concurrently
from dealmill.errors import RecordTooLargeError
from dealmill.functions.columns import named
from dealmill.functions.dates import descending_time_key
from dealmill.functions.measures import count_rows
from dealmill.operators.joins import null_safe_semi_join, union_all
from dealmill.operators.ranking import first_per_key
from dealmill.operators.rollups import join_rollups
from dealmill.operators.sequences import with_row_number
from dealmill.sources.scratch import pin

# A record with more entries than this would approach the row size limit.
MAX_RECORD_ENTRIES = 2_000_000

_SUMMARY_COLUMNS = """
    account_id name industry employee_count arr region segment total_opportunities open_opportunities
    won_opportunities lost_opportunities open_amount closed_won_revenue contact_count champion_count
    economic_buyer_count
""".split()
_USAGE_COLUMNS = """
    usage_month active_users total_events unique_features_used usage_trend_pct engagement_tier
    api_events dashboard_events integration_events automation_events
""".split()


@dataclass(frozen=True)
class ListSpec:
    """Definition of a per-account list: its source mart, account id column, fields and sort order.

    All sort keys are ascending, so they can be used both for sorting and with ``min_by``.
    """

    mart: str
    account_column: str
    fields: tuple[str, ...]
    order: Callable[[], list[Column]]

    def entries(
        self, marts: Mapping[str, DataFrame], ids: DataFrame | None
    ) -> DataFrame:
        """Return the entries of the given accounts, or of all accounts, with their sort key as ``precedence``."""
        keys = named(account_id=self.account_column, precedence=struct(*self.order()))
        return _filter_by_account_ids(marts[self.mart].select(*keys, *self.fields), ids)


def _deal_sort_keys() -> list[Column]:
    return [
        isnull("is_closed"),
        col("is_closed"),
        -unix_date("close_date"),
        col("opp_id"),
    ]


def _call_sort_keys() -> list[Column]:
    return [descending_time_key("call_date"), col("call_id")]


def _lead_sort_keys() -> list[Column]:
    return [isnull("lead_score"), -col("lead_score"), col("lead_id")]


_SIGNAL_FIELDS = "buying_signal_mentions risk_mentions objection_mentions"
_DEAL_FIELDS = f"""
    opp_id opp_name stage amount close_date forecast_category next_step competitor loss_reason total_calls
    {_SIGNAL_FIELDS} pricing_mentions"""
_CALL_FIELDS = f"""
    call_id call_date call_type duration_minutes next_steps_mentioned {_SIGNAL_FIELDS} competitor_mentions pricing_mentions"""
_LEAD_FIELDS = """
    lead_id first_name last_name email lead_source lead_status lead_score total_activities campaigns_touched
    email_clicks webinars_attended content_downloads first_campaign_name first_campaign_channel"""

DEALS = ListSpec(
    "fct_opportunities", "account_id", tuple(_DEAL_FIELDS.split()), _deal_sort_keys
)
CALLS = ListSpec(
    "fct_calls", "account_id", tuple(_CALL_FIELDS.split()), _call_sort_keys
)
LEADS = ListSpec(
    "fct_funnel", "converted_account_id", tuple(_LEAD_FIELDS.split()), _lead_sort_keys
)
_LIST_SPECS = {"deals": DEALS, "calls": CALLS, "leads": LEADS}


def account_summary(
    marts: Mapping[str, DataFrame], ids: DataFrame | None = None
) -> DataFrame:
    """Return each account's attributes, deal totals and contact counts."""
    return _filter_by_account_ids(marts["dim_accounts"].select(*_SUMMARY_COLUMNS), ids)


def latest_usage(
    marts: Mapping[str, DataFrame], ids: DataFrame | None = None
) -> DataFrame:
    """Return the latest month of usage for each account that has product events."""
    return _get_latest_usage_months(marts, ids).join(
        account_summary(marts), "account_id", "left_semi"
    )


def build_ordered_list(
    spec: ListSpec, marts: Mapping[str, DataFrame], ids: DataFrame | None = None
) -> DataFrame:
    """Return each account's full list, one row per entry, with a 1-based ``position``."""
    return _rank_entries(spec, pin(spec.entries(marts, account_summary(marts, ids))))


def account_highlights(
    marts: Mapping[str, DataFrame], ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per account with its summary, latest month of usage, and each list's count and first entry.

    The first entries are the structs ``top_deal``, ``latest_call`` and ``top_lead``, null for an empty list.
    """

    def summarize_list(spec: ListSpec, count_alias: str, first_alias: str) -> DataFrame:
        first_entry = min_by(struct(*spec.fields), "precedence")
        return (
            spec.entries(marts, ids)
            .groupBy("account_id")
            .agg(count_rows().alias(count_alias), first_entry.alias(first_alias))
        )

    with_usage = account_summary(marts, ids).join(
        _get_latest_usage_months(marts, ids), "account_id", "left"
    )
    rollups = [
        summarize_list(DEALS, "deal_count", "top_deal"),
        summarize_list(CALLS, "call_count", "latest_call"),
        summarize_list(LEADS, "lead_count", "top_lead"),
    ]
    return join_rollups(with_usage, "account_id", rollups)


def briefings(
    marts: Mapping[str, DataFrame],
    ids: DataFrame | None = None,
    max_entries: int = MAX_RECORD_ENTRIES,
) -> DataFrame:
    """Return one nested record per known account, with its metrics and full, ordered ``deals``, ``calls`` and ``leads``.

    If an account has more than ``max_entries``, ``RecordTooLargeError`` is raised before any list is
    collected. Use ``paginate_briefings`` for accounts of any size.
    """
    return _build_briefing_records(account_summary(marts, ids), marts, max_entries)


def build_briefings_for_ids(
    marts: Mapping[str, DataFrame],
    ids: DataFrame,
    max_entries: int = MAX_RECORD_ENTRIES,
) -> DataFrame:
    """Like ``briefings``, but ids missing from ``dim_accounts`` keep their lists and usage, with ``has_summary`` false."""
    known_accounts = account_summary(marts).withColumn("has_summary", lit(True))
    accounts = (
        ids.select("account_id")
        .dropna()
        .distinct()
        .join(known_accounts, "account_id", "left")
    )
    return _build_briefing_records(
        accounts.fillna({"has_summary": False}), marts, max_entries
    )


def paginate_briefings(
    marts: Mapping[str, DataFrame], entries_per_page: int, ids: DataFrame | None = None
) -> DataFrame:
    """Return only the lists from ``briefings``, split into records with a 1-based ``page`` number."""
    accounts = account_summary(marts, ids)

    def paginate_list(name: str) -> DataFrame:
        page = ceil(col("position") / entries_per_page).cast("int")
        entry = struct("position", *_LIST_SPECS[name].fields)
        return build_ordered_list(_LIST_SPECS[name], marts, ids).select(
            "account_id", page.alias("page"), entry.alias(name)
        )

    rows = accounts.select("account_id", lit(1).alias("page"))
    for paged_entries in map_concurrently(
        accounts.sparkSession, paginate_list, _LIST_SPECS
    ).values():
        rows = rows.unionByName(paged_entries, allowMissingColumns=True)
    return rows.groupBy("account_id", "page").agg(
        *(sort_array(collect_list(name)).alias(name) for name in _LIST_SPECS)
    )


def _build_briefing_records(
    accounts: DataFrame, marts: Mapping[str, DataFrame], max_entries: int
) -> DataFrame:
    entries = map_concurrently(
        accounts.sparkSession,
        lambda name: pin(_LIST_SPECS[name].entries(marts, accounts)),
        _LIST_SPECS,
    )
    entry_counts = (
        union_all(rows.select("account_id") for rows in entries.values())
        .groupBy("account_id")
        .count()
    )
    if oversized := entry_counts.filter(col("count") > max_entries).first():
        raise RecordTooLargeError(
            f"account {oversized[0]} has {oversized[1]} entries; ask for its lists in pages"
        )

    def collect_entries(name: str) -> DataFrame:
        def add_position(entry: Column, index: Column) -> Column:
            return struct(
                (index + 1).alias("position"),
                *(entry[field].alias(field) for field in fields),
            )

        fields = _LIST_SPECS[name].fields
        sorted_entries = sort_array(collect_list(struct("precedence", *fields)))
        return (
            entries[name]
            .groupBy("account_id")
            .agg(transform(sorted_entries, add_position).alias(name))
        )

    with_usage = accounts.join(
        _get_latest_usage_months(marts, accounts), "account_id", "left"
    )
    records = join_rollups(with_usage, "account_id", map(collect_entries, _LIST_SPECS))
    highlight_cols = named(
        call_count=size("calls").cast("bigint"),
        lead_count=size("leads").cast("bigint"),
        top_opp_id=get("deals", 0)["opp_id"],
        latest_call_id=get("calls", 0)["call_id"],
        top_lead_id=get("leads", 0)["lead_id"],
    )
    filled = records.withColumns(
        {name: coalesce(name, array()) for name in _LIST_SPECS}
    )
    return filled.select(*with_usage.columns, *highlight_cols, *_LIST_SPECS)


def _filter_by_account_ids(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    valid_rows = rows.dropna(subset="account_id")
    return (
        valid_rows
        if ids is None
        else null_safe_semi_join(
            valid_rows, ids.select("account_id").distinct(), ["account_id"]
        )
    )


def _get_latest_usage_months(
    marts: Mapping[str, DataFrame], ids: DataFrame | None
) -> DataFrame:
    monthly_usage = _filter_by_account_ids(
        marts["fct_product_usage"].select("account_id", *_USAGE_COLUMNS), ids
    )
    return first_per_key(monthly_usage, ["account_id"], [desc("usage_month")])


def _rank_entries(spec: ListSpec, entries: DataFrame) -> DataFrame:
    ranked = with_row_number(entries, "account_id", ["precedence"], "position")
    return ranked.select("account_id", col("position").cast("int"), *spec.fields)
