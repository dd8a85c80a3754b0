"""Incrementally maintain the monthly usage mart from deliveries or a stream of product events.

Every build of the mart also stores its *tallies*: event counts by user and by feature. These allow a month
to be recomputed, including exact distinct counts, without rereading its events. Both tables are sorted
by month and account, so Parquet can skip data that a delivery doesn't affect. With ``MONTHLY_LAYOUT``,
which a refresh uses, partition pruning skips the other months' files entirely.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    desc,
    isnull,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dealmill.errors import MissingEventCountsError
from dealmill.functions.dates import day
from dealmill.functions.labels import first_matching_label
from dealmill.models.staging import CLEANERS
from dealmill.models.usage import (
    USAGE_COLUMNS,
    USAGE_KEY,
    merge_partial_counts,
    build_usage_mart_rows,
    fct_product_usage,
    aggregate_monthly_counts,
    usage_tallies,
)
from dealmill.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    splittable_join,
)
from dealmill.operators.ranking import first_per_key
from dealmill.sources.layouts import Layout
from dealmill.sources.store import Release, StoredTable, TableStore
from dealmill.streaming.runner import Inbox, start_stream
from dealmill.streaming.upserts import (
    STREAM,
    Delivery,
    append_or_upsert,
    reset_delivery_metadata,
)

USAGE_TABLE = "fct_product_usage"
TALLY_TABLE = "usage_tallies"
MONTHLY_LAYOUT = Layout(partition_by="usage_month", sort_by="account_id")

# Up to this many accounts are selected with a pushed-down IN filter. Larger sets use a semi join.
_MAX_LISTED_ACCOUNTS = 100


def build_usage(store: TableStore, events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fully rebuild the mart from cleaned events, ready for incremental merges, and return it."""
    tables = write_usage(store, events, accounts)
    return store.publish(tables, reset_delivery_metadata(store.latest()))[USAGE_TABLE]


def write_usage(
    store: TableStore, events: DataFrame, accounts: DataFrame, layout: Layout = Layout()
) -> dict[str, StoredTable]:
    """Write the mart and its tallies from cleaned events, to be published together. Merges preserve the layout."""
    tallies = store.write(
        TALLY_TABLE, _sort_within_partitions(usage_tallies(events)), layout
    )
    rows = fct_product_usage(aggregate_monthly_counts(store.read(tallies)), accounts)
    return _link_mart_and_tallies(
        store.write(USAGE_TABLE, _sort_within_partitions(rows), layout), tallies
    )


def merge_usage(
    store: TableStore, events: DataFrame, accounts: DataFrame, delivery: Delivery
) -> bool:
    """Merge cleaned events from any months into the stored mart. Return False if the delivery was already merged.

    Only changed rows are written: the delivery's account-months and the later rows whose trends depend on them.
    If the mart was stored without its tallies, raise ``MissingEventCountsError`` and leave it unchanged.
    """
    release = store.latest()
    if USAGE_TABLE not in release:
        delivery.publish(release, write_usage(store, events, accounts))
        return True
    _require_tallies(release)
    if delivery.is_in(release):
        return False
    new_tallies = store.write(
        TALLY_TABLE, _sort_within_partitions(usage_tallies(events))
    )
    tallies = append_or_upsert(
        release,
        TALLY_TABLE,
        new_tallies,
        tidy=lambda rows: _sort_within_partitions(merge_partial_counts(rows)),
    )
    changed_rows = compute_changed_rows(
        release[USAGE_TABLE], store.read(tallies), store.read(new_tallies), accounts
    )
    updates = store.write(
        USAGE_TABLE,
        _sort_within_partitions(changed_rows),
        release.tables[USAGE_TABLE].parts[0].layout,
    )
    mart = append_or_upsert(
        release, USAGE_TABLE, updates, USAGE_KEY, _sort_within_partitions
    )
    delivery.publish(release, _link_mart_and_tallies(mart, tallies))
    return True


def start_usage_stream(
    inbox: Inbox, accounts: DataFrame, store: TableStore, as_of: datetime | None = None
) -> StreamingQuery:
    """Merge each micro-batch of raw events into the mart in ``store``.

    Args:
        accounts: The cleaned accounts, treated as static.
        as_of: Events after this time are dropped. Defaults to the micro-batch timestamp.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_usage(store, batch, accounts, Delivery(STREAM, batch_id))

    events = CLEANERS["product_events"](
        inbox.read(store.spark, "product_events"), as_of
    )
    return start_stream(events, inbox, store.location, merge_batch)


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with a ``change`` column marking each row as inserted, updated or unchanged."""
    row = struct(*USAGE_COLUMNS)
    joined = splittable_join(
        after, before.select(*USAGE_KEY, row.alias("earlier")), USAGE_KEY, "left"
    )
    change = first_matching_label(
        {"inserted": col("earlier").isNull(), "unchanged": col("earlier") == row},
        "updated",
    )
    return joined.select(*USAGE_COLUMNS, change.alias("change"))


def compute_changed_rows(
    mart: DataFrame, tallies: DataFrame, new_tallies: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Recompute the mart rows for the account-months in ``new_tallies`` and for the next active month after each."""
    account = col("account_id")
    month = col("usage_month")
    months, min_id, max_id = new_tallies.agg(
        sort_array(collect_set(month)), F.min(account), F.max(account)
    ).first()
    if not months:
        return mart.limit(0)
    affected_keys = new_tallies.select(*USAGE_KEY).distinct()
    in_range = account.between(min_id, max_id) | account.isNull()
    affected_tallies = null_safe_semi_join(
        tallies.filter(month.isin(*map(day, months)) & in_range),
        affected_keys,
        USAGE_KEY,
    )
    recomputed = aggregate_monthly_counts(merge_partial_counts(affected_tallies))

    # Accounts that are active every month need only a one-month lookback from the delivery's first month.
    is_recent = month >= add_months(day(months[0]), -1)
    recent_rows = null_safe_semi_join(
        mart.filter(is_recent & in_range), affected_keys, ["account_id"]
    )
    returning_accounts = null_safe_anti_join(
        new_tallies.select(account).distinct(),
        mart.filter(is_recent & in_range),
        ["account_id"],
    )
    stored_rows = recent_rows.unionByName(
        _get_latest_rows(mart.filter(~is_recent & in_range), returning_accounts)
    )

    old_versions = stored_rows.select(
        *recomputed.columns, "prev_month_events", lit(False).alias("is_new")
    )
    versions = old_versions.unionByName(
        recomputed.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return build_usage_mart_rows(_select_affected_months(versions), accounts)


def _select_affected_months(versions: DataFrame) -> DataFrame:
    """Select the new row versions and the next active month after each, with ``prev_month_events`` recomputed."""
    account_window = Window.partitionBy("account_id")
    is_new = col("is_new")
    ordered_window = account_window.orderBy("usage_month", is_new.desc())
    initial_prev_events = min_by(
        "prev_month_events", when(~is_new, col("usage_month"))
    ).over(account_window)
    is_replaced = lag("usage_month").over(ordered_window).eqNullSafe(col("usage_month"))
    current = versions.withColumns(
        {"opening": initial_prev_events, "is_replaced": is_replaced}
    ).filter("NOT is_replaced")
    lag_columns = {
        "prev_month_events": coalesce(
            lag("total_events").over(ordered_window), "opening"
        ),
        "is_affected": is_new | lag(is_new).over(ordered_window),
    }
    return current.withColumns(lag_columns).filter("is_affected")


def _get_latest_rows(mart: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest mart row, if any, for each of the given accounts."""
    ids = [row.account_id for row in accounts.limit(_MAX_LISTED_ACCOUNTS + 1).collect()]
    if len(ids) > _MAX_LISTED_ACCOUNTS:
        rows = null_safe_semi_join(mart, accounts, ["account_id"])
    else:
        rows = mart.filter(
            col("account_id").isin(set(ids) - {None})
            | (isnull("account_id") & (None in ids))
        )
    return first_per_key(rows, ["account_id"], [desc("usage_month")])


def _link_mart_and_tallies(
    mart: StoredTable, tallies: StoredTable
) -> dict[str, StoredTable]:
    return {
        USAGE_TABLE: mart,
        TALLY_TABLE: replace(tallies, backs=mart.parts[-1].folder),
    }


def _require_tallies(release: Release) -> None:
    if (
        TALLY_TABLE not in release
        or release.tables[TALLY_TABLE].backs
        != release.tables[USAGE_TABLE].parts[-1].folder
    ):
        raise MissingEventCountsError(
            f"{USAGE_TABLE} in {release.store.location} lacks its tallies; rebuild it first"
        )


def _sort_within_partitions(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("usage_month", "account_id")
