"""Maintain the current deals table from a stream of exported deal records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct
from pyspark.sql.streaming import StreamingQuery

from dealmill.models.staging import CLEANERS
from dealmill.sources.store import TableStore
from dealmill.streaming.runner import Inbox, start_stream
from dealmill.streaming.upserts import upsert_sink

DEALS_TABLE = "current_deals"


def start_deal_upsert(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Upsert into ``current_deals`` in ``store`` so it matches the staging view of all records received."""
    deals = _select_best_records(inbox.read(store.spark, "opportunities"))
    return start_stream(
        deals, inbox, store.location, upsert_sink(store, DEALS_TABLE, ["opp_id"])
    )


def _select_best_records(records: DataFrame) -> DataFrame:
    """Deduplicate deals by precedence, then clean them. State holds raw records because raw values break ties."""
    cleaner = CLEANERS["opportunities"]
    best_record = min_by(
        struct(*records.columns), cleaner.one_per_key.precedence(records.columns)
    )
    deduplicated = (
        cleaner.usable(records).groupBy("opp_id").agg(best_record.alias("record"))
    )
    return cleaner.repair(deduplicated.select("record.*"))
