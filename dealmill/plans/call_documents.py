"""Load calls delivered as JSON documents, each with a nested ``trackers`` array."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    transform,
)

from dealmill.concurrency import map_concurrently
from dealmill.errors import FeedError
from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows, coalesce_zero
from dealmill.operators.joins import lookup_join
from dealmill.plans.warehouse import Warehouse
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder
from dealmill.sources.json_feeds import UNDECLARED, read_json_lines
from dealmill.sources.observed import create_observation_session, write_with_counts
from dealmill.sources.scratch import pin, scratch_scope
from dealmill.sources.store import Release

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "call_quarantine"


def load_call_documents(
    warehouse: Warehouse,
    path: str,
    call_fields: str = FEED_SCHEMAS["calls"],
    tracker_fields: str = FEED_SCHEMAS["call_trackers"],
) -> dict[str, int]:
    """Atomically replace the raw ``calls``, ``call_trackers`` and ``call_quarantine``; return their row counts.

    Call and tracker fields outside the schema are kept in the ``undeclared`` column, which staging views omit.
    Each tracker's ``call_id`` is overwritten with that of its parent call. Lines rejected by
    ``read_json_lines`` are quarantined in full. The feed is parsed only once.
    """
    if not Folder(warehouse.spark, path).exists():
        raise FeedError(f"not delivered: {path}")
    spark = create_observation_session(warehouse.spark)
    schema = f"{call_fields}, trackers array<struct<{tracker_fields}>>"
    with scratch_scope(spark):
        parsed_df = pin(read_json_lines(spark, path, schema))
        calls_df = parsed_df.filter(isnull("reject")).select("document.*")
        trackers = transform(
            array_compact("trackers"),
            lambda tracker: tracker.withField("call_id", col("call_id")),
        )
        tables = {
            "calls": calls_df.drop("trackers"),
            "call_trackers": calls_df.select(inline(trackers)),
            QUARANTINE_TABLE: parsed_df.filter(isnotnull("reject")).select("reject.*"),
        }
        written_tables = map_concurrently(
            spark,
            lambda name: write_with_counts(warehouse.raw, name, tables[name]),
            tables,
        )
    warehouse.raw.publish(written_tables)
    warehouse.update_layer("raw")
    loaded_counts = {name: table.rows for name, table in written_tables.items()}
    log.info(
        "loaded %d calls and %d trackers, and quarantined %d lines",
        *loaded_counts.values(),
    )
    return loaded_counts


def summarize_loaded_calls(
    release: Release, new_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each loaded call with its tracker totals, plus one row holding only the quarantined ``lines`` count.

    Args:
        new_fields: Undeclared fields to extract as columns, mapped to their types. Failed casts yield null.
    """
    aggregations = {
        "tracker_count": count_rows(),
        "topics": count_distinct("tracker_name"),
        "total_mentions": F.sum("mention_count"),
    }
    calls_df = release["calls"]
    undeclared = col(UNDECLARED).cast("map<string, variant>")
    summary_df = lookup_join(
        calls_df,
        release["call_trackers"].groupBy("call_id").agg(*named(**aggregations)),
        "call_id",
    ).select(
        *(name for name in calls_df.columns if name != UNDECLARED),
        *(
            undeclared[name].try_cast(data_type).alias(name)
            for name, data_type in (new_fields or {}).items()
        ),
        *named(lines=lit(1), **{name: coalesce_zero(name) for name in aggregations}),
    )
    return summary_df.unionByName(
        release[QUARANTINE_TABLE].agg(count_rows().alias("lines")),
        allowMissingColumns=True,
    )
