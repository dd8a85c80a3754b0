"""Resumable end-to-end pipeline from CSV feeds to extracts."""

import logging
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from dealmill.concurrency import DEFAULT_WORKERS
from dealmill.functions.dates import resolve_snapshot_time
from dealmill.functions.measures import coalesce_zero
from dealmill.operators.joins import union_all
from dealmill.plans.export import export_warehouse
from dealmill.plans.ingest import resolve_feed_paths, load_feeds
from dealmill.plans.journal import Journal
from dealmill.plans.load_gate import LoadGate
from dealmill.plans.mart_checks import MartChecks
from dealmill.plans.refresh import refresh
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.rules import RULES, Rule
from dealmill.sources.audit import table_sizes
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder, NumberedFiles
from dealmill.sources.plain_store import PlainStore

log = logging.getLogger(__name__)


def rebuild(
    feed_dir: str,
    warehouse: Warehouse,
    extracts: PlainStore,
    as_of: datetime | None = None,
    blocking: Collection[Rule] = RULES,
    roster: DataFrame | None = None,
    workers: int = DEFAULT_WORKERS,
    on_step: Callable[[str], None] | None = None,
    mart_checks: MartChecks | None = None,
    gate: LoadGate | None = None,
) -> datetime:
    """Run the load, refresh and export steps in order, stopping at the first failure. Return the snapshot time used.

    Calling this again after an interruption resumes with the same snapshot time and skips tables that
    were already written. Changed feed files count as a new snapshot and start a new run.

    Args:
        as_of: Defaults to the unfinished run's snapshot time, if any, or now. A different time starts a new run.
        blocking, roster, mart_checks: See ``refresh``.
        workers, on_step: See ``Journal``.
        gate: See ``load_feeds``.
    """
    run_folder, as_of = _resume_or_start_run(
        warehouse.folder.child("_runs"),
        _fingerprint_feeds(warehouse.spark, feed_dir),
        as_of,
    )
    journal = Journal(run_folder, workers, on_step)
    journal.once(
        "load", lambda: load_feeds(warehouse, feed_dir, journal=journal, gate=gate)
    )
    journal.once(
        "refresh",
        lambda: refresh(warehouse, as_of, blocking, roster, journal, mart_checks),
    )
    journal.once(
        "export", lambda: export_warehouse(warehouse, extracts, journal).number
    )
    run_folder.create_json("finished.json", {})
    return as_of


def describe_stored_results(warehouse: Warehouse, extracts: PlainStore) -> DataFrame:
    """Return the row count of every raw table, mart and extract."""
    layers = {"raw": warehouse.raw, "marts": warehouse.marts, "export": extracts}
    return union_all(
        table_sizes(store.published()).select(
            lit(layer).alias("layer"), "table_name", "row_count"
        )
        for layer, store in layers.items()
    )


def _resume_or_start_run(
    folder: Folder, fingerprint: str, as_of: datetime | None
) -> tuple[Folder, datetime]:
    """Return a run's folder and snapshot time, resuming an unfinished run if ``fingerprint`` and ``as_of`` match."""
    runs = NumberedFiles(folder)
    last_run_id = runs.last_number()
    if last_run_id and not folder.child(str(last_run_id)).has("finished.json"):
        run_metadata = runs.read(last_run_id)
        run_as_of = datetime.fromisoformat(run_metadata["as_of"])
        if run_metadata["feeds"] == fingerprint and as_of in (None, run_as_of):
            log.info("going on with the run as of %s", run_as_of)
            return folder.child(str(last_run_id)), run_as_of
    as_of = resolve_snapshot_time(as_of)
    runs.create(last_run_id + 1, {"as_of": as_of.isoformat(), "feeds": fingerprint})
    return folder.child(str(last_run_id + 1)), as_of


def _fingerprint_feeds(spark: SparkSession, feed_dir: str) -> str:
    """Hash the feed files' paths, sizes and modification times without reading their contents."""
    files = spark.read.format("binaryFile").load(
        list(resolve_feed_paths(spark, feed_dir, FEED_SCHEMAS).values())
    )
    return files.agg(
        F.hex(coalesce_zero(bit_xor(xxhash64("path", "length", "modificationTime"))))
    ).first()[0]
