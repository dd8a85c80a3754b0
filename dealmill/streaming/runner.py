"""Stream files from a directory and pass each micro-batch to a sink."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealmill.session import session_settings
from dealmill.sources.feeds import FEED_SCHEMAS
from dealmill.sources.folders import Folder

# State grows with the number of keys, so keep it on executor disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Without this, all rows in a hot key's session window are shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Inbox:
    """An input directory for one feed's Parquet files, with its trigger and batch size settings.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the stream
            processes the available files and stops.
        state_partitions: The number of state partitions for a stateful job. Defaults to the session's
            shuffle partition count and cannot change after the stream first starts.
    """

    path: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.path)


def start_stream(
    rows: DataFrame,
    inbox: Inbox,
    location: str,
    sink: Callable[[DataFrame, int], Any],
    mode: str = "update",
) -> StreamingQuery:
    """Start or resume a streaming query whose sink writes to ``location``.

    The checkpoint is stored with the tables because its batch ids are only meaningful for those tables.
    The last batch may be replayed after a restart, so the sink must be idempotent.
    """
    spark = rows.sparkSession
    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = rows.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
    # A streaming query copies the session's settings when it starts.
    with _state_settings(spark, inbox.state_partitions):
        return writer.option(
            "checkpointLocation", Folder(spark, location).resolve("_checkpoint")
        ).start()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings, and the shuffle partition count if given."""
    with _settings_lock:
        settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with session_settings(spark, settings):
            yield
