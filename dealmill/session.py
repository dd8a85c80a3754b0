"""Create and configure Spark sessions."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Lookup joins are structured so that AQE can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column doubles the time it takes to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark sizes tasks by compressed bytes, but narrow rows take 10-50x more space in a sort or hash table.
FILE_BYTES_PER_TASK = 16 << 20
SHUFFLE_BYTES_PER_TASK = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing and the checkpoint directory come from the cluster config."""
    builder = SparkSession.builder.appName("dealmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **(settings or {}),
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def small_task_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session so that task count, not task size, scales with input. Finer-grained settings are preserved."""

    def cap_byte_setting(key: str, max_bytes: int) -> dict[str, str]:
        size, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", (spark.conf.get(key, None) or str(max_bytes)).lower()
        ).groups()
        return {
            key: str(min(max_bytes, int(size) * 1024 ** "bkmgtp".index(unit or "b")))
        }

    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        input_bytes // FILE_BYTES_PER_TASK,
    )
    settings = {
        **cap_byte_setting("spark.sql.files.maxPartitionBytes", FILE_BYTES_PER_TASK),
        **cap_byte_setting(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES_PER_TASK
        ),
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return clone_session(spark, settings)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
