"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dealmill.sources.folders import TemporaryFolder

# Materialized tables often feed expensive stages. Small row groups let even a single file be split across tasks.
_ROW_GROUP_BYTES = 8 << 20

_lock = threading.Lock()
_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)
_pinned_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until the ``scratch_scope`` or application ends."""
    return f"{_current_folder(spark).location}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to scratch storage and return a DataFrame that reads the result.

    This truncates the lineage, lets several consumers reuse one computation, and gives the optimizer
    the actual size, so that it broadcasts the table if and only if it is small.
    """
    return _pin_in(_current_folder(rows.sparkSession), rows, rows.sparkSession)


def unpin(pinned_df: DataFrame) -> None:
    """Delete the files backing a result of ``pin``. The DataFrame must not be read afterwards."""
    _pinned_folders.pop(pinned_df).remove()


def pin_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` as a DataFrame in ``spark`` and clean up its intermediate data."""
    outer_folder = _current_folder(spark)
    with scratch_scope(spark):
        return _pin_in(outer_folder, compute(), spark)


def frees_scratch(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function whose first argument is a session so that it runs through ``pin_result``."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return pin_result(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. Results must be persisted elsewhere."""
    folder = TemporaryFolder(spark, application_folder(spark).location, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the application's shared scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, _shared_folder(spark), "dealmill"
            )
        return _application_folders[app_id]


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope_folder.get() or application_folder(spark)


def _pin_in(parent: TemporaryFolder, rows: DataFrame, spark: SparkSession) -> DataFrame:
    folder = TemporaryFolder(spark, parent.location, "pinned", until_exit=False)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder.location)
    pinned_df = spark.read.schema(rows.schema).parquet(folder.location)
    _pinned_folders[pinned_df] = folder
    return pinned_df


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
