"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

DEFAULT_WORKERS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Key], Result],
    keys: Iterable[Key],
    workers: int = DEFAULT_WORKERS,
) -> dict[Key, Result]:
    """Call ``action`` for each key in a thread pool and return the results by key.

    On failure, pending calls are skipped, running calls finish, and the exception is re-raised.
    """
    failed = threading.Event()

    def run_unless_failed(key: Key) -> Result | None:
        if failed.is_set():
            return None
        try:
            return action(key)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(workers) as pool:
        # Each call gets its own copy of the caller's context, job group and scheduler pool.
        futures = {
            key: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_unless_failed),
                key,
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in argument order."""
    return list(
        map_concurrently(
            spark, lambda index: actions[index](), range(len(actions))
        ).values()
    )
