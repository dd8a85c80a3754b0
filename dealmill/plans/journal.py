"""Checkpoint completed steps so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from dealmill.concurrency import DEFAULT_WORKERS, map_concurrently
from dealmill.sources.folders import Folder
from dealmill.sources.store import StoredTable, TableStore

log = logging.getLogger(__name__)


class Journal:
    """Runs named steps, skipping those that already have a checkpoint.

    Args:
        folder: Where step results are saved. If None, checkpointing is disabled and every step runs.
        workers: Number of tables to write concurrently.
        on_step: Callback invoked with each step's name on completion. Raising from it aborts the run.
    """

    def __init__(
        self,
        folder: Folder | None = None,
        workers: int = DEFAULT_WORKERS,
        on_step: Callable[[str], None] | None = None,
    ) -> None:
        self._folder = folder
        self._workers = workers
        self._on_step = on_step

    def is_done(self, step: str) -> bool:
        return self._folder is not None and self._folder.has(f"{step}.json")

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Return the step's checkpointed result, or run ``action``, whose result must be JSON-serializable."""
        if self.is_done(step):
            log.info("%s was done before", step)
            return self._folder.read_json(f"{step}.json")
        result = action()
        if self._folder is not None:
            self._folder.create_json(f"{step}.json", result)
        log.info("%s is done", step)
        if self._on_step:
            self._on_step(step)
        return result

    def write_tables(
        self,
        stage: str,
        store: TableStore,
        names: Iterable[str],
        build_table: Callable[[str], DataFrame],
    ) -> dict[str, StoredTable]:
        """Write one table per name, each as the step ``<stage>.<name>``, ready to be published together."""
        return self.write_groups(
            stage,
            store,
            names,
            lambda name: {name: store.write(name, build_table(name))},
        )

    def write_groups(
        self,
        stage: str,
        store: TableStore,
        names: Iterable[str],
        write_group: Callable[[str], dict[str, StoredTable]],
    ) -> dict[str, StoredTable]:
        """Like ``write_tables``, but each step performs its own writes and may produce multiple tables."""

        def run_step(name: str) -> dict[str, dict]:
            return self.once(
                f"{stage}.{name}",
                lambda: {
                    key: table.to_json() for key, table in write_group(name).items()
                },
            )

        groups = map_concurrently(store.spark, run_step, names, self._workers).values()
        return {
            name: StoredTable.from_json(table)
            for group in groups
            for name, table in group.items()
        }
