"""Append or upsert a delivery into stored tables exactly once, at a cost proportional to the delivery's size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from dealmill.sources.store import Release, StoredTable, TableStore

MAX_PARTS = 16
STREAM = "stream"


@dataclass(frozen=True)
class Delivery:
    """Identifies data that is merged atomically: a named delivery or a numbered micro-batch of a stream."""

    source: str
    number: int = 0

    def is_in(self, release: Release) -> bool:
        return release.notes.get("merged", {}).get(self.source, -1) >= self.number

    def publish(self, after: Release, tables: Mapping[str, StoredTable]) -> Release:
        """Atomically publish the changed tables and record this delivery as merged."""
        merged = {**after.notes.get("merged", {}), self.source: self.number}
        return after.store.publish(tables, {"merged": merged}, after)


def reset_delivery_metadata(release: Release) -> dict:
    """Return the metadata for a full rebuild: clear named deliveries but keep the stream's batch id to skip replays."""
    return {
        "merged": {
            source: batch_id
            for source, batch_id in release.notes.get("merged", {}).items()
            if source == STREAM
        }
    }


def upsert_sink(
    store: TableStore, name: str, key: Sequence[str] = ()
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` sink that upserts each batch by ``key``, or appends if there is none."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        release = store.latest()
        delivery = Delivery(STREAM, batch_id)
        if delivery.is_in(release):
            # The rows are already stored, but Spark only commits a batch's state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            delivery.publish(
                release,
                {name: append_or_upsert(release, name, store.write(name, batch), key)},
            )

    return upsert


def append_or_upsert(
    release: Release,
    name: str,
    incoming: StoredTable,
    key: Sequence[str] = (),
    tidy: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> StoredTable:
    """Return the table with the newly written rows appended, or upserted if ``key`` is given.

    Once a table exceeds ``MAX_PARTS``, its newest parts are passed through ``tidy`` and compacted into one, using
    the oldest part's layout. An older part is included only if it is at most twice their combined size, so the
    bulk of the table is rarely rewritten.
    """
    existing_parts = release.tables[name].parts if name in release else ()
    table = replace(incoming, parts=existing_parts + incoming.parts, key=tuple(key))
    if len(table.parts) <= MAX_PARTS:
        return table
    start = len(table.parts) - 2
    while start > 0 and table.parts[start - 1].size <= 2 * sum(
        part.size for part in table.parts[start:]
    ):
        start -= 1
    rows_to_compact = release.store.read(replace(table, parts=table.parts[start:]))
    compacted = release.store.write(name, tidy(rows_to_compact), table.parts[0].layout)
    return replace(table, parts=table.parts[:start] + compacted.parts)
