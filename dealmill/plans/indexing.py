"""Warehouse search indexes, built once after a refresh and reused by every search until the next refresh."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealmill.plans.journal import Journal
from dealmill.plans.warehouse import Warehouse
from dealmill.search.resolution import LAYERS, Resolver
from dealmill.sources.store import Release

log = logging.getLogger(__name__)


def publish_search_indexes(warehouse: Warehouse) -> Release:
    """Index the published marts and the staging views that they were built from."""
    marts = warehouse.marts.published()
    records = _build_resolver(warehouse, marts).records
    written_tables = Journal().write_tables(
        "search", warehouse.search, LAYERS, lambda layer: records[layer].build_index()
    )
    return warehouse.search.publish(written_tables, {"marts_release": marts.number})


def get_warehouse_resolver(warehouse: Warehouse) -> Resolver:
    """Return a resolver for the published marts, using the stored indexes if they are up to date."""
    marts = warehouse.marts.published()
    indexes = warehouse.search.latest()
    if indexes.notes.get("marts_release") == marts.number:
        return _build_resolver(warehouse, marts, indexes)
    log.info("these marts have no stored search index, so one is built for this run")
    return _build_resolver(warehouse, marts)


def _build_resolver(
    warehouse: Warehouse, marts: Release, indexes: Mapping[str, DataFrame] | None = None
) -> Resolver:
    # Use the marts' source snapshot: after a blocked refresh, the latest staging views show rejected data.
    return Resolver(marts, warehouse.snapshot_behind(marts).staging(), indexes)
