"""Load, validate and model the optional dashboard and chat feeds, separately from the twelve core feeds."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from dealmill.errors import QualityGateError
from dealmill.models.collaboration import OPTIONAL_CLEANERS, refresh_bi_usage
from dealmill.plans.ingest import load_feeds
from dealmill.plans.warehouse import Warehouse, register_views
from dealmill.quality.checks import get_blocking_failures, count_failures
from dealmill.quality.rules import OPTIONAL_FEED_RULES, Rule
from dealmill.sources.audit import row_counts
from dealmill.sources.feeds import OPTIONAL_FEED_SCHEMAS
from dealmill.sources.literals import literal_table


class OptionalFeeds:
    """Isolates the optional feeds in three ``layers`` under ``<warehouse>/optional`` so they can't block core feeds."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.layers = warehouse.optional()

    def refresh(
        self,
        feed_dir: str,
        as_of: datetime,
        blocking: Collection[Rule] = OPTIONAL_FEED_RULES,
    ) -> DataFrame:
        """Load the four CSV feeds, publish their staging views, run quality checks and store ``fct_bi_usage``.

        Returns a report with one row per rule and per relation. If a ``blocking`` rule fails, raises
        ``QualityGateError`` and leaves the mart unchanged.
        """
        loaded_counts = load_feeds(self.layers, feed_dir, OPTIONAL_FEED_SCHEMAS)
        raw = self.layers.raw.latest()
        self.layers.staging.publish(
            {}, {"raw_release": raw.number, "as_of": as_of.isoformat()}
        )
        self.register_views()
        for layer in ("raw", "staging"):
            self._warehouse.update_layer(layer)

        rules = list(dict.fromkeys([*OPTIONAL_FEED_RULES, *blocking]))
        failures = count_failures(raw, rules)
        if blocking_failures := get_blocking_failures(failures, blocking):
            raise QualityGateError(blocking_failures)
        refresh_bi_usage(self.layers.marts, raw["bi_usage"], raw["bi_workbooks"], as_of)
        marts = self.layers.marts.latest()
        register_views(marts)
        self._warehouse.update_layer("marts")

        derived_counts = row_counts({**self.staging_views(), **marts})
        report_rows = [
            *(
                (rule.kind, rule.table, loaded_counts[rule.table], failures[rule.name])
                for rule in rules
            ),
            *(
                ("raw", feed, row_count, None)
                for feed, row_count in loaded_counts.items()
            ),
            *(
                ("marts" if name in marts else "staging", name, row_count, None)
                for name, row_count in derived_counts.items()
            ),
        ]
        schema = "step string, table_name string, row_count bigint, failures bigint"
        return literal_table(self.layers.spark, schema, report_rows)

    def staging_views(self) -> Mapping[str, DataFrame]:
        """Return the latest staging views by name, or an empty mapping if the feeds were never loaded."""
        notes = self.layers.staging.latest().notes
        if not notes:
            return {}
        raw = self.layers.raw.release(notes["raw_release"])
        as_of = datetime.fromisoformat(notes["as_of"])
        return {
            f"stg_{feed}": clean(raw[feed], as_of)
            for feed, clean in OPTIONAL_CLEANERS.items()
        }

    def register_views(self) -> None:
        """Register the staging views and the mart for use in Spark SQL."""
        register_views({**self.staging_views(), **self.layers.marts.latest()})
