"""Validate the keys and referential integrity of the stored marts as the final step of a refresh."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from dealmill.errors import MartCheckError
from dealmill.plans.warehouse import Warehouse
from dealmill.quality.checks import get_blocking_failures, count_failures
from dealmill.quality.rules import MART_KEY_RULES, MART_RULES, Rule
from dealmill.sources.audit import row_counts
from dealmill.sources.literals import literal_table

REPORT_TABLE = "mart_checks"

_REPORT_SCHEMA = "rule string, table_name string, column_name string, row_count bigint, failures bigint, status string"


@dataclass(frozen=True)
class MartChecks:
    """Data quality checks for the marts. ``rules`` may be empty, and those not in ``blocking`` only warn."""

    rules: Sequence[Rule] = MART_RULES
    blocking: Collection[Rule] = MART_KEY_RULES

    def run(self, warehouse: Warehouse) -> None:
        """Store each rule's result, then raise ``MartCheckError`` if a blocking rule failed. No mart is modified."""
        marts = warehouse.marts.published()
        failures = count_failures(marts, self.rules) if self.rules else {}
        mart_row_counts = row_counts(marts)
        blocking_failures = get_blocking_failures(failures, self.blocking)

        def build_report_row(rule: Rule) -> tuple:
            status = (
                "error"
                if rule.name in blocking_failures
                else "warn" if failures[rule.name] else "pass"
            )
            return (
                rule.kind,
                rule.table,
                rule.column,
                mart_row_counts[rule.table],
                failures[rule.name],
                status,
            )

        warehouse.checks.replace(
            REPORT_TABLE,
            literal_table(
                warehouse.spark, _REPORT_SCHEMA, map(build_report_row, self.rules)
            ),
        )
        if blocking_failures:
            raise MartCheckError(blocking_failures)
