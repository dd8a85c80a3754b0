"""Data quality rule evaluation.

The checked columns are stacked into indexed values, so the number of shuffles doesn't grow with the
number of rules. The report only needs counts: it scans each table once and aggregates each key value
together with its foreign key references, without a join. The violations query leaves null and orphan rows
unaggregated, so that a single task never has to emit all the failures for a skewed value.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType

from dealmill.functions.columns import named, literal_at, quoted
from dealmill.operators.joins import null_safe_anti_join, union_all
from dealmill.quality.rules import NOT_NULL, RELATIONSHIPS, RULES, UNIQUE, Rule
from dealmill.sources.literals import literal_table

log = logging.getLogger(__name__)

_RULE_VALUE_KEY = ["number", "bad_value"]


def check_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per rule with its failure count, including rules that pass.

    Each row with a null, each distinct duplicated value and each orphan row counts as one failure.
    """
    checked = _CheckedValues(tables, rules)
    zeros = checked.spark.range(0, len(rules), 1, 1).select(
        *named(number=col("id").cast("int"), count=lit(0))
    )
    totals = (
        zeros.unionByName(checked.failure_counts())
        .groupBy("number")
        .agg(F.sum("count").alias("failures"))
    )
    has_failures = col("failures") > 0
    return totals.select(
        *_rule_columns(rules),
        "failures",
        *named(should_warn=has_failures, should_error=has_failures),
    )


def check_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per failure, with the offending value and the number of affected records."""
    checked = _CheckedValues(tables, rules)
    row_failures = checked.nulls().unionByName(
        checked.without_parent(checked.children())
    )
    failures = row_failures.withColumn("count", lit(1)).unionByName(checked.repeats())
    return failures.select(
        *_rule_columns(rules), "bad_value", *named(n_records="count")
    )


def count_failures(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> dict[str, int]:
    """Run the checks and return the failure counts by rule name."""
    rows = check_report(tables, rules).collect()
    counts = {(row.rule, row.table_name, row.column_name): row.failures for row in rows}
    return {rule.name: counts[rule.kind, rule.table, rule.column] for rule in rules}


def get_blocking_failures(
    failures: Mapping[str, int], blocking: Iterable[Rule]
) -> dict[str, int]:
    """Log the result of ``count_failures`` and return the counts for the blocking rules that failed."""
    for name, count in failures.items():
        log.log(
            logging.WARNING if count else logging.INFO,
            "%s has %d failures",
            name,
            count,
        )
    return {
        rule.name: failures[rule.name] for rule in blocking if failures.get(rule.name)
    }


class _CheckedValues:
    """The column values to validate, cast to bigint if all checked columns are integral and to string otherwise."""

    def __init__(self, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> None:
        self._rules = dict(enumerate(rules))
        self._parents = {
            rule_id: _get_rule_key(rule)
            for rule_id, rule in enumerate(rules)
            if rule.kind == RELATIONSHIPS
        }
        columns = {(rule.table, rule.column) for rule in rules} | set(
            self._parents.values()
        )
        self._tables = {name: tables[name] for name in {table for table, _ in columns}}
        dtypes = (
            None if "," in column else self._tables[table].schema[column].dataType
            for table, column in columns
        )
        self._type = (
            "bigint"
            if all(isinstance(dtype, IntegralType) for dtype in dtypes)
            else "string"
        )
        self.spark = self._tables[rules[0].table].sparkSession

    def failure_counts(self) -> DataFrame:
        """Return the failure ``count`` per rule ``number`` for each value that may violate a rule."""
        references: dict[tuple[str, str], list[int]] = {
            _get_rule_key(rule): [] for rule in self._rules.values()
        }
        for rule_id, parent in self._parents.items():
            references[parent].append(rule_id)
        is_null = col("bad_value").isNull()
        row_counts = col("rows")

        def evaluate_rule(rule_id: int, rule: Rule) -> Column:
            if rule.kind == NOT_NULL:
                fails, count = is_null, row_counts[0]
            elif rule.kind == UNIQUE:
                fails = ~is_null & (row_counts[0] > 1)
                count = lit(1).cast("long")
            else:
                fails = ~is_null & (row_counts[0] == 0)
                count = row_counts[1 + references[_get_rule_key(rule)].index(rule_id)]
            applies = col("key") == list(references).index(_get_rule_key(rule))
            return struct(
                *named(number=lit(rule_id), count=when(applies & fails, count))
            )

        candidates = self._tallies(references).filter(is_null | (row_counts[0] != 1))
        return candidates.select(
            inline(
                array(
                    *(
                        evaluate_rule(rule_id, rule)
                        for rule_id, rule in self._rules.items()
                    )
                )
            )
        )

    def nulls(self) -> DataFrame:
        return self._of_kind(NOT_NULL).filter(col("bad_value").isNull())

    def repeats(self) -> DataFrame:
        return (
            self._of_kind(UNIQUE)
            .dropna()
            .groupBy(*_RULE_VALUE_KEY)
            .count()
            .filter(col("count") > 1)
        )

    def children(self) -> DataFrame:
        return self._of_kind(RELATIONSHIPS).dropna()

    def without_parent(self, children: DataFrame) -> DataFrame:
        return null_safe_anti_join(
            children, self._stacked(self._parents).distinct(), _RULE_VALUE_KEY
        )

    def _tallies(
        self, references: Mapping[tuple[str, str], Sequence[int]]
    ) -> DataFrame:
        """Count ``rows`` per ``key`` and value as an array: the key column first, then each foreign key to it."""
        compared_keys = {
            _get_rule_key(rule)
            for rule in self._rules.values()
            if rule.kind != NOT_NULL
        }
        structs_by_table: dict[str, list[Column]] = {
            table: [] for table in sorted(self._tables)
        }
        for key_id, (key, rule_ids) in enumerate(references.items()):
            foreign_keys = [
                (self._rules[rule_id].table, self._rules[rule_id].column)
                for rule_id in rule_ids
            ]
            for position, (table, column) in enumerate([key, *foreign_keys]):
                value = _composite_value(column).cast(self._type)
                fields = named(
                    key=lit(key_id),
                    place=lit(position),
                    bad_value=value,
                    is_compared=lit(key in compared_keys),
                )
                structs_by_table[table].append(struct(*fields))
        stacked = union_all(
            self._tables[table].select(inline(array(*structs)))
            for table, structs in structs_by_table.items()
        )
        positions = range(1 + max(map(len, references.values())))
        row_counts = array(
            *(count_if(col("place") == position) for position in positions)
        )
        return (
            stacked.filter("is_compared OR bad_value IS NULL")
            .groupBy("key", "bad_value")
            .agg(row_counts.alias("rows"))
        )

    def _of_kind(self, kind: str) -> DataFrame:
        columns = {
            rule_id: (rule.table, rule.column)
            for rule_id, rule in self._rules.items()
            if rule.kind == kind
        }
        return self._stacked(columns)

    def _stacked(self, columns: Mapping[int, tuple[str, str]]) -> DataFrame:
        if not columns:
            return literal_table(self.spark, f"number int, bad_value {self._type}", [])
        return union_all(
            self._tables[table].select(
                *named(
                    number=lit(rule_id),
                    bad_value=_composite_value(column).cast(self._type),
                )
            )
            for rule_id, (table, column) in columns.items()
        )


def _get_rule_key(rule: Rule) -> tuple[str, str]:
    """Return the (table, column) a rule is checked against: the parent key for a relationship, otherwise its own."""
    return (
        (rule.parent, rule.parent_column)
        if rule.kind == RELATIONSHIPS
        else (rule.table, rule.column)
    )


def _composite_value(columns: str) -> Column:
    """Return a single column as is, or a composite key as a JSON string that is null if any component is null."""
    if "," not in columns:
        return quoted(columns)
    parts = array(*(quoted(name).cast("string") for name in columns.split(",")))
    return when(forall(parts, isnotnull), to_json(parts))


def _rule_columns(rules: Sequence[Rule]) -> list[Column]:
    return named(
        rule=literal_at((rule.kind for rule in rules), "number"),
        table_name=literal_at((rule.table for rule in rules), "number"),
        column_name=literal_at((rule.column for rule in rules), "number"),
    )
