"""Translate a feed's cleaning rules to Spark SQL, since the catalog can only store views as SQL."""

from datetime import datetime

from dealmill.functions.columns import identifier
from dealmill.models.staging import FeedCleaner


def build_cleaning_query(
    cleaner: FeedCleaner, raw_query: str, columns: list[str], as_of: datetime
) -> str:
    """Build SQL that applies the rules of ``cleaner`` to the given columns of ``raw_query``."""
    conditions = [f"{name} IS NOT NULL" for name in cleaner.required]
    if cleaner.period:
        conditions.append(" <= ".join(cleaner.period))
    if cleaner.event_time:
        conditions.append(
            f"{cleaner.event_time} <= CAST('{as_of.isoformat()}' AS TIMESTAMP_NTZ)"
        )
    source_sql = f"({raw_query}) WHERE {' AND '.join(conditions)}"

    if dedup_rule := cleaner.one_per_key:
        order_by = [
            f"{dedup_rule.by} {'DESC' if dedup_rule.latest else 'ASC'}",
            *map(identifier, dedup_rule.tie_breakers(columns)),
        ]
        window = f"PARTITION BY {', '.join(dedup_rule.key)} ORDER BY {', '.join(f'{key} NULLS LAST' for key in order_by)}"
        source_sql = f"(SELECT *, row_number() OVER ({window}) AS _rank FROM {source_sql}) WHERE _rank = 1"

    repairs = {
        **{name: f"abs({name})" for name in cleaner.unsigned},
        **{name: _clamp_sql(name, *bounds) for name, bounds in cleaner.ranges.items()},
        **{name: f"if(contains({name}, '@'), {name}, NULL)" for name in cleaner.emails},
    }
    select_exprs = (
        f"{repairs[name]} AS {name}" if name in repairs else identifier(name)
        for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source_sql}"


def _clamp_sql(name: str, low: float, high: float | None) -> str:
    capped = name if high is None else f"if({name} > {high}, {high}, {name})"
    return f"if({name} < {low}, {low}, {capped})"
