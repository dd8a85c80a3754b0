"""Match searches against table records.

Emails and ids require an exact match. Names match as substrings, with the LIKE wildcards ``%`` (any
sequence of characters) and ``_`` (any single character). Only the top k records per search and column
are needed, so the index stores at most that many per value. Matches are truncated to the top k on the
map side, so a broad search shuffles no more rows than a selective one.
"""

import string
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    replace,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from dealmill.functions.columns import named, quoted
from dealmill.functions.text import non_empty
from dealmill.operators.joins import (
    flag_bloom_matches,
    apply_bloom_filter,
    splittable_join,
    union_all,
)
from dealmill.operators.ranking import top_k_per_key
from dealmill.operators.substrings import choose_anchors, has_literal, substring_join
from dealmill.search.catalog import SearchableColumns
from dealmill.search.requests import classify, input_type
from dealmill.sources.scratch import pin

MAX_MATCHES_PER_COLUMN = 10

# Source columns for a record's account id, account name and display label.
ACCOUNT_ID_FIELDS = ("account_id", "converted_account_id")
ACCOUNT_NAME_FIELDS = ("account_name", "name", "company")
LABEL_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "company",
    "name",
    "account_name",
    "opp_name",
)

# Sort records by their table's first column, then by month. The remaining keys are tiebreakers for other tables.
_RECORD_ORDER = (
    "record_id",
    "usage_month",
    "account_id",
    "matched_record",
    "matched_value",
)
_RECORD_FIELDS = (*_RECORD_ORDER, "stated_name")
_ANCHOR_COLUMNS = ("anchor_size", "anchor")


@dataclass(frozen=True)
class PreparedSearches:
    """Searches normalised and materialised for matching.

    Attributes:
        requests: The output of ``classify``, one row per distinct ``search_text``.
        values: One row per distinct ``search_value``, with an anchor for each name that contains a literal.
    """

    requests: DataFrame
    values: DataFrame

    @classmethod
    def of(cls, searches: DataFrame) -> "PreparedSearches":
        """Prepare searches from any DataFrame with a ``search_text`` column."""
        requests = pin(classify(searches))
        is_anchorable = (col("input_type") == "name") & has_literal(col("search_value"))
        names, others = (
            requests.filter(cond).select("search_value").distinct()
            for cond in (is_anchorable, ~is_anchorable)
        )
        return cls(
            requests,
            pin(
                choose_anchors(names, "search_value").unionByName(
                    others, allowMissingColumns=True
                )
            ),
        )

    def for_each_spelling(self, results: DataFrame) -> DataFrame:
        """Join results back to each original ``search_text`` on ``search_value``."""
        return splittable_join(
            results,
            self.requests.select("search_text", "search_value"),
            ["search_value"],
        )


class SearchableRecords:
    """Records from a set of tables, projected to their searchable values, account and label.

    Args:
        index: The persisted output of ``build_index`` for these tables. Built lazily if omitted.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], index: DataFrame | None = None
    ) -> None:
        self._columns = SearchableColumns(tables)
        self._cells = self._columns.cells(self._columns.records(_record_fields))
        self._rivals = col("value_text")
        self._index = index

    def build_index(self) -> DataFrame:
        """Build an inverted index: one row per ``value_text`` and ``column``, with its top ``records``."""
        cells = self._cells.withColumn("rivals", self._rivals).drop("value_text")
        top_records = _top_records_per_column(
            cells, "rivals", MAX_MATCHES_PER_COLUMN
        ).withColumn("value_text", lower("matched_value"))
        records = collect_list(struct(*_RECORD_FIELDS)).alias("records")
        return (
            top_records.groupBy("rivals", "value_text", "column")
            .agg(records)
            .drop("rivals")
        )

    def index(self) -> DataFrame:
        if self._index is None:
            self._index = pin(self.build_index())
        return self._index

    def within_reach(
        self, searches: DataFrame, probe: Column | bool = False
    ) -> "SearchableRecords":
        """Prune values that none of the searches can return. No-op if the index already exists.

        Most values are ids, including all values of the largest tables. An id only matches the same number
        or a pattern of digits and wildcards. Without name searches, only exact matches are needed.
        Wildcard-only patterns match on length, so they need just the top records of each length.

        Args:
            probe: Selects the name searches to pre-match against the value column alone. Only the values
                that contain them are retained for those searches.
        """
        if self._index is not None:
            return self
        pruned = copy(self)
        is_number = _contains_only("value_text", string.digits)
        is_wildcard_only = ~has_literal(col("search_value"))
        is_name = (input_type() == "name") & ~is_wildcard_only
        is_probed = is_name & lit(probe)
        is_unprobed = is_name & ~lit(probe)
        search_flags = map(
            bool_or,
            (
                is_unprobed,
                is_unprobed & can_match_numbers(),
                is_probed,
                is_wildcard_only,
            ),
        )
        needs_all_text, needs_all_numbers, has_probes, has_wildcard_only = searches.agg(
            *search_flags
        ).first()
        if needs_all_text is None:
            pruned._cells = self._cells.limit(0)
        elif not needs_all_numbers:
            is_prunable = is_number | (not needs_all_text)
            lookup_keys = searches.filter(
                can_match_numbers() | (not needs_all_text)
            ).select(*named(value_text="search_value"))
            if has_probes:
                prunable_values = self._cells.filter(is_prunable).select("value_text")
                probe_matches = substring_join(
                    searches.filter(is_probed),
                    "search_value",
                    prunable_values,
                    "value_text",
                )
                lookup_keys = lookup_keys.union(probe_matches.select("value_text"))
            flagged = flag_bloom_matches(
                self._cells, lookup_keys, ["value_text"], "is_sought"
            )
            may_match = col("is_sought") | ~is_prunable
            pruned._cells = flagged if has_wildcard_only else flagged.filter(may_match)
            # Values are lowercase, so the uppercase prefix stops length keys from colliding with value keys.
            length_key = concat(lit("L"), length("value_text").cast("string"))
            pruned._rivals = when(may_match, col("value_text")).otherwise(length_key)
        return pruned

    def match(self, searches: DataFrame, k: int = MAX_MATCHES_PER_COLUMN) -> DataFrame:
        """Return the top ``k`` records per column for each row of ``PreparedSearches.values``, exact matches first."""
        if k > MAX_MATCHES_PER_COLUMN:
            raise ValueError(
                f"the index holds only {MAX_MATCHES_PER_COLUMN} records per value"
            )

        def explode_records(entries: DataFrame) -> DataFrame:
            return entries.select("*", inline("records")).drop("records")

        length_matches = _match_by_length(
            searches,
            explode_records(self.index()),
            lambda df: _top_records_per_column(df, "length", k),
        )
        matches = self._judged(
            [explode_records(_match_by_value(searches, self.index())), *length_matches]
        )
        top_matches = top_k_per_key(
            matches,
            ["search_value", "column"],
            [desc("is_exact"), *_RECORD_ORDER],
            k,
            "match_rank",
        )
        return self._described(top_matches)

    def match_accounts(self, searches: DataFrame) -> DataFrame:
        """Return every matching ``account_id`` per search and column, with no top-k limit.

        Extra columns of ``searches`` are passed through so that matches can be filtered before a shuffle.
        """
        account_values = pin(
            self._cells.select("value_text", "column", "account_id").dropna().distinct()
        )
        length_matches = _match_by_length(searches, account_values, lambda df: df)
        return self._described(
            self._judged([_match_by_value(searches, account_values), *length_matches])
        )

    @staticmethod
    def _judged(match_dfs: list[DataFrame]) -> DataFrame:
        return (
            union_all(match_dfs)
            .withColumn("is_exact", col("search_value") == col("value_text"))
            .drop("value_text")
        )

    def _described(self, matches: DataFrame) -> DataFrame:
        return matches.withColumns(
            {"input_type": input_type(), **self._columns.origin()}
        )


def can_match_numbers() -> Column:
    """Return whether a search contains only digits and wildcards, and can therefore match a number."""
    return _contains_only("search_value", f"{string.digits}%_")


def _contains_only(column: str, allowed_chars: str) -> Column:
    return btrim(column, lit(allowed_chars)) == ""


def _match_by_value(searches: DataFrame, values: DataFrame) -> DataFrame:
    """Join searches to values, by substring for anchored searches and by equality for the rest."""
    unanchored = (
        searches.filter(isnull("anchor"))
        .drop(*_ANCHOR_COLUMNS)
        .withColumn("value_text", col("search_value"))
    )
    exact_matches = splittable_join(
        apply_bloom_filter(values, unanchored, ["value_text"]),
        unanchored,
        ["value_text"],
    )
    return substring_join(searches, "search_value", values, "value_text").unionByName(
        exact_matches
    )


def _match_by_length(
    searches: DataFrame, cells: DataFrame, prune: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return the partial matches of wildcard-only or empty searches, or an empty list if there are no such searches.

    These searches match any value at least as long as their number of ``_`` wildcards. Rows can therefore
    be pruned before the join, first per actual ``length`` and then per required length.
    """
    min_length = length(replace(col("search_value"), lit("%"))).alias("length")
    wildcard_searches = (
        searches.filter(~has_literal(col("search_value")))
        .select("*", min_length)
        .drop(*_ANCHOR_COLUMNS)
    )
    length_cap = wildcard_searches.agg(F.max("length")).first()[0]
    if length_cap is None:
        return []
    with_length = cells.withColumn(
        "length", least(length("value_text"), lit(length_cap))
    )
    exploded = prune(with_length).withColumn(
        "length", explode(sequence(lit(0), "length"))
    )
    matches = splittable_join(wildcard_searches, prune(exploded), ["length"])
    return [matches.filter("search_value != value_text").drop("length")]


def _top_records_per_column(cells: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_key(cells, [key, "column"], _RECORD_ORDER, k, "_rank").drop(
        "_rank"
    )


def _record_fields(table: DataFrame) -> list[Column]:
    """Build the record columns reported with a match: sort keys, account and label."""
    column_names = {name.lower() for name in table.columns}
    first_field = table.schema[0]

    def cast_columns(names: Iterable[str], data_type: str) -> list[Column]:
        return [
            col(name).try_cast(data_type) for name in names if name in column_names
        ] or [lit(None).cast(data_type)]

    return named(
        record_id=(
            quoted(first_field.name)
            if isinstance(first_field.dataType, IntegralType)
            else lit(None)
        ).cast("bigint"),
        usage_month=coalesce(*cast_columns(["usage_month"], "date")),
        account_id=coalesce(*cast_columns(ACCOUNT_ID_FIELDS, "bigint")),
        stated_name=coalesce(
            *map(non_empty, cast_columns(ACCOUNT_NAME_FIELDS, "string"))
        ),
        matched_record=concat_ws(
            ", ", *map(non_empty, cast_columns(LABEL_FIELDS, "string"))
        ),
    )
