"""Resolve matched records to ranked candidate accounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    get,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from dealmill.concurrency import run_concurrently
from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.models.snapshot import Snapshot
from dealmill.operators.joins import lookup_join, null_safe_anti_join
from dealmill.operators.ranking import first_per_key
from dealmill.search.matching import (
    ACCOUNT_ID_FIELDS,
    ACCOUNT_NAME_FIELDS,
    MAX_MATCHES_PER_COLUMN,
    PreparedSearches,
    SearchableRecords,
    can_match_numbers,
)
from dealmill.search.requests import extract_searches
from dealmill.sources.scratch import pin

# A match's confidence is the sum of points for the match type (exact or partial), for the
# (input type, column role) pair, and for matching in the account dimension.
EXACT_POINTS = 20
PARTIAL_POINTS = 10
ROLE_POINTS = {
    ("email", "email"): 60,
    ("id", "accountId"): 60,
    ("id", "id"): 35,
    ("name", "accountName"): 55,
    ("name", "personName"): 25,
    ("name", "opportunityName"): 25,
}
ACCOUNT_TABLE_POINTS = 10

LAYERS = ("marts", "staging")

CANDIDATE_COLUMNS = """
    candidate_rank account_id account_name confidence reason layer table_name column_name matched_value matched_record
""".split()


def link_accounts(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_name`` from ``dim_accounts``, falling back to the matched record for unknown accounts.

    Matches with neither an account id nor an account name are dropped.
    """
    account_lookup = accounts.select(
        "account_id", *named(known_name="name", is_known=lit(True))
    )
    account_name = when(col("is_known"), col("known_name")).otherwise(
        col("stated_name")
    )
    linked = lookup_join(matches, account_lookup, "account_id").withColumn(
        "account_name", account_name
    )
    return linked.drop("known_name", "is_known", "stated_name").dropna(
        "all", subset=["account_id", "account_name"]
    )


def score_matches(matches: DataFrame) -> DataFrame:
    """Add a ``confidence`` score from 10 to 90 and a ``reason`` to each match."""
    is_exact = col("is_exact")
    role_points = sum(
        when(
            (col("input_type") == search_type) & (col("role") == role), points
        ).otherwise(0)
        for (search_type, role), points in ROLE_POINTS.items()
    )
    table_points = when(
        col("table_name") == "dim_accounts", ACCOUNT_TABLE_POINTS
    ).otherwise(0)
    confidence = (
        when(is_exact, EXACT_POINTS).otherwise(PARTIAL_POINTS)
        + role_points
        + table_points
    )
    reason = concat_ws(
        " ", first_matching_label({"Exact": is_exact}, "Partial"), "role", lit("match")
    )
    return matches.withColumns({"confidence": confidence, "reason": reason})


def rank_candidates(scored_matches: DataFrame) -> DataFrame:
    """Keep the best match per search and account, and rank the accounts by confidence.

    Ties are broken by the account's earliest match in discovery order. Matches are capped per search
    and column, so window partitions are small. All windows share one shuffle.
    """
    account_window = Window.partitionBy(
        "search_value", "account_id", "account_name"
    ).orderBy(desc("confidence"), "column", "match_rank")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_match = F.min(struct("column", "match_rank")).over(unbounded_window)
    ranked = scored_matches.repartition("search_value").withColumns(
        {"_earliest": earliest_match, "_place": row_number().over(account_window)}
    )
    rank = row_number().over(
        Window.partitionBy("search_value").orderBy(desc("confidence"), "_earliest")
    )
    return (
        ranked.filter(col("_place") == 1)
        .withColumn("candidate_rank", rank)
        .drop("_earliest", "_place")
    )


class Resolver:
    """Resolves searches against the marts, falling back to staging for searches with no candidate.

    Args:
        indexes: The persisted output of ``SearchableRecords.build_index`` for each layer that has one.
    """

    def __init__(
        self,
        marts: Mapping[str, DataFrame],
        staging: Mapping[str, DataFrame],
        indexes: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.marts = marts
        self.records = {
            layer: SearchableRecords(
                _filter_linkable_tables(tables), (indexes or {}).get(layer)
            )
            for layer, tables in zip(LAYERS, (marts, staging))
        }

    def within_reach(self, layer: str, values: DataFrame) -> SearchableRecords:
        """Prune a layer's records to those the searches need.

        All names are probed in staging, because names missing from the marts are rare there too.
        """
        return self.records[layer].within_reach(
            values, probe=can_match_numbers() | (layer == "staging")
        )

    def resolve(self, searches: PreparedSearches) -> DataFrame:
        """Return ranked candidate accounts per ``search_text``. Searches with no candidates are omitted."""
        return searches.for_each_spelling(self._resolve(searches.values)).select(
            "search_text", *CANDIDATE_COLUMNS
        )

    def ambiguous(self, searches: PreparedSearches) -> DataFrame:
        """Return searches where multiple accounts tie for the highest confidence, making rank 1 unreliable.

        ``tied_accounts`` counts all tied accounts, including those beyond the per-column match limit.
        The top two tied candidates are included for manual review.
        """
        mart_ties, resolved = self._ties("marts", searches.values)
        staging_ties, _ = self._ties(
            "staging",
            pin(null_safe_anti_join(searches.values, resolved, ["search_value"])),
        )
        top_account_columns = [
            get("accounts", index)[field].alias(f"{prefix}_{field}")
            for index, prefix in enumerate(("first", "second"))
            for field in ("account_id", "account_name")
        ]
        ties = mart_ties.unionByName(staging_ties).filter("tied_accounts > 1")
        return searches.for_each_spelling(ties).select(
            "search_text", "confidence", "tied_accounts", *top_account_columns
        )

    def _ties(self, layer: str, values: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a layer's top ``confidence``, ``accounts`` and ``tied_accounts`` per search, and the resolved searches.

        Only searches whose matches were truncated at their top confidence are rematched without a limit.
        Those matches are filtered to that confidence before being shuffled for the count.
        """
        records = self.within_reach(layer, values)
        ranking_columns = (
            "search_value",
            "column",
            "match_rank",
            "account_id",
            "stated_name",
            "confidence",
        )
        matches = pin(score_matches(records.match(values)).select(*ranking_columns))
        candidates = rank_candidates(link_accounts(matches, self.marts["dim_accounts"]))
        max_confidence = F.max("confidence").over(Window.partitionBy("search_value"))
        tied = candidates.withColumn("highest", max_confidence).filter(
            "confidence = highest"
        )
        # Candidates are capped per search and column, so the collected list stays small.
        account = when(
            isnotnull("account_id"),
            struct("candidate_rank", "account_id", "account_name"),
        )
        top_accounts = pin(
            tied.groupBy("search_value", "highest").agg(
                sort_array(collect_list(account)).alias("accounts")
            )
        )

        matches_at_limit = matches.filter(
            col("match_rank") == MAX_MATCHES_PER_COLUMN
        ).join(top_accounts, "search_value")
        truncated_searches = (
            matches_at_limit.filter("confidence >= highest")
            .select("search_value", "highest")
            .distinct()
        )
        all_matches = score_matches(
            records.match_accounts(pin(values.join(truncated_searches, "search_value")))
        )
        full_counts = (
            all_matches.filter("confidence = highest")
            .groupBy("search_value")
            .agg(count_distinct("account_id"))
        )
        tie_count = coalesce("in_full", size(array_distinct("accounts.account_id")))
        with_counts = top_accounts.join(
            full_counts.toDF("search_value", "in_full"), "search_value", "left"
        )
        return (
            with_counts.select(
                "search_value",
                "accounts",
                *named(confidence="highest", tied_accounts=tie_count),
            ),
            top_accounts,
        )

    def _resolve(self, values: DataFrame) -> DataFrame:
        mart_candidates = pin(self._candidates("marts", values))
        unresolved = pin(
            null_safe_anti_join(
                values,
                mart_candidates.filter(col("candidate_rank") == 1),
                ["search_value"],
            )
        )
        return mart_candidates.unionByName(self._candidates("staging", unresolved))

    def _candidates(self, layer: str, values: DataFrame) -> DataFrame:
        matches = self.within_reach(layer, values).match(values)
        # An account's first match in a column is also its best, and deduplicating to it needs no shuffle.
        deduplicated = first_per_key(
            matches,
            ["search_value", "column", "account_id", "stated_name"],
            ["match_rank"],
        )
        scored = score_matches(link_accounts(deduplicated, self.marts["dim_accounts"]))
        return (
            rank_candidates(scored)
            .withColumn("layer", lit(layer))
            .select("search_value", *CANDIDATE_COLUMNS)
        )


def prepare_snapshot(
    spark: SparkSession, snapshot: Snapshot, searches: DataFrame | None = None
) -> tuple[PreparedSearches, Resolver]:
    """Prepare the searches, extracted from the snapshot by default, and build a resolver for the snapshot.

    Each layer is indexed lazily, covering only the values needed by the searches run against it.
    """
    search_texts = extract_searches(snapshot.raw) if searches is None else searches
    prepared, resolver = run_concurrently(
        spark,
        lambda: PreparedSearches.of(search_texts),
        lambda: Resolver(snapshot.marts(), snapshot.staging()),
    )
    return prepared, resolver


def _filter_linkable_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keep tables with an account id or name column. Matches in other tables would all be dropped."""
    account_columns = {*ACCOUNT_ID_FIELDS, *ACCOUNT_NAME_FIELDS}
    return {
        name: table
        for name, table in tables.items()
        if account_columns & {c.lower() for c in table.columns}
    }
