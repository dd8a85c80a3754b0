from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit

from dealmill.functions.columns import named
from dealmill.functions.dates import day
from dealmill.insights import active_users, attribution, queries
from dealmill.plain_sql import statement, find_sql_files
from dealmill.vocabulary import CLOSED_STAGES, OPEN_STAGES
from tests.rows import touch
from tests.support import (
    assert_same_rows,
    name_of,
    list_queries,
    run_sql,
    make_snapshot,
    values,
)

QUERIES_WITH_SQL = [
    query for query in list_queries(queries) if name_of(query) in find_sql_files()
]


def run_named_statement(name: str, data_dir: str) -> list[dict]:
    return run_sql(statement(name), data_dir).to_pylist()


def iterate_hitting_probabilities(
    transitions: Counter, goal_state: object, removed_state: object = None
) -> dict:
    """Iteratively compute each state's probability of reaching ``goal_state`` without visiting ``removed_state``."""
    outgoing_counts = Counter()
    for (source, _), count in transitions.items():
        outgoing_counts[source] += count
    probabilities = defaultdict(float, {goal_state: 1.0})
    for _ in range(600):
        updated = defaultdict(float, {goal_state: 1.0})
        for (source, target), count in transitions.items():
            if source != removed_state:
                updated[source] += (
                    probabilities[target] * count / outgoing_counts[source]
                )
        probabilities = updated
    return probabilities


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_insight_matches_reference_sql(check_against_sql, query):
    check_against_sql(query)


def test_stage_win_probability_matches_brute_force(spark, data_dir):
    deals = run_named_statement("fct_opportunities", data_dir)
    paths = defaultdict(list)
    stage_entries = [
        row
        for row in run_named_statement("stg_stage_history", data_dir)
        if row["stage"] in OPEN_STAGES and row["entered_at"]
    ]
    for entry in sorted(
        stage_entries,
        key=lambda row: (row["entered_at"], row["stage_history_id"], row["stage"]),
    ):
        paths[entry["opp_id"]].append(entry["stage"])
    expected = []
    for segment in {row["account_segment"] for row in deals}:
        transitions, amounts = Counter(), Counter()
        for row in (row for row in deals if row["account_segment"] == segment):
            outcome = (
                ["won"]
                if row["is_won"]
                else ["lost"] if row["stage"] == "Closed Lost" else []
            )
            transitions.update(
                pair
                for pair in pairwise(paths[row["opp_id"]] + outcome)
                if pair[0] != pair[1]
            )
            amounts[row["stage"]] += (
                (row["amount"] or 0) if row["is_closed"] is False else 0
            )
        probabilities = iterate_hitting_probabilities(transitions, "won")
        for stage in OPEN_STAGES:
            exit_count = sum(
                count for (source, _), count in transitions.items() if source == stage
            )
            expected.append(
                (
                    segment,
                    stage,
                    exit_count,
                    probabilities[stage],
                    amounts[stage],
                    probabilities[stage] * amounts[stage],
                )
            )
    assert_same_rows(values(queries.stage_win_probability(spark, data_dir)), expected)


def test_channel_attribution_matches_brute_force_removal_effects(spark, data_dir):
    leads = {row["lead_id"]: row for row in run_named_statement("stg_leads", data_dir)}
    channels = {
        row["campaign_id"]: row["channel"]
        for row in run_named_statement("stg_campaigns", data_dir)
    }
    paths, transitions = defaultdict(list), Counter()
    for row in sorted(
        run_named_statement("stg_lead_activities", data_dir),
        key=lambda r: (r["activity_date"], r["activity_id"]),
    ):
        lead, channel = leads.get(row["lead_id"]), channels.get(row["campaign_id"])
        if (
            lead
            and channel is not None
            and row["activity_date"].date() <= (lead["converted_date"] or date.max)
        ):
            paths[row["lead_id"]].append(channel)
    start, converted, dropped = 0, 1, 2
    for lead_id, path in paths.items():
        end = dropped if leads[lead_id]["converted_opp_id"] is None else converted
        transitions.update(
            pair for pair in pairwise([start, *path, end]) if pair[0] != pair[1]
        )
    reach = Counter(channel for path in paths.values() for channel in set(path))
    baseline = iterate_hitting_probabilities(transitions, converted)[start]
    effects = {
        channel: 1
        - iterate_hitting_probabilities(transitions, converted, channel)[start]
        / baseline
        for channel in reach
    }
    conversions = sum(
        count for (_, target), count in transitions.items() if target == converted
    )
    expected = [
        (name, reach[name], effect, conversions * effect / sum(effects.values()))
        for name, effect in effects.items()
    ]
    assert_same_rows(
        values(queries.channel_removal_attribution(spark, data_dir)), expected
    )


def test_attribution_is_null_without_conversions(spark):
    snapshot = make_snapshot(
        spark,
        leads=[{"lead_id": 1}],
        campaigns=[{"campaign_id": 1, "channel": "start"}],
        lead_activities=[touch(1, 1, 1, 1)],
    )
    attribution_df = attribution.channel_removal_attribution(
        *map(snapshot.staged, ("leads", "lead_activities", "campaigns"))
    )
    assert values(attribution_df) == [("start", 1, None, None)]


def test_stage_duration_percentiles_are_within_error_bound(spark, data_dir):
    segments = {
        row["opp_id"]: row["account_segment"]
        for row in run_named_statement("fct_opportunities", data_dir)
    }
    groups = defaultdict(list)
    for row in run_named_statement("stg_stage_history", data_dir):
        is_completed = row["exited_at"] and row["days_in_stage"] is not None
        if (
            is_completed
            and row["opp_id"] in segments
            and row["stage"] not in CLOSED_STAGES
        ):
            groups[segments[row["opp_id"]], row["stage"]].append(row["days_in_stage"])
    actual = queries.stage_duration_percentiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        days = np.array(groups[row.account_segment, row.stage])
        assert (row.stays, row.avg_days) == (len(days), pytest.approx(days.mean()))
        for quantile, value in ((0.5, row.p50_days), (0.9, row.p90_days)):
            assert (
                value in days
                and (days < value).mean() <= quantile + 0.01
                and (days <= value).mean() >= quantile - 0.01
            )


def test_approx_active_users_is_exact_at_low_cardinality(spark, data_dir):
    users = defaultdict(list)
    for row in run_named_statement("stg_product_events", data_dir):
        if row["feature"] is not None:
            users[row["feature"], row["event_timestamp"].toordinal()].append(
                row["product_user_id"]
            )

    def count_distinct_users(feature: str, end: int, days: int) -> int:
        return len(
            {
                user
                for offset in range(days)
                for user in users.get((feature, end - offset), [])
            }
        )

    expected = [
        (
            feature,
            date.fromordinal(end),
            len(user_ids),
            *(count_distinct_users(feature, end, days) for days in (1, 7, 30)),
        )
        for (feature, end), user_ids in users.items()
    ]
    assert_same_rows(values(queries.approx_active_users(spark, data_dir)), expected)


def test_approx_active_users_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    day_offset = (col("id") / 20_000).cast("int")
    event_date = date_add(day(date(2024, 1, 1)), day_offset)
    events_df = spark.range(200_000).select(
        *named(product_user_id="id", feature=lit("API"), event_timestamp=event_date)
    )
    columns = ("event_date", "users_1d", "users_7d", "users_30d")
    estimates = values(active_users.approx_active_users(events_df), *columns)
    for days, (_, *actual) in enumerate(estimates, start=1):
        assert actual == pytest.approx(
            [20_000, 20_000 * min(days, 7), 20_000 * days], rel=0.06
        )
    assert (
        values(
            active_users.approx_active_users(events_df.union(events_df).repartition(5)),
            *columns,
        )
        == estimates
    )
