import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from dealmill.models.stage_calls import fct_stage_calls
from dealmill.operators import intervals as interval_join
from dealmill.operators.intervals import point_in_interval_join
from dealmill.operators.sequences import with_running_max
from dealmill.session import session_settings
from tests.rows import make_call, make_stage_entry
from tests.support import assert_same_rows, final_plan, make_df, make_snapshot, values

POINTS = "id bigint, key bigint, time bigint"
INTERVALS = "key bigint, name string, since bigint, until bigint"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_interval_join(
    points: list[tuple], intervals: list[tuple]
) -> list[tuple]:
    def contains(interval: tuple, point: tuple) -> bool:
        (key, _, start, end), (_, point_key, time) = interval, point
        return (
            None not in (key, start, time)
            and key == point_key
            and start <= time
            and (end is None or time < end)
        )

    rows = []
    for point in points:
        matches = [interval for interval in set(intervals) if contains(interval, point)]
        for interval in matches:
            row_number = sum(
                contains(interval, other)
                and (other[2], other[0]) <= (point[2], point[0])
                for other in points
            )
            rows.append((*point, *interval[1:], len(matches), row_number))
        rows += [] if matches else [(*point, None, None, None, 0, None)]
    return rows


@pytest.mark.parametrize(
    "bucket_points, max_window_rows",
    [(128, 100_000), (3, 40)],
    ids=["whole keys", "split keys"],
)
def test_join_matches_brute_force_for_open_overlapping_empty_and_duplicate_intervals(
    spark, bucket_points, max_window_rows
):
    rng = random.Random(1)
    keys = [None, *range(12), *[5] * 12]
    times = [None, None, *range(-5, 25)]
    points = [
        (point_id, rng.choice(keys), rng.choice(times)) for point_id in range(250)
    ]
    intervals = [
        (rng.choice(keys), rng.choice(["a", None]), *rng.choices(times, k=2))
        for _ in range(150)
    ]
    input_dfs = make_df(spark, POINTS, points), make_df(spark, INTERVALS, intervals * 2)
    with session_settings(spark, NO_PARTITION_COALESCING):
        joined_df = point_in_interval_join(
            *input_dfs,
            "key",
            "time",
            ("since", "until"),
            bucket_points,
            max_window_rows,
        )
    assert_same_rows(values(joined_df), brute_force_interval_join(points, intervals))


def test_hot_key_candidate_pairs_stay_proportional_to_matches(spark, monkeypatch):
    """Half of the points share one timestamp, just before all the open-ended intervals start."""
    points_df = spark.range(40_000).selectExpr(
        "id", "1 AS key", "least(id, 20000) AS time"
    )
    until_expr = "if(id <= 20000, least(id + 4, 20000), NULL) AS until"
    intervals_df = spark.range(30_000).selectExpr("1 AS key", "id AS since", until_expr)
    candidate_dfs = []
    original_join = interval_join.splittable_join
    monkeypatch.setattr(
        interval_join,
        "splittable_join",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[0],
    )
    joined_df = point_in_interval_join(
        points_df, intervals_df, "key", "time", ("since", "until"), bucket_points=4
    )
    match_count_df = joined_df.filter("covering > 0").groupBy().count()
    assert "NestedLoop" not in final_plan(match_count_df) and values(
        match_count_df, "count"
    ) == [4 * 20_000 - 6]
    assert candidate_dfs[0].count() < 2 * 4 * 20_000


def test_running_max_propagates_across_range_partitions(spark):
    numbers = [None, *random.Random(2).sample(range(-500, 500), 400)]
    df = make_df(spark, "place bigint, number bigint", enumerate(numbers)).repartition(
        3
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        result_df = with_running_max(df, [col("place")], "number", "highest")
    expected = [(i, max(numbers[1 : i + 1], default=None)) for i in range(len(numbers))]
    assert values(result_df, "place", "highest") == expected


def test_call_at_transition_time_is_assigned_to_new_stage(spark):
    entered_at = datetime(2024, 1, 1, 23)
    changed_at = datetime(2024, 1, 5)
    history = [
        make_stage_entry(1, entered_at, exited_at=changed_at),
        make_stage_entry(1, changed_at, "Proposal"),
        make_stage_entry(1, changed_at, "Proposal", stage_history_id=2),
    ]
    times = [datetime(2024, 1, 1), datetime(2024, 1, 2, 1), changed_at, changed_at]
    calls = [
        make_call(call_id, opp_id=1, call_date=time)
        for call_id, time in enumerate(times)
    ]
    snapshot = make_snapshot(spark, stage_history=history, calls=calls)
    stage_calls_df = fct_stage_calls(
        snapshot.staged("calls"), snapshot.staged("stage_history")
    )
    assert values(
        stage_calls_df,
        "call_id",
        "stage",
        "covering_stays",
        "days_into_stage",
        "call_number",
    ) == [
        (0, None, 0, None, None),
        (1, "Discovery", 1, 1, 1),
        (2, "Proposal", 1, 0, 1),
        (3, "Proposal", 1, 0, 2),
    ]
