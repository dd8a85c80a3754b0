"""Test as-of joins and interval sums against brute-force results, for windowed keys and a range-partitioned hot key."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, count_if, expr, lit

from dealmill.operators.timelines import as_of_join, sum_over_intervals
from dealmill.session import session_settings
from tests.support import assert_same_rows, final_plan, make_df, values

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_rows(seed: int, num_rows: int, num_value_columns: int) -> list[tuple]:
    """Generate rows with keys skewed to 1 and frequent ties, then append up to 20 duplicates. Any field may be null."""
    rng = random.Random(seed)
    keys = [1, 1, 1, 1, 2, 3, 10 + seed, None]
    numbers = [*range(60), None]
    rows = [
        (rng.choice(keys), *rng.choices(numbers, k=num_value_columns))
        for _ in range(num_rows)
    ]
    return rows + rows[:20]


@pytest.mark.parametrize(
    "forwards, allow_same_time, tolerance",
    [(False, True, None), (False, False, 2), (True, True, 0), (True, False, None)],
)
def test_as_of_join_matches_brute_force(spark, forwards, allow_same_time, tolerance):
    left_rows = random_rows(1, 300, 1)
    right_rows = random_rows(2, 120, 2)

    def find_nearest_match(key: int | None, left_time: int | None) -> tuple:
        candidates = [
            (right_time, value)
            for right_key, right_time, value in right_rows
            if None not in (key, left_time, right_time) and right_key == key
            if (right_time - left_time if forwards else left_time - right_time)
            >= (not allow_same_time)
            if tolerance is None or abs(right_time - left_time) <= tolerance
        ]
        ordered = sorted(
            candidates, key=lambda pair: (pair[0], -1 if pair[1] is None else pair[1])
        ) or [(None, None)]
        return ordered[0 if forwards else -1]

    dfs = make_df(spark, "key bigint, time int", left_rows), make_df(
        spark, "key int, row int, partner int", right_rows
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        joined_df = as_of_join(
            *dfs,
            "key",
            ("time", "row"),
            forwards,
            allow_same_time,
            tolerance,
            max_window_rows=100,
        )
    assert_same_rows(
        values(joined_df), [(*row, *find_nearest_match(*row)) for row in left_rows]
    )


def test_as_of_join_uses_wall_clock_tolerance_and_handles_empty_inputs(spark):
    left_df = make_df(
        spark,
        "key int, at timestamp_ntz",
        [(1, datetime(2024, 3, 10, hour)) for hour in (3, 4)],
    )
    right_df = make_df(
        spark, "key int, seen timestamp_ntz", [(1, datetime(2024, 3, 10, 1))]
    )
    joined_df = as_of_join(
        left_df, right_df, "key", ("at", "seen"), tolerance=timedelta(hours=2)
    )
    assert [seen for _, _, seen in values(joined_df)] == [
        datetime(2024, 3, 10, 1),
        None,
    ]
    assert values(
        as_of_join(left_df, right_df.limit(0), "key", ("at", "seen")), "seen"
    ) == [None, None]
    assert as_of_join(left_df.limit(0), right_df, "key", ("at", "seen")).count() == 0


def test_sum_over_intervals_matches_brute_force(spark):
    intervals = random_rows(3, 300, 2)
    points = random_rows(4, 400, 2)

    def compute_totals(
        key: int | None, start: int | None, end: int | None
    ) -> tuple[int, int]:
        candidates = [
            (at, value)
            for point_key, at, value in points
            if None not in (key, start, at) and point_key == key
        ]
        interval_values = [
            value
            for at, value in candidates
            if start <= at and (end is None or at < end)
        ]
        return len(interval_values), sum(
            value - 30 for value in interval_values if value is not None
        )

    dfs = make_df(spark, "key long, start int, end int", intervals), make_df(
        spark, "key int, at int, value int", points
    )
    measures = {"count": lit(1), "value": col("value") - 30}
    with session_settings(spark, NO_PARTITION_COALESCING):
        totals_df = sum_over_intervals(
            *dfs, "key", "at", ("start", "end"), measures, max_window_rows=150
        )
    assert_same_rows(
        values(totals_df),
        [(*interval, *compute_totals(*interval)) for interval in intervals],
    )


def test_hot_key_avoids_cartesian_and_nested_loop_joins(spark):
    num_rows = 100_000
    intervals_df = spark.range(num_rows).selectExpr(
        "1 AS key", "id AS start", "cast(NULL AS bigint) AS end"
    )
    points_df = spark.range(num_rows).selectExpr("1 AS key", "id AS at")
    counts_df = sum_over_intervals(
        intervals_df, points_df, "key", "at", ("start", "end"), {"points": lit(1)}
    )
    joined_df = as_of_join(
        intervals_df, points_df, "key", ("start", "at"), allow_same_time=False
    )
    for df, predicate in (
        (counts_df, f"points = {num_rows} - start"),
        (joined_df, "ifnull(at, -1) = start - 1"),
    ):
        check_df = df.agg(count_if(expr(predicate)))
        assert not re.search(
            "Cartesian|NestedLoop", final_plan(check_df)
        ) and check_df.collect() == [(num_rows,)]
