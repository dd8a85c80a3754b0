"""Test the generic operators against brute-force implementations on small random inputs."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import groupby, pairwise
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.functions.text import contains_pattern
from dealmill.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from dealmill.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    null_safe_anti_join,
)
from dealmill.operators.markov import AbsorbingChain, compute_pass_through_probabilities
from dealmill.operators.sequences import (
    with_next_value,
    with_row_number,
    with_running_extreme,
    with_running_max,
    with_running_sums,
)
from dealmill.operators.similarity import find_similar_texts
from dealmill.operators.substrings import choose_anchors, substring_join
from dealmill.session import session_settings
from dealmill.sources.scratch import pin
from tests.support import assert_same_frames, final_plan, make_df, values

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def random_texts(
    rng: random.Random, alphabet: str, count: int, max_length: int
) -> list[str]:
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def make_text_df(spark, column: str, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, f"{column} string", [(text,) for text in texts])


def brute_force_similar_pairs(
    left: list[str], right: list[str], threshold: float
) -> list[tuple]:
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in left + right
    }
    squared_threshold = Fraction(str(threshold)) ** 2
    return sorted(
        (
            left_text,
            right_text,
            len(trigrams[left_text]),
            len(trigrams[right_text]),
            overlap,
        )
        for left_text in set(left)
        for right_text in set(right)
        if (overlap := len(trigrams[left_text] & trigrams[right_text]))
        and overlap**2
        >= squared_threshold * len(trigrams[left_text]) * len(trigrams[right_text])
    )


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookup_join(spark):
    fact_df = make_df(spark, "key bigint", [(1,), (2,), (None,)])
    dim_df = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    assert values(lookup_join(fact_df, dim_df, "key")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert values(null_safe_semi_join(fact_df, dim_df, ["key"]), "key") == [None, 1]
    assert values(null_safe_anti_join(fact_df, dim_df, ["key"]), "key") == [2]


def test_semi_join_matches_int_and_bigint_keys(spark):
    int_df = make_df(spark, "key int", [(1,), (-2,)])
    bigint_df = make_df(spark, "key bigint", [(-2,), (2**40,)])
    assert (
        values(null_safe_semi_join(int_df, bigint_df, ["key"]))
        == values(null_safe_semi_join(bigint_df, int_df, ["key"]))
        == [(-2,)]
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_applies_between_aggregations_on_join_key(spark, hot_key):
    key = when(col("id") % 2 == 0, hot_key).otherwise(col("id")).alias("key")
    fact_df = spark.range(0, 100_000, 1, 8).select(key, xxhash64("id").alias("payload"))
    dim_df = spark.range(0, 100_000, 1, 8).groupBy(col("id").alias("key")).count()
    aggregated_df = (
        lookup_join(fact_df, dim_df, "key")
        .groupBy("key")
        .agg(F.max(col("payload") % col("count")).alias("x"))
    )
    with session_settings(spark, SKEW_SETTINGS):
        assert "skew=true" in final_plan(aggregated_df.agg(F.sum("x")))


def test_skew_join_applies_to_each_chained_join_on_same_key(spark):
    key = when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("key")
    fact_df = spark.range(0, 100_000, 1, 8).select(key, xxhash64("id").alias("payload"))
    dim_df = spark.range(0, 100_000, 1, 8).select(*named(key="id", label=col("id") + 1))
    joined_df = null_safe_semi_join(
        null_safe_semi_join(lookup_join(fact_df, dim_df, "key"), dim_df, ["key"]),
        dim_df.drop("label"),
        ["key"],
    )
    with session_settings(spark, SKEW_SETTINGS):
        assert (
            final_plan(joined_df.agg(F.max(col("payload") % col("label")))).count(
                "skew=true"
            )
            == 3
        )


@pytest.mark.parametrize("max_window_rows", [0, 40, 10_000])
def test_row_number_and_next_value_are_independent_of_partitioning(
    spark, max_window_rows
):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, rng.randint(2, 30)]), rng.randint(0, 3), n)
        for n in range(600)
    ]
    df = make_df(spark, "key bigint, score bigint, id bigint", rows)
    order_by = [desc("score"), "id"]
    row_numbers, next_ids = [], []
    for key in {row[0] for row in rows}:
        ids = [
            row[2]
            for row in sorted(rows, key=lambda row: (-row[1], row[2]))
            if row[0] == key
        ]
        row_numbers += [
            (row_id, row_number) for row_number, row_id in enumerate(ids, start=1)
        ]
        next_ids += zip(ids, [*ids[1:], None])
    assert values(
        with_row_number(df, "key", order_by, "place", max_window_rows), "id", "place"
    ) == sorted(row_numbers)
    assert values(
        with_next_value(df, "key", order_by, "id", "next", max_window_rows),
        "id",
        "next",
    ) == sorted(next_ids)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 6000, 1 << 20])
def test_substring_join_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(2)
    texts = random_texts(rng, "aab\n\\.😀%", 150, 30) + [
        "x" * 3000 + "needle é" + "y" * 3000
    ]
    substrings = [text[rng.randrange(len(text)) :][:25] for text in texts if text]
    patterns = {
        *random_texts(rng, "ab\n\\.😀%_", 150, 7),
        *substrings,
        "x%needle_é%y",
        texts[-1][5:-5],
    }
    patterns = sorted(pattern for pattern in patterns if pattern.strip("%_"))
    wildcards = {"%": ".*", "_": "."}
    expected = [
        (pattern, text)
        for pattern in patterns
        for text in texts
        if re.search(
            "".join(
                wildcards.get(char, re.escape(char)) for char in pattern.strip("%")
            ),
            text,
            re.DOTALL,
        )
    ]
    anchored_df = pin(
        choose_anchors(make_text_df(spark, "pattern", patterns), "pattern")
    )
    matches_df = substring_join(
        anchored_df,
        "pattern",
        make_text_df(spark, "text", [*texts, None]),
        "text",
        max_broadcast_bytes,
    )
    assert values(matches_df) == sorted(expected)


def test_patterns_with_common_suffix_get_distinct_anchors(spark):
    patterns = [f"{number:06d}%international holdings" for number in range(200)]
    anchored_df = choose_anchors(make_text_df(spark, "pattern", patterns), "pattern")
    assert len(set(values(anchored_df, "anchor"))) == len(patterns)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    df = make_df(spark, "text string, pattern string", [("a" * 500, "a%" * 40 + "b")])
    assert df.select(contains_pattern(col("text"), col("pattern"))).first()[0] is False


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    right = random_texts(rng, "ab😀", 120, 12) + random_texts(
        rng, "abcdefghij ", 40, 300
    )
    edited = [
        text[: rng.randint(len(text) // 2, len(text))] + "zq"[: rng.randint(0, 2)]
        for text in right
    ]
    left = sorted({*edited, *(text + text[::-2] for text in right), *right[::5]})
    left_df = make_text_df(spark, "text", [*left, None])
    right_df = make_text_df(spark, "text", right * 2)
    assert values(
        find_similar_texts(left_df, right_df, threshold, k=len(right))
    ) == brute_force_similar_pairs(left, right, threshold)


def top_three_per_text(pairs: list[tuple]) -> list[list[tuple]]:
    by_text = groupby(pairs, key=lambda pair: pair[0])
    return [
        sorted(matches, key=lambda pair: (-Fraction(pair[4] ** 2, pair[3]), pair[1]))[
            :3
        ]
        for _, matches in by_text
    ]


def test_similarity_join_prunes_near_duplicate_pairs_but_keeps_top_matches(spark):
    long_prefix = "".join(random.Random(1).choices(ascii_lowercase, k=400))
    left = [
        f"the consolidated holding company, branch {number}"
        for number in range(1000, 1400, 2)
    ] + ["other firm"]
    right = [
        f"the consolidated holding company, branch {number}"
        for number in range(1000, 1300)
    ] + ["other firms"]
    left = [*left, f"{long_prefix} 17", long_prefix[50:]]
    right = right + [f"{long_prefix} {number}" for number in range(99)]
    all_pairs = brute_force_similar_pairs(left, right, 0.8)
    actual = values(
        find_similar_texts(
            make_text_df(spark, "text", left),
            make_text_df(spark, "text", right),
            0.8,
            k=3,
        )
    )
    assert top_three_per_text(actual) == top_three_per_text(all_pairs)
    assert len(actual) < len(all_pairs) / 15


def test_near_duplicate_pair_count_scales_roughly_linearly(spark):
    rng, pair_counts = random.Random(2), []
    for size in (400, 800):
        suffixes = ("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(2 * size))
        names = [f"the consolidated holding company {suffix}" for suffix in suffixes]
        left, right = names[:size], names[size:]
        actual = values(
            find_similar_texts(
                make_text_df(spark, "text", left),
                make_text_df(spark, "text", right),
                0.8,
                k=3,
            )
        )
        assert top_three_per_text(actual)[:100] == top_three_per_text(
            brute_force_similar_pairs(sorted(left)[:100], right, 0.8)
        )
        pair_counts.append(len(actual))
    assert pair_counts[1] < 2.5 * pair_counts[0]


def test_similarity_join_limits_pairs_before_shuffle_for_large_prefix_groups(spark):
    rng = random.Random(5)
    prefixes = (
        "the consolidated holding company",
        "northern mutual insurance group of",
    )
    names = [
        f"{rng.choice(prefixes)} {''.join(rng.choices(ascii_lowercase, k=6))}"
        for _ in range(8000)
    ]
    left, right = names[:4000], names[4000:]
    matches_df = find_similar_texts(
        make_text_df(spark, "text", left), make_text_df(spark, "text", right), 0.8, k=3
    )
    assert re.search(
        r"hashpartitioning\(left_id.*\n.*WindowGroupLimit.*dense_rank.*Partial",
        final_plan(matches_df),
    )
    actual = sorted(map(tuple, matches_df.collect()))
    assert top_three_per_text(actual)[:40] == top_three_per_text(
        brute_force_similar_pairs(sorted(left)[:40], right, 0.8)
    )
    assert len(actual) <= 4 * len(left)


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(10)
    long_text, other_text = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü -", k=size))
        for size in (30_000, 3000)
    )
    texts_df = make_text_df(spark, "text", [long_text + "!", other_text])
    matches_df = find_similar_texts(
        make_text_df(spark, "text", [other_text + long_text]), texts_df, 0.8, k=1
    )
    assert (
        values(matches_df)
        == brute_force_similar_pairs(
            [other_text + long_text], [long_text + "!", other_text], 0.8
        )
        != []
    )

    patterns_df = pin(
        choose_anchors(
            make_text_df(spark, "pattern", [long_text[-20:] + "!", "e%?"]), "pattern"
        )
    )
    assert values(substring_join(patterns_df, "pattern", texts_df, "text")) == [
        (long_text[-20:] + "!", long_text + "!")
    ]


def test_connected_components_handles_long_chains_and_high_frequency_values(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-1000, 1000), 400)
    chain_nodes = nodes[:250]
    star_nodes = nodes[250:390]
    pair_nodes = nodes[390:392]
    node_values = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    node_values += (
        [(node, "crowd") for node in star_nodes]
        + [(node, "couple") for node in pair_nodes * 2]
        + [(nodes[-1], "own")]
    )
    edges_df = build_edges_by_shared_value(
        make_df(spark, "node bigint, value string", node_values), "node", ["value"]
    )
    assert edges_df.count() == 249 + 139 + 1
    expected = [
        (node, min(component))
        for component in (chain_nodes, star_nodes, pair_nodes)
        for node in component
        if node != min(component)
    ]
    assert values(connected_components(edges_df)) == sorted(expected)


def test_absorbing_chain_handles_backward_transitions_sinks_and_closed_cycles():
    transitions = {
        ("a", "b"): 1,
        ("a", "lost"): 1,
        ("b", "a"): 1,
        ("b", "won"): 1,
        ("c", "d"): 4,
        ("d", "c"): 1,
    }
    chain = AbsorbingChain(transitions, "won")
    assert [chain.chance(state) for state in "abcz"] == pytest.approx(
        [1 / 3, 2 / 3, 0, 0]
    )
    assert chain.chance_through("b", "a") == pytest.approx(1 / 6)
    assert AbsorbingChain({}, "won").chance("a") == 0


def test_distributed_markov_solver_matches_in_memory_solver(spark):
    rng = random.Random(8)
    walks = [
        ["start", *rng.choices("abcdef", k=1 + n % 6), rng.choice(["won", "x"])]
        for n in range(50)
    ]
    counts = Counter(
        pair for walk in [*walks, ["start", "hopeless", "x"]] for pair in pairwise(walk)
    )
    transitions_df = make_df(
        spark,
        "source string, target string, count bigint",
        [(*pair, n) for pair, n in counts.items()],
    )
    in_memory_df = compute_pass_through_probabilities(
        transitions_df, "start", "won"
    ).filter("chance > 0")
    assert_same_frames(
        compute_pass_through_probabilities(
            transitions_df, "start", "won", max_moves_in_memory=0
        ),
        in_memory_df,
    )


@pytest.mark.parametrize(
    "running, expected",
    [
        (lambda df: with_running_max(df.drop("total"), ["id"], "id", "total"), "id"),
        (
            lambda df: with_running_extreme(
                df, "key", ["id"], "total", lowest=True, max_window_rows=10
            ),
            "0",
        ),
        (
            lambda df: with_running_sums(
                df, "key", ["id"], ["total"], max_window_rows=10
            ),
            "id * (id + 1) div 2",
        ),
    ],
    ids=["max", "extreme", "sums"],
)
def test_running_aggregates_sort_at_most_one_range_per_task(spark, running, expected):
    df = spark.range(1200).withColumns({"key": col("id") % 1, "total": col("id")})
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = running(df).select(
            spark_partition_id().alias("task"), expr(f"total = {expected} AS is_right")
        )
        partition_sizes = values(
            result_df.groupBy("task").agg(count_if("is_right").alias("rows")), "rows"
        )
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 150
