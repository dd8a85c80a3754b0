import random
from fractions import Fraction
from hashlib import sha256
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dealmill.llm import periodic_runs
from dealmill.llm.difference_cover import COVER, MODULUS, CommonExtensions
from dealmill.llm.periodic_runs import find_periodic_runs, runs_in_texts
from dealmill.llm.queries import summarize_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, values


def random_nested_repeats(rng: random.Random, depth: int = 3) -> list[str]:
    """Generate nested repetitions of a few words, each truncated at a random position."""
    if depth == 0:
        return rng.choices("abé", k=rng.randint(0, 4))
    unit = random_nested_repeats(rng, depth - 1)
    return (
        unit * rng.randint(1, 4)
        + unit[: rng.randint(0, len(unit))]
        + random_nested_repeats(rng, rng.randrange(depth))
    )


def fibonacci_words(count: int) -> list[str]:
    previous, current = "a", "ab"
    while len(current) < count:
        previous, current = current, current + previous
    return list(current[:count])


def test_difference_cover_is_complete_and_samples_under_a_fifth_of_suffixes():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))
    assert len(CommonExtensions(np.zeros(10_000, int)).sampled) < 2_000


@pytest.mark.parametrize(
    "symbols",
    [
        [],
        [5],
        [0] * 200,
        [0, 256] * 31,
        [ord(word) for word in fibonacci_words(300)],
        [1 << 24, 1, 0, 1, 0] * 50,
    ],
    ids=range(6),
)
def test_longest_common_extensions_match_brute_force_for_all_pairs(symbols):
    left, right = np.nonzero(~np.eye(len(symbols) + 1, dtype=bool))
    expected = [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in zip(left, right)
    ]
    assert (
        CommonExtensions(np.array(symbols, int)).lengths(left, right).tolist()
        == expected
    )


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 2), (7, 4)])
def test_runs_and_collapsed_texts_match_brute_force(
    monkeypatch, min_words, min_repeats
):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 5000)
    rng = random.Random(min_words)
    texts = [random_nested_repeats(rng) for _ in range(600)] + [
        fibonacci_words(900),
        ["a"] * 23,
        ["a"] * 24,
        [],
        ["a"] * 24,
    ]
    actual = runs_in_texts(
        pa.array(map(" ".join, texts)), min_words, min_repeats
    ).to_pylist()
    for words, row in zip(texts, actual, strict=True):
        runs = brute_force.periodic_runs(words, min_words, min_repeats)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["collapsed"] == " ".join(
            brute_force.collapse_periodic_runs(words, runs)
        )
    assert sum(len(row["runs"]) > 1 for row in actual) > 10


def test_detects_very_long_runs_with_short_and_long_periods():
    unit = random_text(1, 20_000)
    actual = runs_in_texts(
        pa.array(["x " * 300_000, f"start {unit} {unit}\n{unit} end"])
    ).to_pylist()
    assert [tuple(run.values()) for row in actual for run in row["runs"]] == [
        (0, 300_000, 1),
        (1, 60_000, 20_000),
    ]
    assert [row["collapsed"] for row in actual] == ["x ", f"start {unit} end"]


def test_skips_probes_inside_known_runs_without_missing_other_runs(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 40)
    rng = random.Random(9)
    for words in [
        fibonacci_words(400),
        (["a"] * 30 + ["b"]) * 5,
        *(random_nested_repeats(rng) for _ in range(60)),
    ]:
        (row,) = runs_in_texts(pa.array([" ".join(words)]), 1, 2).to_pylist()
        assert [
            tuple(run.values()) for run in row["runs"]
        ] == brute_force.periodic_runs(words, 1, 2)

    with patch.object(
        CommonExtensions, "lengths", autospec=True, side_effect=CommonExtensions.lengths
    ) as lengths_spy:
        runs_in_texts(pa.array(["x " * 5000]))
    assert sum(len(call.args[1]) for call in lengths_spy.call_args_list) < 1000


def test_preserves_text_and_whitespace_in_edge_case_rows(spark):
    periodic_row = (9, "\tBuy\n\n" + "now  or\nNEVER " * 8 + "now\r\nplease ")
    df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), periodic_row])
    ).withColumn("runs", lit("mine"))
    runs_df = find_periodic_runs(df)
    expected = [
        (doc_id, len(brute_force.words_of(text)), [], text or "")
        for doc_id, text in edge_case_rows()
    ]
    expected.append((9, 27, [(1, 25, 3)], "\tBuy\n\nnow  or\nNEVER\r\nplease "))
    assert_same_rows(
        values(runs_df, "doc_id", "n_words", "runs", "collapsed"), expected
    )
    assert_other_columns_are_kept(runs_df, ["n_words"])
    assert find_periodic_runs(df.limit(0)).count() == 0


def test_summary_reports_first_run_with_most_repeats(spark):
    rng = random.Random(5)
    texts = [None, " \n", "a b " * 15 + "stop " + "c d e " * 15]
    texts += [
        rng.choice([" ", "\n", " \t "]).join(["", *random_nested_repeats(rng), ""])
        for _ in range(200)
    ]
    expected = []
    for doc_id, words in enumerate(map(brute_force.words_of, texts)):
        runs = brute_force.periodic_runs(words)
        top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
        serialized_runs = "".join(
            f"{start},{length},{period}\n" for start, length, period in runs
        )
        collapsed = " ".join(brute_force.collapse_periodic_runs(words, runs))
        top_run_stats = (
            (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
        )
        digests = (
            sha256(text.encode()).hexdigest() for text in (serialized_runs, collapsed)
        )
        expected.append((doc_id, len(runs), *top_run_stats, *digests, len(words)))
    summary_df = summarize_runs(documents(spark, enumerate(texts)))
    assert values(summary_df) == expected and expected[2][1:6] == (2, 0, 30, 2, 15_000)
    assert "Exchange" not in final_plan(summary_df)
