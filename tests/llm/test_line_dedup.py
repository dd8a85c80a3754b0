import random
import re

import pytest

from dealmill.llm.line_dedup import (
    MinimumRun,
    remove_repeated_runs,
    find_repeated_runs,
    winnow,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, values


@pytest.mark.parametrize(
    "minimum",
    [MinimumRun(), MinimumRun(lines=5, words=70), MinimumRun(lines=1)],
    ids=str,
)
def test_removes_only_later_duplicates_of_runs_meeting_minimum_length(spark, minimum):
    rng = random.Random(minimum.lines)
    lines = [
        "",
        " ",
        *(
            random_text(n, size, size)
            for n, size in enumerate([1, 1, 2, 3, 5, 8, 20, 29, 30, 49, 50])
        ),
    ]
    lines += [f"\t{line}\r" for line in lines[:4]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(150)]
    deduped_df = remove_repeated_runs(documents(spark, enumerate(texts)), minimum)
    expected = brute_force.without_repeated_runs(texts, minimum.lines, minimum.words)
    assert values(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_matches_reference_source_and_cover_entire_run(spark):
    passage = random_text(1, 100, per_line=5)
    docs_df = documents(
        spark, [(1, f"intro\n{passage}"), (2, f"one\ntwo\n{passage}\nend")]
    )
    matches = values(
        find_repeated_runs(docs_df),
        "document.doc_id",
        "first_line",
        "last_line",
        "source",
    )
    assert {
        line for _, first, last, _ in matches for line in range(first, last + 1)
    } == set(range(2, 22))
    assert {
        (doc_id, src.document.doc_id, first - src.first_line)
        for doc_id, first, _, src in matches
    } == {(2, 1, 1)}


def test_winnowing_density_is_about_two_over_window_size_plus_one(spark):
    anchors_df = winnow(
        documents(spark, [(1, random_text(2, 20_000, per_line=2))]), MinimumRun(lines=9)
    )
    assert anchors_df.count() == pytest.approx(2_000, rel=0.1)


def test_handles_edge_case_rows(spark):
    passage = random_text(3, 60, per_line=60)
    long_text = random_text(4, 40_000, per_line=2)
    unchanged = [*edge_case_rows(), (50, passage), (50, passage), (60, long_text)]
    duplicates = [
        (None, f"mine\n{passage}"),
        (51, passage),
        (51, passage),
        (61, long_text + "\nnew"),
        (62, "la\n" * 9),
    ]
    deduped_df = remove_repeated_runs(
        with_clashing_columns(documents(spark, unchanged + duplicates))
    )
    expected_deduped = [(None, "mine"), (51, ""), (51, ""), (61, "new"), (62, "la\n")]
    assert_same_rows(values(deduped_df, "doc_id", "text"), unchanged + expected_deduped)
    assert_other_columns_are_kept(deduped_df, ["removed_lines"])
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(deduped_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).count() == 0
