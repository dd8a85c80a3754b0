import random

import numpy as np
import pyarrow as pa
import pytest

from dealmill.llm import decontamination
from dealmill.llm.decontamination import drop_contaminated, find_contamination
from dealmill.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, final_plan, make_df, values

BENCHMARK_SCHEMA = "item_id bigint, text string"


def search_one_shard(texts: list[str], items: list[str], window: int) -> list[dict]:
    suffixes = decontamination._TestSuffixes.of(
        pa.table({"item_id": range(len(items)), "text": items}), window
    )
    return decontamination._search_shard(pa.array(texts), suffixes).to_pylist()


@pytest.mark.parametrize("weights", [(1, 5, 5), (1, 200, 1), (0, 1, 0)])
def test_suffixes_are_sorted_up_to_first_sentinel(weights):
    symbols = [*random.Random(1).choices([SENTINEL, 1, 2], weights, k=700), SENTINEL]
    starts = SuffixArray(np.array(symbols)).starts.tolist()
    suffixes = [symbols[start : symbols.index(SENTINEL, start)] for start in starts]
    assert sorted(starts) == list(range(len(symbols))) and suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 200, "block_bytes": 300}],
    ids=["whole", "in shards and blocks"],
)
def test_contamination_matches_brute_force_on_edge_case_and_random_rows(spark, sizes):
    rng = random.Random(2)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "é", "É"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    rows = (
        edge_case_rows()
        + [(100 + n, make_text(rng.randint(0, 60))) for n in range(200)]
        + [(999, "a " * 20_000)]
    )
    items = [(n, make_text(rng.randint(3, 14))) for n in range(30)] + [
        (40, None),
        (41, "?!"),
        (None, "two words"),
    ]
    items += [
        items[0],
        (1, "a " * 50),
        (42, random_text(63, 70_000, per_line=700)[-90:]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items), window=6, **sizes
    )
    expected = brute_force.contamination([text for _, text in rows], items, window=6)
    assert_same_rows(
        values(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (row[0], n_words, n_hit, ids, 0 < n_hit and 20 * n_hit >= n_words)
            for row, (n_words, n_hit, ids) in zip(rows, expected)
        ],
    )
    assert_other_columns_are_kept(
        result_df, ["n_words", "n_hit", "matches", "item_ids", "contaminated"]
    )


def test_finds_longest_matches_within_document_boundaries(spark):
    item = random_text(1, 40).split()
    filler = random_text(2, 300).split()
    texts = [
        filler[:7] + item[5:35] + filler[:2] + item[:13],
        item[:12],
        item[12:24],
        filler[:247] + item[:13],
    ]
    docs_df = documents(
        spark, enumerate(map(" ".join, [*texts, filler[:248] + item[:13]]))
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    actual = values(find_contamination(docs_df, benchmark_df), "doc_id", "matches")
    assert actual == [
        (0, [(7, 30), (39, 13)]),
        (1, []),
        (2, []),
        (3, [(247, 13)]),
        (4, [(248, 13)]),
    ]
    assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == [1, 2, 4]


def test_overlapping_ngrams_match_brute_force_on_small_vocabulary():
    rng = random.Random(3)
    for _ in range(300):
        letters, window = "abcd"[: rng.randint(1, 4)], rng.randint(1, 6)
        texts, items = (
            [" ".join(rng.choices(letters, k=rng.randint(0, 25))) for _ in range(3)]
            for _ in "ab"
        )
        actual = [
            (
                row["n_words"],
                len(
                    {m["start"] + n for m in row["matches"] for n in range(m["length"])}
                ),
                row["item_ids"],
            )
            for row in search_one_shard(texts, items, window)
        ]
        assert actual == list(
            brute_force.contamination(texts, list(enumerate(items)), window=window)
        )


def test_search_cost_is_linear_in_copied_item_length(monkeypatch):
    search_counts = []
    original_narrow = SuffixArray.narrow

    def counting_narrow(shard, low, *args):
        search_counts.append(len(low))
        return original_narrow(shard, low, *args)

    monkeypatch.setattr(SuffixArray, "narrow", counting_narrow)
    item = random_text(1, 3_000)
    actual = search_one_shard([f"one two {item} end", item], [item], window=13)
    assert [row["matches"] for row in actual] == [
        [{"start": 2, "length": 3_000}],
        [{"start": 0, "length": 3_000}],
    ]
    assert sum(search_counts) < 3 * 3_000


def test_searches_corpus_once_without_shuffle(spark, datasets):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{datasets['tiny']}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for operator in (find_contamination, drop_contaminated):
        plan = final_plan(operator(docs_df, benchmark_df))
        assert plan.count("in_chunks(") == 1 and "Exchange" not in plan


def test_additional_blocks_materialize_only_matches_without_text(spark, monkeypatch):
    materialized_dfs = []
    original_pin = decontamination.pin
    monkeypatch.setattr(
        decontamination,
        "pin",
        lambda df: materialized_dfs.append(original_pin(df)) or materialized_dfs[-1],
    )
    items = [(n, random_text(n, 15)) for n in range(12)]
    texts = [
        *(random_text(100 + n, 40) for n in range(50)),
        *[f"{items[0][1]} and {items[5][1]} {items[9][1]}"] * 30,
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, BENCHMARK_SCHEMA, items),
        block_bytes=250,
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in enumerate(brute_force.contamination(texts, items))
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert len(materialized_dfs) >= 5 and all(
        df.count() <= 1 and "string" not in str(df.dtypes) for df in materialized_dfs
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert values(
        drop_contaminated(
            documents(spark, [(1, "a")]), make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "doc_id",
    ) == [1]
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
