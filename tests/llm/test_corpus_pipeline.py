import pytest

import corpus_pipeline
from dealmill.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, values

BENCHMARK_ITEM = random_text(1, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_packed_tokens_reflect_every_stage(spark, folder):
    clean_text = random_text(2, 200)
    unique_text = random_text(3, 90)
    passage = random_text(4, 60, per_line=60)
    texts = {
        1: clean_text,
        2: "too short",
        3: f"{passage}\n{random_text(5, 70)}",
        4: f"{unique_text}\n{passage}",
        5: clean_text,
        6: random_text(2, 200, per_line=7),
        7: f"{random_text(6, 100)} {BENCHMARK_ITEM}",
    }
    documents(spark, [*texts.items(), (1, clean_text)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected_tokens = brute_force.token_ids(
        resolve_tokenizer_path(PACKING_TOKENIZER),
        [clean_text, texts[3], unique_text],
        PACKING_END_ID,
    )
    assert values(corpus_pipeline.run(spark, folder), "doc_id", "ids") == list(
        zip([1, 3, 4], expected_tokens)
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, 6, 6, 7, 7, 2**62]),
        ("line_dedup", [None, None, -7, 1, 2, 3, 4, 5, 6, 6, 7, 7, 2**62]),
        ("simhash_near_dedup", [None, -7, 1, 4, 5, 6, 7, 7, 2**62]),
        ("decontamination", [None, None, -7, 1, 2, 3, 4, 5, 6, 6, 7, 7, 2**62]),
        ("best_fit_packing", [None, None, -7, 1, 2, 3, 4, 5, 6, 6, 7, 7, 2**62]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(spark, edge_case_rows())
    result_df = stage(spark, with_clashing_columns(docs_df), folder)
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert values(result_df, "doc_id") == ids
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_line_dedup_updates_n_chars_and_drops_emptied_documents(spark, folder):
    passage = random_text(1, 60)
    docs_df = documents(
        spark,
        [
            (1, passage, "en", "web", 7),
            (2, f"é😀\n{passage}", None, None, 7),
            (3, f"\n{passage}\n"),
        ],
    )
    assert values(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, folder),
        "doc_id",
        "n_chars",
    ) == [(1, 7), (2, 2)]
