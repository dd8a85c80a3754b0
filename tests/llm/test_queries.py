"""End-to-end tests for the built-in corpus queries on the provided datasets."""

import html
import math
import re
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

from dealmill.llm import queries, statements
from dealmill.llm.__main__ import main
from tests.llm import brute_force
from tests.support import assert_same_rows, values


def given(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)).sort_by(
        columns[0]
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.quality_verdicts, statements.QUALITY_VERDICTS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.hard_negatives, statements.HARD_NEGATIVES),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
    ],
    ids=["quality", "contamination", "negatives", "archives"],
)
def test_query_matches_reference_sql(spark, datasets, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{datasets['tiny']}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, datasets["tiny"]).drop("rejected_by").toArrow()
    sort_keys = [(name, "ascending") for name in expected.column_names]
    assert actual.schema.types == expected.schema.types and len(expected)
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_simhash_groups_returns_hex_fingerprints_and_group_ids(spark, datasets):
    docs = given(datasets["tiny"], "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    groups = [
        [n for n in fingerprints if fingerprints[n] in group]
        for group in brute_force.find_near_duplicate_groups(fingerprints.values(), 2)
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group[0])
        for group in groups
        for doc_id in group
    ]
    assert values(queries.simhash_groups(spark, datasets["tiny"])) == sorted(expected)


def test_line_deduplication_matches_brute_force(spark, datasets):
    ids, texts = zip(*given(datasets["tiny"], "documents", "doc_id", "text"))
    deduped_df = queries.deduplicated_lines(spark, datasets["tiny"])
    assert values(deduped_df, "doc_id", "text") == list(
        zip(ids, brute_force.without_repeated_runs(texts))
    )


def test_packed_sequence_count_is_near_optimal(spark, datasets):
    packed_rows = values(
        queries.packed_pieces(spark, datasets["typical"]),
        "doc_id",
        "sequence_id",
        "length",
    )
    ids, sequence_ids, lengths = zip(*packed_rows)
    assert {(doc_id,) for doc_id in ids} == set(
        given(datasets["typical"], "documents", "doc_id")
    )
    assert len(set(sequence_ids)) <= math.ceil(sum(lengths) / 4096) + 1


def test_stored_token_checksums_match_reference_tokenizer(spark, datasets, tmp_path):
    ids, texts = zip(*given(datasets["tiny"], "documents", "doc_id", "text"))
    encoded = brute_force.token_ids(
        queries.resolve_tokenizer_path(queries.STORE_TOKENIZER),
        texts,
        queries.STORE_END_ID,
    )
    expected = zip(
        ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(brute_force.checksum, encoded),
    )
    main(
        [
            "stored_tokens",
            "--data",
            datasets["tiny"],
            "--location",
            f"{tmp_path}/store",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out")) == list(expected)


def test_extracts_article_text_from_each_page(spark, datasets):
    expected = []
    for page_id, url, page in given(
        datasets["typical"], "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(values(queries.page_texts(spark, datasets["typical"])), expected)


def test_formatted_chats_contain_every_turn(spark, datasets):
    rendered = dict(
        values(queries.formatted_chats(spark, datasets["tiny"]), "conv_id", "text")
    )
    for conv_id, role, text in given(
        datasets["tiny"], "conversations", "conv_id", "role", "text"
    ):
        assert f"<|im_start|>{role}\n{text}<|im_end|>\n" in rendered[conv_id]


def test_toxicity_classifier_meets_f1_threshold_on_held_out_set(spark, datasets):
    labels = dict(given(datasets["large"], "labels", "doc_id", "toxic"))
    predictions = values(
        queries.toxicity_scores(spark, datasets["large"]),
        "doc_id",
        "held_out",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    pairs = [
        (predicted, labels[doc_id])
        for doc_id, held_out, predicted in predictions
        if held_out and doc_id in labels
    ]
    f1 = 2 * pairs.count((1, 1)) / sum(map(sum, pairs))
    assert f1 >= 0.92


def test_language_detection_meets_accuracy_threshold_on_held_out_set(spark, datasets):
    labels = dict(given(datasets["typical"], "documents", "doc_id", "lang"))
    predictions = values(
        queries.document_languages(spark, datasets["typical"]).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(lang == labels[doc_id] for doc_id, lang in predictions)
        >= 0.99 * len(predictions)
        > 0
    )
