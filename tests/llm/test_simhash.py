import random

import numpy as np
import pytest

from dealmill.llm import golay
from dealmill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values

UINT64_MODULUS = 2**64


def test_golay_decodes_to_codeword_within_hamming_distance_three():
    words = np.random.default_rng(1).integers(1 << 23, size=200_000, dtype=np.int32)
    codewords = golay.decode(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert (
        len(np.unique(codewords))
        == len(np.unique(codewords >> golay.CHECK_BITS))
        == 4096
    )
    assert set(np.bitwise_count(codewords)) == {0, 7, 8, 11, 12, 15, 16, 23}


def test_words_within_hamming_distance_two_share_one_of_at_most_six_keys():
    for word in np.random.default_rng(2).integers(1 << 23, size=50, dtype=np.int32):
        word_keys, *neighbor_keys = golay.nearby_codeword_indices(
            word ^ np.array(golay.bit_flip_masks(23, 2), np.int32)
        )
        assert len(set(word_keys)) in (1, 6)
        assert all(keys[0] in word_keys for keys in neighbor_keys[:23]) and all(
            set(keys) & set(word_keys) for keys in neighbor_keys
        )


@pytest.mark.parametrize(
    "max_distance, crowded", [(2, 1000), (2, 3), (1, 2), (3, 12), (4, 1000)]
)
def test_edges_are_within_max_distance_and_connect_all_near_duplicates(
    spark, max_distance, crowded
):
    rng = random.Random(max_distance)
    fingerprints = [0, UINT64_MODULUS - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    df = make_df(
        spark,
        "fingerprint bigint",
        [(value - UINT64_MODULUS * (value >> 63),) for value in fingerprints],
    )

    groups = {value: {value} for value in fingerprints}
    for src, dst in values(find_near_duplicate_edges(df, max_distance, crowded)):
        assert ((src ^ dst) % UINT64_MODULUS).bit_count() <= max_distance
        merged = groups[src % UINT64_MODULUS] | groups[dst % UINT64_MODULUS]
        groups |= dict.fromkeys(merged, merged)
    assert set(map(frozenset, groups.values())) == set(
        map(
            frozenset,
            brute_force.find_near_duplicate_groups(fingerprints, max_distance),
        )
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    words = random_text(1, 900).split()
    variants = [
        " ".join(words[:index] + words[index + 1 :]) for index in range(0, 900, 30)
    ]
    rows = edge_case_rows() + list(
        enumerate([*variants, " ".join(words).upper(), random_text(2, 900)], start=100)
    )
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    min_doc_ids = {}
    for group in brute_force.find_near_duplicate_groups(fingerprints, 2):
        ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    assert len(set(min_doc_ids.values())) < len(min_doc_ids)

    actual = values(
        near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    expected = [
        (doc_id, value, min_doc_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_same_rows(
        [
            (doc_id, value % UINT64_MODULUS, component)
            for doc_id, value, component in actual
        ],
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = edge_case_rows() + [
        (None, "ONE"),
        (6, random_text(60, 60), "en"),
        (9, "Two words"),
    ]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert values(deduped_df, "doc_id") == [None, -7, 1, 4, 5, 6, 7, 7, 2**62]
    assert_other_columns_are_kept(deduped_df)


def test_empty_input_returns_no_rows_and_unsupported_distance_raises(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_near_duplicate_edges(
            make_df(spark, "fingerprint bigint", []), max_distance=5
        )
