import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from dealmill.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from dealmill.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values


def sequence_lengths(packed_df: DataFrame, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that no sequence has gaps or overlaps or exceeds capacity."""
    lengths_by_id: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths_by_id[sequence_id] <= capacity - length
        lengths_by_id[sequence_id] += length
    return sorted(lengths_by_id.values())


def make_pieces_df(spark, lengths: list[int]) -> DataFrame:
    return make_df(spark, "number bigint, length bigint", enumerate(lengths))


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark):
    rows = edge_case_rows() + [(20, "a " * 4095), (21, "a " * 4096), (22, "a " * 8191)]
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), tokenizer_path, end_id=1
    )
    expected = [
        (doc_id, start // 4096, start, len(piece), brute_force.checksum(piece), piece)
        for (doc_id, _), ids in zip(
            rows, brute_force.token_ids(tokenizer_path, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), 4096)
        if (piece := ids[start : start + 4096])
    ]
    assert_same_rows(values(packed_df.drop("sequence_id", "offset")), expected)
    assert len(sequence_lengths(packed_df, 4096)) == math.ceil(
        sum(piece[3] for piece in expected) / 4096
    )

    unpacked = [
        (doc_id, ids[start:end])
        for _, ids, doc_ids, offsets in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_assigns_item_to_fullest_bin_that_fits(spark):
    pieces_df = with_clashing_columns(
        make_df(spark, "tokens bigint", [(7,), (5,), (4,), (1,)])
    )
    packed_df = pack_best_fit(
        pieces_df.withColumn("length", pieces_df["tokens"]), capacity=10
    )
    assert sequence_lengths(packed_df, 10) == [7, 10]
    assert_other_columns_are_kept(packed_df, ["length", "sequence_id", "offset"])


def test_single_group_matches_best_fit_decreasing_and_is_near_optimal(spark):
    def find_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
        if not sizes:
            return len(loads)
        candidates = [
            (*loads[:n], load + sizes[0], *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        ]
        return min(
            find_min_bins(sizes[1:], candidate)
            for candidate in candidates
            if max(candidate) <= 100
        )

    rng = random.Random(3)
    for count in (9, 10, 500):
        lengths, loads = [rng.randint(10, 70) for _ in range(count)], []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 100), default=0)
            loads.append(best_load + length)
            if best_load:
                loads.remove(best_load)
        assert sequence_lengths(
            pack_best_fit(make_pieces_df(spark, lengths), capacity=100), 100
        ) == sorted(loads)
        assert count > 10 or len(loads) <= find_min_bins(lengths) + 1


def test_multilevel_packing_merges_underfull_bins_across_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 12) for _ in range(600)]
    packed_df = pack_best_fit(
        make_pieces_df(spark, lengths), capacity=1000, group_items=20, fan_in=4
    )
    assert values(packed_df, "number", "length") == list(enumerate(lengths))
    assert len(sequence_lengths(packed_df, 1000)) <= math.ceil(sum(lengths) / 1000) + 2


def test_padding_overhead_stays_low_with_many_groups(spark):
    rng = random.Random(2)
    lengths = [min(4096, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(30_000)]
    packed_df = pack_best_fit(make_pieces_df(spark, lengths), group_items=2000)
    assert len(sequence_lengths(packed_df, 4096)) < 1.002 * sum(lengths) / 4096


def test_multilevel_packing_terminates_when_no_bins_can_merge(spark):
    assert (
        sequence_lengths(
            pack_best_fit(make_pieces_df(spark, [6] * 100), capacity=10, group_items=5),
            10,
        )
        == [6] * 100
    )


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), end_id=1
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="every length must be from 1 to 10"):
        pack_best_fit(make_pieces_df(spark, [11]), capacity=10)
