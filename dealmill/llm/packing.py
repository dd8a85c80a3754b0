"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Groups of bounded size are packed in parallel with best-fit decreasing. Nearly full bins are final.
Underfilled bins become the items of the next level and are repacked in fewer groups, until a single
group remains or bins stop merging. Each level shuffles only lengths, never token ids.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm.batches import ship_package
from dealmill.llm.tokens import checksums, flatten_token_ids, tokenize
from dealmill.sources.scratch import pin

SEQUENCE_TOKENS = 4096
FILL_RATIO_THRESHOLD = 0.995
ITEMS_PER_GROUP = 8192
FAN_IN = 16

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    split_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Each piece
    has ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length``, the checksum
    ``ids_crc32``, ``ids``, and the ``sequence_id`` and ``offset`` assigned by ``pack_best_fit``.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed
    normally. Other input columns are ignored, and empty input returns no rows.

    Args:
        with_ids: Set to False to omit the token ids when only the layout is needed.
        split_special_tokens: Passed through to ``tokenize``.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_into_pieces(batch, capacity) for batch in batches)

    pieces = tokenize(
        docs,
        tokenizer_path,
        end_id,
        split_batches,
        _PIECES_SCHEMA,
        split_special_tokens,
    )
    return pack_best_fit(pieces if with_ids else pieces.drop("ids"), capacity)


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = FILL_RATIO_THRESHOLD,
    group_items: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``. ``length`` must be between 1 and ``capacity``.

    Pieces of equal length are placed in input order.

    Args:
        fill_threshold: The fill ratio at which a bin is final and excluded from later levels.
        group_items: The average number of items per packing group.
        fan_in: The number of groups whose underfilled bins are merged into one group at the next level.
    """
    if fan_in < 2:
        raise ValueError("levels must merge at least two groups into one")
    ship_package(pieces.sparkSession)
    indexed_pieces = pin(
        pieces.select(
            *named(item=monotonically_increasing_id(), size="length", row=struct("*"))
        )
    )
    items = indexed_pieces.select("item", "size")
    num_items = indexed_pieces.count()
    num_groups = max(1, math.ceil(num_items / group_items))
    levels = []
    while True:
        levels.append(pin(_pack_level(items, num_groups, len(levels), capacity)))
        bins = (
            levels[-1]
            .filter(col("item") == col("bin"))
            .select("item", col("fill").alias("size"))
        )
        items = bins.filter(col("size") < fill_threshold * capacity)
        if num_groups == 1 or (num_underfilled := items.count()) < 2:
            break
        next_num_groups = max(
            math.ceil(num_groups / fan_in), math.ceil(num_underfilled / group_items)
        )
        # Bins that are all over half full can't merge, so more levels would only shuffle them.
        if (
            next_num_groups == num_groups
            and num_underfilled >= fill_threshold * num_items
        ):
            break
        num_groups = next_num_groups
        num_items = num_underfilled

    packed_pieces = indexed_pieces.join(_resolve_placements(levels), "item")
    row = (
        col("row")
        .withField("sequence_id", col("bin"))
        .withField("offset", col("offset"))
    )
    return packed_pieces.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    output_columns = named(
        ids=flatten("pieces.ids"), doc_ids="pieces.doc_id", offsets="pieces.offset"
    )
    return sequences.select("sequence_id", *output_columns)


def _split_into_pieces(batch: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    ids, doc_offsets = flatten_token_ids(batch["ids"])
    doc_indices = np.repeat(
        np.arange(len(batch)), (np.diff(doc_offsets) - 1) // capacity + 1
    )
    piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
        doc_indices, doc_indices
    )
    piece_offsets = np.append(
        doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
    )
    piece_tokens = pa.ListArray.from_arrays(piece_offsets, ids)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": checksums(piece_tokens),
            "ids": piece_tokens,
        }
    )


def _pack_level(
    items: DataFrame, num_groups: int, level: int, capacity: int
) -> DataFrame:
    """Return each ``item``'s ``bin`` (the id of the bin's first item), its ``offset`` and the bin's total ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_pylist()
        if not all(size and 0 < size <= capacity for size in sizes):
            raise ValueError(f"every length must be from 1 to {capacity}")
        bin_indices, offsets = _assign_bins(sizes, capacity)
        bin_sizes = np.bincount(bin_indices, sizes).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_indices],
                "offset": offsets,
                "fill": bin_sizes[bin_indices],
            }
        )

    bucketed_items = items.withColumn(
        "group", pmod(xxhash64("item", lit(level)), lit(num_groups))
    )
    return bucketed_items.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )


def _assign_bins(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits. Return each item's bin (the bin's first item index) and offset."""
    open_bins: list[tuple[int, int]] = []
    bin_indices, offsets = [], []
    for index, size in enumerate(sizes):
        best_fit_index = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, index)
        )
        bin_indices.append(bin_index)
        offsets.append(capacity - free_space)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bin_indices, offsets


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level item's final bin and offset by joining the levels in reverse, smallest tables first."""
    placements = levels[-1]
    for level_df in reversed(levels[:-1]):
        parent_bins = placements.select(
            *named(bin="item", outer_bin="bin", shift="offset")
        )
        resolved_columns = named(
            bin=coalesce("outer_bin", "bin"),
            offset=col("offset") + coalesce("shift", lit(0)),
        )
        placements = level_df.join(parent_bins, "bin", "left").select(
            "item", *resolved_columns
        )
    return placements
