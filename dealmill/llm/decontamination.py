"""Benchmark decontamination of training documents using suffix arrays over corpus shards.

Each task builds a word-level suffix array over a few megabytes of documents at a time, and binary-searches
it for the matching prefixes of every benchmark item suffix. The benchmark is broadcast in size-bounded
blocks, with one corpus scan per block. With a single block, nothing is materialized or shuffled. For
additional blocks, only the hits are materialized, then joined back once on the text digest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm.batches import tokenize_lowercase, map_texts, sanitize_utf8
from dealmill.llm.documents import with_struct_fields
from dealmill.llm.suffix_array import SENTINEL, SuffixArray
from dealmill.operators.joins import lookup_join, union_all
from dealmill.sources.scratch import pin

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = "array<struct<start: long, length: long>>"
_NO_WORD_ID = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its verbatim overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is at least
    ``window`` consecutive words of an item, or the entire item if it is shorter. The following columns
    are added, replacing any input columns with the same names:

    - ``n_words``: the total number of words;
    - ``n_hit``: the number of words covered by a match;
    - ``matches``: the ``start`` and ``length``, in words, of each match not contained in a longer one;
    - ``item_ids``: the sorted, distinct ids of the matched items;
    - ``contaminated``: whether at least one word, and at least ``percent`` percent of all words, matched.

    Null and empty texts have no words and never match. Items with a null id count toward ``n_hit`` but are
    omitted from ``item_ids``. Duplicate items count once, while duplicate documents are preserved. An
    empty benchmark flags no documents, and an empty corpus returns no rows.

    Args:
        shard_bytes: Bytes of text per suffix array. Larger documents are still indexed in full.
        block_bytes: Bytes of benchmark text broadcast per corpus scan.
    """
    annotated_df = _detect_contamination(
        docs, benchmark, window, percent, shard_bytes, block_bytes
    )
    row = col("row")
    for name in ("n_words", "n_hit", "matches", "item_ids", "contaminated"):
        row = row.withField(name, col(name))
    return annotated_df.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, returning only the input columns."""
    return (
        _detect_contamination(
            docs, benchmark, window, percent, SHARD_BYTES, BLOCK_BYTES
        )
        .filter("NOT contaminated")
        .select("row.*")
    )


@dataclass(frozen=True)
class _TestSuffixes:
    """A block of benchmark items encoded as 1-based word ids, with metadata for the suffix starting at each word."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    previous: np.ndarray
    item: np.ndarray
    length: np.ndarray
    shortest_match: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_TestSuffixes":
        words, offsets = tokenize_lowercase(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        item_lengths = np.diff(offsets)
        item_idx = np.repeat(np.arange(len(item_lengths), dtype=np.int32), item_lengths)
        symbols = encoded.indices.to_numpy() + 1
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            vocabulary=encoded.dictionary,
            symbols=symbols,
            previous=np.where(
                offsets[item_idx] < np.arange(len(words)),
                np.roll(symbols, 1),
                _NO_WORD_ID,
            ),
            item=item_idx,
            length=(offsets[item_idx + 1] - np.arange(len(words))).astype(np.int32),
            shortest_match=np.minimum(item_lengths, window).astype(np.int32)[item_idx],
        )


def _detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    rows_df = docs.select(struct("*").alias("row"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_schema = (
        f"n_words long, matches {_MATCHES_SCHEMA}, item_ids array<{id_type}>"
    )

    def search_block(block_df: DataFrame) -> tuple[DataFrame, Broadcast]:
        suffixes_bc = spark.sparkContext.broadcast(
            _TestSuffixes.of(block_df.toArrow(), window)
        )
        result = map_texts(
            spark,
            lambda texts: _search_shard(texts, suffixes_bc.value),
            result_schema,
            "row.text",
            shard_bytes,
        )
        return (
            with_struct_fields(rows_df, result).withColumn(
                "digest", unhex(sha2("row.text", 256))
            ),
            suffixes_bc,
        )

    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_bytes)
    hit_dfs = []
    for matches_df, suffixes_bc in map(search_block, earlier_blocks):
        hit_dfs.append(
            pin(
                matches_df.filter(size("matches") > 0)
                .select("digest", "matches", "item_ids")
                .distinct()
            )
        )
        suffixes_bc.destroy()
    matches_df, _ = search_block(last_block)
    if hit_dfs:
        matches_df = _merge_block_hits(matches_df, union_all(hit_dfs))

    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    n_hit = col("n_hit")
    coverage_df = matches_df.withColumns(
        {"item_ids": item_ids, "n_hit": _count_covered_words(col("matches"))}
    )
    return coverage_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * col("n_words"))
    )


def _merge_block_hits(matches_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge in the hits from earlier blocks. ``hits_df`` has at most one row per text and block."""
    agg_exprs = (
        flatten(collect_list(name)).alias(f"earlier_{name}")
        for name in ("matches", "item_ids")
    )
    joined_df = lookup_join(
        matches_df, pin(hits_df.groupBy("digest").agg(*agg_exprs)), "digest"
    )
    matches, item_ids = (
        concat(name, coalesce(f"earlier_{name}", array()))
        for name in ("matches", "item_ids")
    )
    return joined_df.withColumns(
        {
            "matches": arrow_udf(_drop_contained_matches, _MATCHES_SCHEMA)(matches),
            "item_ids": item_ids,
        }
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more blocks of roughly ``block_bytes``."""
    items_df = benchmark.select(
        "item_id", sanitize_utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by ``matches``, which may overlap but must be ascending in both start and end."""

    def add_match(acc: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        return struct(
            *named(
                words=acc["words"] + end - greatest(match["start"], acc["end"]), end=end
            )
        )

    zero = lit(0).cast("long")
    return aggregate(matches, struct(*named(words=zero, end=zero)), add_match)["words"]


def _drop_contained_matches(lists: pa.Array) -> pa.Array:
    """Drop matches contained in another match of the same list, and sort the rest by start."""
    matches = lists.flatten()
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths())
    starts = (row_idx << 32) + matches.field("start").to_numpy()
    lengths = matches.field("length").to_numpy()
    order = np.lexsort([-lengths, starts])
    maximal_idx = order[_exceeds_running_max((starts + lengths)[order])]
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[maximal_idx], range(len(lists) + 1)),
        matches.take(maximal_idx),
    )


def _exceeds_running_max(ends: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ends), prepend=0) > 0


def _search_shard(texts: pa.Array, suffixes: _TestSuffixes) -> pa.Array:
    words, word_offsets = tokenize_lowercase(texts)
    word_ids = (
        pc.add(pc.index_in(words, suffixes.vocabulary), 1)
        .fill_null(SENTINEL)
        .to_numpy()
    )
    match_lengths, positions, item_idx = _longest_matches(
        SuffixArray(np.insert(word_ids, word_offsets[1:], SENTINEL)), suffixes
    )
    doc_offsets = word_offsets + np.arange(len(word_offsets))

    starts = np.flatnonzero(match_lengths)
    starts = starts[_exceeds_running_max(starts + match_lengths[starts])]
    relative_starts = (
        starts - doc_offsets[np.searchsorted(doc_offsets, starts, "right") - 1]
    )
    matches = pa.StructArray.from_arrays(
        [relative_starts, match_lengths[starts]], ["start", "length"]
    )

    doc_idx, item_idx = np.unique(
        [np.searchsorted(doc_offsets, positions, "right") - 1, item_idx], axis=1
    )
    fields = {
        "n_words": np.diff(word_offsets),
        "matches": pa.ListArray.from_arrays(
            np.searchsorted(starts, doc_offsets), matches
        ),
        "item_ids": pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, range(len(doc_offsets))),
            suffixes.item_ids.take(item_idx),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _longest_matches(
    shard: SuffixArray, suffixes: _TestSuffixes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest match length found at each position, plus the matches' positions and item indices.

    A suffix is pruned once all its occurrences are preceded by the same word as in its item, since they are
    then contained in the matches of a longer suffix. A copied item is thus scanned once, not once per word.
    """
    match_lengths = np.zeros(len(shard.symbols), np.int64)
    positions = [np.empty(0, np.int64)]
    matched_items = [np.empty(0, np.int64)]
    active_idx = np.flatnonzero(suffixes.length >= suffixes.shortest_match)
    low = np.zeros_like(active_idx)
    high = np.full_like(active_idx, len(match_lengths))
    depth = 0
    while len(active_idx):
        low, high = shard.narrow(low, high, depth, suffixes.symbols[active_idx + depth])
        depth += 1
        in_shard = low < high
        min_lengths = suffixes.shortest_match[active_idx]

        # Identical phrases share a range. Deduplicate them to avoid redundant work on repetitive items.
        match_idx = np.flatnonzero(in_shard & (min_lengths <= depth))
        distinct_idx = match_idx[np.unique(low[match_idx], return_index=True)[1]]
        match_lengths[shard.positions(low[distinct_idx], high[distinct_idx])] = depth
        if (is_new_match := in_shard & (min_lengths == depth)).any():
            item_idx, starts, ends = np.unique(
                [
                    suffixes.item[active_idx[is_new_match]],
                    low[is_new_match],
                    high[is_new_match],
                ],
                axis=1,
            )
            positions.append(shard.positions(starts, ends))
            matched_items.append(np.repeat(item_idx, ends - starts))

        extend_idx = np.flatnonzero(in_shard & (suffixes.length[active_idx] > depth))
        extend_idx = extend_idx[
            ~shard.all_follow(
                low[extend_idx],
                high[extend_idx],
                suffixes.previous[active_idx[extend_idx]],
            )
        ]
        active_idx = active_idx[extend_idx]
        low = low[extend_idx]
        high = high[extend_idx]
    return match_lengths, np.concatenate(positions), np.concatenate(matched_items)
