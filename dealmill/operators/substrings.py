"""Multi-pattern substring matching using an equi-join.

A text that contains a pattern contains every literal n-gram of it. Each pattern is therefore represented
by one such n-gram, its *anchor*, which is the join key against the texts' n-grams of the same size.
Anchors are chosen to be long and shared by few other patterns, so the join scales with the amount
of text rather than with patterns times texts. Each candidate pair is then verified against the full text.

N-grams are sliced from the UTF-8 bytes, which takes constant time at any offset in a text of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    call_function,
    ceil,
    col,
    explode,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.functions.labels import first_matching_label
from dealmill.functions.text import contains_pattern
from dealmill.operators.joins import lookup_join, apply_bloom_filter, splittable_join
from dealmill.operators.ranking import first_per_key

# Texts are exploded into n-grams once for each anchor size in use, so only a few sizes are allowed.
ANCHOR_SIZES = (16, 10, 6, 4, 2, 1)
MAX_BROADCAST_BYTES = 64 << 20

# Any anchor yields the same matches, so it is enough to sample a few n-grams from a pattern's longest literal segments.
_MAX_CANDIDATE_SEGMENTS = 4
_NGRAMS_PER_SEGMENT = 8
_BYTES_PER_BROADCAST_ROW = 48
_MAX_INLINE_BYTES = 128


def has_literal(pattern: Column) -> Column:
    """Return whether a pattern has any character besides the wildcards ``%`` and ``_``, and so can have an anchor."""
    return btrim(pattern, lit("%_")) != ""


def choose_anchors(patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Add ``anchor_size`` and the hashed ``anchor`` to distinct patterns that satisfy ``has_literal``."""
    sized_segments = transform(
        split(pattern_col, "[%_]+"),
        lambda segment: struct(*named(n=octet_length(segment), text=segment)),
    )
    longest_segments = F.slice(
        sort_array(sized_segments, asc=False), 1, _MAX_CANDIDATE_SEGMENTS
    )
    segments = patterns.select(
        pattern_col, inline(longest_segments).alias("_bytes", "_piece")
    ).filter(col("_bytes") > 0)
    segments = segments.withColumn(
        "anchor_size",
        first_matching_label({n: col("_bytes") >= n for n in ANCHOR_SIZES}),
    )

    last_start = col("_bytes") - col("anchor_size") + 1
    starts = sequence(
        lit(1), last_start, ceil(last_start / _NGRAMS_PER_SEGMENT).cast("int")
    )
    anchor = _hash_ngram(col("_piece").cast("binary"))
    candidates = segments.withColumn("_start", explode(starts)).select(
        pattern_col, "anchor_size", anchor
    )
    with_frequency = lookup_join(
        candidates, candidates.groupBy("anchor").count(), "anchor"
    )
    cost = col("count") / F.pow("anchor_size", 2)
    return first_per_key(with_frequency, [pattern_col], [cost, "anchor"]).drop("count")


def substring_join(
    patterns: DataFrame,
    pattern_col: str,
    texts: DataFrame,
    text_col: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join each row of ``texts`` once to every pattern that its text contains, as defined by ``contains_pattern``.

    Both inputs are read several times, so they should be materialized. Patterns without an anchor are
    ignored, and a pattern's other columns are included in the result.
    Patterns of as many anchor sizes as fit in ``max_broadcast_bytes`` are broadcast, which avoids
    shuffling n-grams or matches. The other sizes use a shuffle join on only the n-grams that pass
    a Bloom filter of the anchors.
    """
    patterns, pattern_output_cols = (
        patterns.dropna(subset="anchor"),
        patterns.drop("anchor_size", "anchor").columns,
    )
    estimated_bytes = F.sum(octet_length(pattern_col) + _BYTES_PER_BROADCAST_ROW)
    bytes_by_anchor_size = dict(
        patterns.groupBy("anchor_size").agg(estimated_bytes).collect()
    )
    broadcast_sizes = []
    shuffle_sizes = []
    remaining_bytes = max_broadcast_bytes
    for size in sorted(bytes_by_anchor_size, key=bytes_by_anchor_size.get):
        remaining_bytes -= bytes_by_anchor_size[size]
        (broadcast_sizes if remaining_bytes >= 0 else shuffle_sizes).append(size)

    def select_patterns(sizes: list[int]) -> DataFrame:
        return patterns.filter(col("anchor_size").isin(sizes)).select(
            *pattern_output_cols, "anchor"
        )

    joined = _explode_ngrams(texts, text_col, broadcast_sizes).join(
        broadcast(select_patterns(broadcast_sizes)), "anchor"
    )
    candidates = joined.filter(_is_first_occurrence(text_col)).select(
        *pattern_output_cols, *texts.columns
    )
    if shuffle_sizes:
        # Short texts are shuffled with their n-grams so that false positives are dropped at the join. Long
        # texts are replaced by a hash. The merge hints prevent a broadcast of the n-grams, as the optimizer
        # can't tell that they are far larger than their texts.
        is_short = octet_length(text_col) <= _MAX_INLINE_BYTES
        text_keys = {
            "_short_text": when(is_short, col(text_col)),
            "_text_hash": when(~is_short, xxhash64(text_col)),
        }
        ngrams = _explode_ngrams(
            texts.select(text_col).distinct().withColumns(text_keys),
            text_col,
            shuffle_sizes,
        ).select(*text_keys, "anchor")
        filtered_ngrams = apply_bloom_filter(
            ngrams, select_patterns(shuffle_sizes), ["anchor"]
        )
        joined = splittable_join(
            filtered_ngrams.hint("merge"), select_patterns(shuffle_sizes), ["anchor"]
        )
        may_match = isnull("_short_text") | contains_pattern(
            col("_short_text"), col(pattern_col)
        )
        pairs = (
            joined.filter(may_match)
            .select(*pattern_output_cols, *text_keys)
            .distinct()
            .hint("merge")
        )
        candidates = candidates.union(
            splittable_join(
                pairs, texts.withColumns(text_keys), list(text_keys)
            ).select(*candidates.columns)
        )
    return candidates.filter(contains_pattern(col(text_col), col(pattern_col)))


def _explode_ngrams(texts: DataFrame, text_col: str, sizes: Sequence[int]) -> DataFrame:
    """Explode each row into one row per byte n-gram of each given size, with the n-gram's hash as ``anchor``."""
    encoded = texts.withColumn("_encoded", col(text_col).cast("binary"))
    with_sizes = encoded.withColumn(
        "anchor_size", explode(lit(sizes).cast("array<int>"))
    )
    last_start = length("_encoded") - col("anchor_size") + 1
    with_offsets = with_sizes.filter(last_start >= 1).withColumn(
        "_start", explode(sequence(lit(1), last_start))
    )
    return with_offsets.select("*", _hash_ngram(col("_encoded")))


def _is_first_occurrence(text_col: str) -> Column:
    """Return whether an ``_explode_ngrams`` row is its n-gram's first occurrence, to deduplicate without a shuffle."""
    ngram = substring("_encoded", col("_start"), col("anchor_size")).cast("string")
    return (
        octet_length(call_function("substring_index", col(text_col), ngram, lit(1)))
        == col("_start") - 1
    )


def _hash_ngram(encoded: Column) -> Column:
    return xxhash64(substring(encoded, col("_start"), col("anchor_size"))).alias(
        "anchor"
    )
