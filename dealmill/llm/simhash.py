"""Group near duplicates by 64-bit SimHash fingerprint, using Golay-code fuzzy hashing to generate candidates.

Each fingerprint is split into three segments in cyclic order. If two fingerprints differ in at most
d bits, then by the pigeonhole principle some segment has at most d/3 of those bit errors and the next
at most 2d/3. Each pair of adjacent segments therefore produces bucket keys that tolerate that many
errors: the segment's raw bits for zero errors, and the indices of its nearby Golay codewords for one
or two. Candidates that share a bucket are verified by exact Hamming distance. There are no false negatives.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    shiftleft,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm import golay
from dealmill.llm.batches import map_texts, ship_package
from dealmill.llm.documents import document_key, key_by_document
from dealmill.operators.components import connected_components
from dealmill.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    null_safe_anti_join,
    splittable_join,
)
from dealmill.operators.ranking import first_per_key
from dealmill.sources.scratch import pin, pin_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CROWDED_BUCKET = 64
HASH_SEED = 42

# (bit offset, width) of each segment.
_FINGERPRINT_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASH_BATCH_SIZE = np.iinfo(np.uint16).max


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id`` (its group's lowest ID).

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits (0 to 4), and each
    group is a connected component. Texts that are null or have no words get fingerprint zero and are
    matched like any other. Duplicate rows are preserved, and sharing an ID doesn't connect two texts.
    A group with only null IDs has a null ``component_id``. Other input columns are ignored, and empty
    input returns no rows.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        *named(
            doc_id="document.doc_id",
            fingerprint="fingerprint",
            component_id="leader.doc_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each group from ``near_duplicate_groups``.

    The row with the lowest ID is kept, with null IDs ranked last. Ties are broken by row hash.
    """

    def find_duplicates() -> DataFrame:
        is_representative = (col("document") == col("leader")).alias("leads")
        counts = (
            _with_group_representatives(docs, shingle_words, max_distance)
            .groupBy("document", is_representative)
            .count()
        )
        return counts.filter(~col("leads") | (col("count") > 1))

    # Materialize the duplicate keys so Spark knows their size and can broadcast a small set without shuffling texts.
    keyed_docs = key_by_document(docs)
    duplicates = pin_result(docs.sparkSession, find_duplicates)
    deduped = null_safe_anti_join(keyed_docs, duplicates, ["document"])
    tied_representatives = duplicates.filter("leads")
    if not tied_representatives.isEmpty():
        tied_rows = null_safe_semi_join(keyed_docs, tied_representatives, ["document"])
        deduped = deduped.union(
            first_per_key(
                tied_rows, ["document"], [xxhash64(col("row").cast("string"))]
            )
        )
    return deduped.select("row.*")


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        spark,
        lambda texts: [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        "long",
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = CROWDED_BUCKET,
) -> DataFrame:
    """Return (``high``, ``low``) edges that transitively connect all fingerprints within ``max_distance`` bits.

    Args:
        skew_threshold: Buckets with more fingerprints than this are connected without an all-pairs join.
            This doesn't affect the resulting groups.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "Golay keys on three segments guarantee distances from 0 to 4 bits"
        )
    ship_package(fingerprints.sparkSession)
    bucketed = pin(
        _with_buckets(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    indexed = bucketed.select(*named(low="fingerprint", bucket=explode("filed")))
    probes = bucketed.select(*named(high="fingerprint", bucket=explode("probed")))
    hot_buckets = pin(
        indexed.groupBy("bucket").count().filter(col("count") > skew_threshold)
    )

    candidates = splittable_join(
        probes, null_safe_anti_join(indexed, hot_buckets, ["bucket"]), ["bucket"]
    ).select("high", "low")
    if not hot_buckets.isEmpty():
        hot_fingerprints = (
            null_safe_semi_join(probes, hot_buckets, ["bucket"])
            .select("high")
            .distinct()
        )
        candidates = candidates.unionByName(
            _edges_by_midpoint(hot_fingerprints, max_distance)
        )
    distance = bit_count(col("high").bitwiseXOR(col("low")))
    return candidates.filter(
        (col("high") > col("low")) & (distance <= max_distance)
    ).distinct()


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's lowest document key as ``leader``."""
    fingerprint_col = fingerprint(docs.sparkSession, shingle_words)
    hashed = pin(
        docs.select(*named(document=document_key(), fingerprint=fingerprint_col))
    )
    components = connected_components(
        find_near_duplicate_edges(hashed, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    grouped = lookup_join(hashed, components, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    return lookup_join(
        grouped,
        grouped.groupBy("component").agg(F.min("document").alias("leader")),
        "component",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _with_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each fingerprint's index buckets (``filed``) and the buckets to search for its neighbours (``probed``)."""

    def segment_keys(number: int, max_errors: int, is_probe: bool) -> Column:
        """Return a segment's index or probe keys. These overlap for segments within ``max_errors`` bits."""
        if max_errors == 0:
            return array(_extract_segment(number))
        codewords = col("codewords")[number]
        return codewords if is_probe or max_errors == 2 else F.slice(codewords, 1, 1)

    def bucket_keys(number: int, is_probe: bool) -> Column:
        def with_next_segment(key: Column) -> Column:
            prefix = shiftleft(
                key.cast("long") + (number << golay.CODEWORD_BITS), golay.CODEWORD_BITS
            )
            return transform(
                segment_keys((number + 1) % 3, 2 * max_distance // 3, is_probe),
                lambda suffix: prefix + suffix,
            )

        return flatten(
            transform(
                segment_keys(number, max_distance // 3, is_probe), with_next_segment
            )
        )

    decoded = fingerprints.withColumn(
        "codewords", array(*map(_nearby_codewords, range(3)))
    )
    index_keys, probe_keys = (
        concat(*(bucket_keys(i, is_probe) for i in range(3)))
        for is_probe in (False, True)
    )
    return decoded.select("fingerprint", *named(filed=index_keys, probed=probe_keys))


def _extract_segment(number: int) -> Column:
    bit_offset, width = _FINGERPRINT_SEGMENTS[number]
    return (
        shiftrightunsigned("fingerprint", bit_offset)
        .bitwiseAND((1 << width) - 1)
        .cast("int")
    )


def _nearby_codewords(number: int) -> Column:
    """Return up to six Golay codeword indices for a segment, starting with its own codeword."""
    _, width = _FINGERPRINT_SEGMENTS[number]

    def codeword_indices(segments: pa.Array) -> pa.Array:
        indices = golay.nearby_codeword_indices(segments.to_numpy(), width)
        return pa.FixedSizeListArray.from_arrays(indices.ravel(), width + 1).cast(
            pa.list_(pa.int32())
        )

    return array_distinct(
        arrow_udf(codeword_indices, "array<int>")(_extract_segment(number))
    )


def _edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Generate candidate edges for hot buckets in linear time.

    Nearby fingerprints share a midpoint in Hamming space, so each is paired with that midpoint's lowest fingerprint.
    """

    def points_within(radius: int) -> Column:
        masks = lit(
            np.array(golay.bit_flip_masks(64, radius), np.uint64).view(np.int64)
        )
        return explode(
            transform(masks, lambda mask: mask.bitwiseXOR(col("high")))
        ).alias("point")

    min_by_point = (
        fingerprints.select("high", points_within(max_distance // 2))
        .groupBy("point")
        .agg(F.min("high").alias("low"))
    )
    probes = fingerprints.select(
        "high", points_within(max_distance - max_distance // 2)
    )
    return probes.join(min_by_point, "point").select("high", "low")
