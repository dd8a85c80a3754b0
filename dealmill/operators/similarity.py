"""Exact top-k text similarity search, using cosine similarity over trigram sets.

Similar sets must share many n-grams. With every set sorted by ascending n-gram frequency, the first few
shared n-grams fall in a prefix of both (prefix filtering; Bayardo, Ma and Srikant, 2007).
A language has few distinct trigrams, so joining on single n-grams would yield ever more candidates as
the tables grow. Sets are instead joined on *signatures*, combinations of three prefix n-grams, which are
far more selective (Wang et al., 2016). Most candidates are pruned during the join using *sketches*, 64-bit
bitmaps in which each n-gram flips one bit: the Hamming distance between two sketches is a lower bound
on the number of n-grams in which the sets differ. The remaining pairs are verified exactly.

A *cluster* of texts with a long common *stem* (their most frequent n-grams), such as numbered branches,
would produce a quadratic number of pairs. However, members with the same signature, subsequent n-grams
and size are equally similar to any text that first matches them on that signature, so only the top k
are joined. The resulting pairs are scored inline, and only each text's top candidates go on to verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_xor,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    desc_nulls_first,
    element_at,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.functions.measures import count_rows
from dealmill.functions.text import grams
from dealmill.operators.joins import (
    null_safe_semi_join,
    lookup_join,
    null_safe_anti_join,
    apply_bloom_filter,
    splittable_join,
    union_all,
)
from dealmill.operators.ranking import top_k_per_key
from dealmill.sources.scratch import pin

NGRAM_SIZE = 3
CLUSTER_SIZE_THRESHOLD = 30

_NGRAMS_PER_SIGNATURE = 3
# Larger sets hash their n-grams into buckets and combine them only within a bucket, which keeps the
# number of signatures linear in the length of the text.
_NGRAMS_PER_BUCKET = 32
# Clustered sets are not bucketed. Their signatures have two n-grams up to this set size, and one above it.
_MAX_NGRAMS_FOR_PAIRS = 256
# Up to these limits, a cluster's signature rows include the text, which is smaller than its n-gram set.
# Pairs with a larger text are not scored until verification.
_MAX_INLINE_NGRAMS = 96
_MAX_INLINE_BYTES = 8 * _MAX_INLINE_NGRAMS
_STEM_BANDS = 4
_MIN_NGRAMS_PER_BAND = 5
_EPSILON = 1e-9
_SET_COLUMNS = ("id", "size", "reach", "sketch", "carried", "precedence")


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float, k: int, tie_break: str = "text"
) -> DataFrame:
    """Return pairs of deduplicated ``text`` values with a similarity of at least ``threshold``.

    The result includes each left text's ``k`` most similar right texts and may include more. Ties go to
    the lowest value of the right column ``tie_break``. The columns are ``left_text``, ``right_text``,
    their n-gram counts ``left_size`` and ``right_size``, and the intersection size ``shared``. A text
    shorter than one n-gram matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = pin(_deduplicate_texts(left, right, tie_break))
    return _verify_candidate_pairs(
        _candidates(pin(_sort_ngrams_by_frequency(texts)), threshold - _EPSILON, k),
        texts,
        threshold,
    )


def _deduplicate_texts(left: DataFrame, right: DataFrame, tie_break: str) -> DataFrame:
    """Return one row per text, with an id, its n-grams, a flag for each side, and its tie-break ``precedence``."""
    right_texts = right.select("text", *named(is_left=lit(False), precedence=tie_break))
    all_texts = left.select("text", lit(True).alias("is_left")).unionByName(
        right_texts, allowMissingColumns=True
    )
    aggregations = named(
        left=bool_or("is_left"),
        right=bool_or(~col("is_left")),
        precedence=F.min("precedence"),
    )
    distinct_texts = all_texts.groupBy("text").agg(*aggregations)
    ngram_set = array_distinct(transform(grams("text", NGRAM_SIZE), _pack_ngram))
    return distinct_texts.withColumns(
        {"id": monotonically_increasing_id(), "grams": ngram_set}
    )


def _pack_ngram(gram: Column) -> Column:
    """Pack an n-gram into a bigint for faster comparison. This is lossless, as a code point fits in 21 bits."""
    code_points = (
        F.ascii(substring(gram, i + 1, 1)).cast("bigint") for i in range(NGRAM_SIZE)
    )
    return sum(
        shiftleft(code_point, 21 * i) for i, code_point in enumerate(code_points)
    )


def _sort_ngrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text's n-gram hashes, rarest first. Hashes never collide, as an n-gram is a single 64-bit value."""
    ngrams = texts.select("id", explode("grams").alias("gram"))
    with_frequency = lookup_join(ngrams, pin(ngrams.groupBy("gram").count()), "gram")
    sorted_hashes = sort_array(
        collect_list(struct("count", xxhash64("gram").alias("hash")))
    )["hash"]
    sketch_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), xxhash64("gram").bitwiseAND(63).cast("int")
    )
    sets = with_frequency.groupBy("id").agg(
        *named(grams=sorted_hashes, size=count_rows(), sketch=bit_xor(sketch_bit))
    )
    fits_inline = (F.size("grams") <= _MAX_INLINE_NGRAMS) & (
        octet_length("text") <= _MAX_INLINE_BYTES
    )
    inline_text = when(fits_inline, col("text")).alias("carried")
    return sets.join(
        texts.select("id", "left", "right", "precedence", inline_text), "id"
    )


def _candidates(sets: DataFrame, threshold: float, k: int) -> DataFrame:
    """Return candidate pairs of ``left_id`` and ``right_id`` that include each left set's top ``k`` matches."""
    min_overlap = ceil(col("size") * threshold**2).cast("int")
    left_sets = sets.filter(col("left"))
    stem_ngrams = F.slice("grams", -min_overlap, min_overlap)
    right_sets = sets.filter(col("right")).withColumns(
        {"stem_grams": stem_ngrams, "stem": xxhash64(stem_ngrams)}
    )
    clusters = (
        right_sets.groupBy("stem")
        .count()
        .filter(col("count") >= CLUSTER_SIZE_THRESHOLD)
    )
    if clusters.isEmpty():
        return _unclustered_candidate_pairs(left_sets, right_sets, threshold).distinct()

    cluster_members = pin(_expand_clusters(right_sets, clusters))
    min_size, max_size = cluster_members.agg(F.min("size"), F.max("size")).first()
    pairs = [
        _unclustered_candidate_pairs(
            left_sets,
            null_safe_anti_join(right_sets, cluster_members, ["id"]),
            threshold,
        )
    ]
    size_ranges = {
        2: (min_size, min(max_size, _MAX_NGRAMS_FOR_PAIRS)),
        1: (max(min_size, _MAX_NGRAMS_FOR_PAIRS + 1), max_size),
    }
    for signature_length, (low, high) in size_ranges.items():
        if low <= high:
            probe_sets = left_sets.filter(
                col("size").between(low * threshold**2, high / threshold**2)
            )
            clustered_sets = null_safe_semi_join(
                right_sets, cluster_members, ["id"]
            ).filter(col("size").between(low, high))
            pairs.append(
                _clustered_candidate_pairs(
                    probe_sets, clustered_sets, threshold, k, signature_length
                )
            )
    return union_all(pairs).distinct()


def _expand_clusters(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``id`` and ``size`` of cluster members and of the sets that share a stem band with them.

    One extra frequent n-gram gives a set a different stem, but changes only one or two of the stem's bands.
    """

    def get_band(band_index: int) -> Column:
        return F.filter(
            "stem_grams", lambda gram: pmod(gram, lit(_STEM_BANDS)) == band_index
        )

    bands = sets.select(
        "id",
        "size",
        "stem",
        explode(array(*map(get_band, range(_STEM_BANDS)))).alias("part"),
    )
    is_selective = F.size("part") >= _MIN_NGRAMS_PER_BAND
    hashed_bands = bands.withColumn(
        "part", when(is_selective, xxhash64("part")).otherwise(col("stem"))
    )
    cluster_bands = (
        null_safe_semi_join(hashed_bands, clusters, ["stem"]).select("part").distinct()
    )
    return (
        null_safe_semi_join(hashed_bands, cluster_bands, ["part"])
        .select("id", "size")
        .distinct()
    )


def _unclustered_candidate_pairs(
    left_sets: DataFrame, right_sets: DataFrame, threshold: float
) -> DataFrame:
    size = col("size")
    # The right set's size determines the bucket count, so a left set needs signatures for every count it may match.
    levels = sequence(
        _log2_num_buckets(size * threshold**2), _log2_num_buckets(size / threshold**2)
    )
    left = _generate_signatures(
        left_sets.withColumn("level", explode(levels)), threshold
    )
    pairs = _join_on_signatures(
        left,
        _generate_signatures(
            right_sets.withColumn("level", _log2_num_buckets(size)), threshold
        ),
        threshold,
        screen=True,
    )
    return pairs.select("left_id", "right_id")


def _clustered_candidate_pairs(
    left_sets: DataFrame,
    clustered_sets: DataFrame,
    threshold: float,
    k: int,
    signature_length: int,
) -> DataFrame:
    left, right = (
        _generate_signatures(
            sets.withColumn("level", lit(0)), threshold, signature_length
        )
        for sets in (left_sets, clustered_sets)
    )
    with_suffix_hash = right.withColumn(
        "rest", xxhash64(F.slice("grams", col("place_0"), F.size("grams")))
    )
    pairs = _join_on_signatures(
        left,
        top_k_per_key(
            with_suffix_hash, ["signature", "rest", "size"], ["precedence"], k, "rank"
        ),
        threshold,
    )
    shared_ngrams = array_intersect(
        grams("left_carried", NGRAM_SIZE), grams("right_carried", NGRAM_SIZE)
    )
    score = F.pow(array_size(shared_ngrams), 2) / col("right_size")
    # A pair takes one dense rank however many signatures it shares, and all unscored pairs share a single rank.
    order = [
        desc_nulls_first("closeness"),
        when(isnotnull("closeness"), col("right_precedence")),
    ]
    rank = dense_rank().over(Window.partitionBy("left_id").orderBy(*order))
    ranked = pairs.withColumn("closeness", score).withColumn("place", rank)
    return ranked.filter(col("place") <= k + 1).select("left_id", "right_id")


def _join_on_signatures(
    left: DataFrame, right: DataFrame, threshold: float, screen: bool = False
) -> DataFrame:
    """Return one row per pair and shared signature, pruned by the ``reach`` and sketch bounds on overlap.

    Args:
        screen: Bloom-filter the left signatures to avoid shuffling unmatched ones. Computes the right signatures twice.
    """
    left, right = (
        df.select(
            "signature", *(col(name).alias(f"{side}_{name}") for name in _SET_COLUMNS)
        )
        for side, df in (("left", left), ("right", right))
    )

    # In the smaller set of a similar pair, the signature occurs early in the prefix. The ``lane`` join key
    # prevents matches between two late signatures, which are the most frequent ones.
    def is_early_signature(side: str) -> Column:
        return col(f"{side}_reach") >= threshold * col(f"{side}_size")

    left = left.withColumn(
        "lane",
        explode(when(is_early_signature("left"), lit([0, 1])).otherwise(lit([0]))),
    )
    right = right.withColumn("lane", when(is_early_signature("right"), 0).otherwise(1))
    filtered_left = (
        apply_bloom_filter(left, right, ["signature", "lane"]) if screen else left
    )
    # Hint a sort-merge join: the optimizer can't tell that signatures are far larger than their sets, and must not broadcast them.
    joined = splittable_join(filtered_left.hint("merge"), right, ["signature", "lane"])
    min_overlap = threshold * sqrt(col("left_size") * col("right_size"))
    hamming_distance = bit_count(col("left_sketch").bitwiseXOR(col("right_sketch")))
    max_overlap = shiftright(col("left_size") + col("right_size") - hamming_distance, 1)
    return joined.filter(least("left_reach", "right_reach", max_overlap) >= min_overlap)


def _log2_num_buckets(size: Column) -> Column:
    """Return log2 of the bucket count for a right set of this size."""
    return greatest(ceil(log2(size / _NGRAMS_PER_BUCKET)), lit(0)).cast("int")


def _generate_signatures(
    sets: DataFrame, threshold: float, signature_length: int = _NGRAMS_PER_SIGNATURE
) -> DataFrame:
    """Generate every combination of ``signature_length`` prefix n-grams within a bucket, with its ``reach``.

    By the pigeonhole principle, the first ``required_matches`` n-grams that two sets share include a whole
    signature in some bucket. ``reach`` is the upper bound on their total overlap if this is that signature.
    """
    num_buckets = F.pow(2, "level").cast("int")
    required_matches = num_buckets * (signature_length - 1) + 1
    prefix_length = (
        col("size") - ceil(col("size") * threshold**2) + required_matches
    ).cast("int")
    # Pad all sets with the same sentinels, which make up the required matches when fewer real n-grams need to be shared.
    padded = concat(
        "grams", sequence(lit(1).cast("bigint"), required_matches.cast("bigint"))
    )
    prefix_columns = {
        "grams": padded,
        "front": prefix_length,
        "witnesses": required_matches,
        "classes": num_buckets,
    }
    df = _group_prefix_by_bucket(sets.withColumns(prefix_columns))
    num_available = F.size("places")
    signature_ngrams = []
    for i in range(signature_length):
        df = df.select(
            "*",
            posexplode(F.slice("places", 1, num_available)).alias(
                f"earlier_{i}", f"place_{i}"
            ),
        )
        num_available = col(f"earlier_{i}")
        signature_ngrams.append(element_at("grams", col(f"place_{i}")))
    max_overlap = col("witnesses") + col("size") - col("place_0")
    return df.withColumns(
        {"signature": xxhash64("level", *signature_ngrams), "reach": max_overlap}
    )


def _group_prefix_by_bucket(sets: DataFrame) -> DataFrame:
    """Return one row per set and bucket, with the ascending prefix positions of the bucket's n-grams in ``places``."""

    def assign_bucket(position: Column) -> Column:
        return struct(
            *named(kind=pmod(element_at("grams", position), "classes"), place=position)
        )

    def is_bucket_start(index: Column) -> Column:
        return ~get("sorted", index - 1)["kind"].eqNullSafe(
            get("sorted", index - 2)["kind"]
        )

    prefix_positions = sequence(lit(1), col("front"))
    df = sets.withColumn(
        "sorted", sort_array(transform(prefix_positions, assign_bucket))
    )
    df = df.withColumns(
        {
            "starts": F.filter(prefix_positions, is_bucket_start),
            "places": col("sorted.place"),
        }
    )
    # ``starts`` is never empty. The outer explode only stops the optimizer from computing it twice to check that.
    df = df.select("*", posexplode_outer("starts").alias("number", "start"))
    end = coalesce(get("starts", col("number") + 1), col("front") + 1)
    return df.withColumn("places", F.slice("places", col("start"), end - col("start")))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    for side in ("left", "right"):
        side_texts = texts.filter(col(side)).select(
            *(col(c).alias(f"{side}_{c}") for c in ("id", "text", "grams"))
        )
        pairs = lookup_join(pairs, side_texts, f"{side}_id", "inner")
    shared_ngrams = array_intersect("left_grams", "right_grams")
    arrays_to_count = {
        "left_size": "left_grams",
        "right_size": "right_grams",
        "shared": shared_ngrams,
    }
    sizes = (
        F.size(ngrams).cast("bigint").alias(name)
        for name, ngrams in arrays_to_count.items()
    )
    with_sizes = pairs.select("left_text", "right_text", *sizes)
    # Compare squared values as whole numbers, so rounding never drops a pair that is exactly on the threshold.
    squared_threshold = Fraction(str(threshold)) ** 2
    size_product = col("left_size") * col("right_size")
    return with_sizes.filter(
        F.pow("shared", 2) * squared_threshold.denominator
        >= size_product * squared_threshold.numerator
    )
