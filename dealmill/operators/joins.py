"""Joins and unions.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
shuffle and nothing downstream relies on the join's partitioning. An adjacent aggregation or join on
the same key breaks that condition, leaving a hot key in a single task. The joins here therefore also
compare a seeded hash of their keys, which gives each join its own partitioning and keeps it eligible
for skew join optimization. A side that turns out to be small is broadcast as usual.
"""

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

# Maximum number of 64-bit words in a Bloom filter. Bounds the broadcast size regardless of key count.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: Sequence[Column] = (),
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Args:
        salts: Salt expressions that distribute left rows needing no match. They must be null on all other rows.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Derive the seed from the join type and right-side columns so reruns can reuse compiled code.
    seed = lit(zlib.crc32(repr((how, right.columns)).encode()))
    left_keys = [
        _cast_to_wider_type(key, left.schema[key], right.schema[key]) for key in keys
    ]
    right_keys = [
        _cast_to_wider_type(right_aliases[key], right.schema[key], left.schema[key])
        for key in keys
    ]
    condition = [
        xxhash64(seed, *left_keys, *salts) == xxhash64(seed, *right_keys),
        *map(equal_null, left_keys, right_keys),
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join facts to a dimension on ``key``. Null keys never match.

    Args:
        spread_by: Salt column that distributes null-key facts across partitions. Use when many keys are null.
    """
    salts = [when(col(key).isNull(), col(spread_by))] if spread_by else []
    return splittable_join(
        facts, dimension.filter(col(key).isNotNull()), [key], how, salts
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with a null-safe key match in ``right``. Only ``left`` may be skewed."""
    return splittable_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with no null-safe key match in ``right``. Only ``left`` may be skewed."""
    return splittable_join(left, right, keys, "left_anti")


def flag_bloom_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for rows of ``probe_df`` whose keys (including nulls) may occur in ``build_df``.

    The keys of ``build_df`` are broadcast as a Bloom filter, so ``probe_df`` isn't shuffled. False
    positives become increasingly common beyond roughly ten million keys, but there are no false negatives.
    """

    def hash_to_word_and_mask(
        df: DataFrame, other_df: DataFrame
    ) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *(
                _cast_to_wider_type(key, df.schema[key], other_df.schema[key])
                for key in keys
            )
        )
        bit_positions = (
            shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    word_index, mask = hash_to_word_and_mask(build_df, probe_df)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = hash_to_word_and_mask(probe_df, build_df)
    joined = probe_df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        flag_column, isnotnull("_bits") & (col("_bits").bitwiseAND(mask) == mask)
    ).drop("_word", "_bits")


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows flagged by ``flag_bloom_matches``. Use before a join to avoid shuffling most unmatched rows."""
    return (
        flag_bloom_matches(probe_df, build_df, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _cast_to_wider_type(
    name: str, field: StructField, other_field: StructField
) -> Column:
    """Cast a key to the wider of both sides' types, since equal numbers of different types hash differently."""
    return (
        col(name)
        if field.dataType == other_field.dataType
        else coalesce(name, lit(None).cast(other_field.dataType))
    )
