"""Hard negative mining for contrastive training: rows with other labels that score almost as high as a positive.

The search is exact and uses a GNAT with a distributed root. Spark assigns each row to the branch of its
nearest split point and aggregates the distance ranges. Each anchor is routed only to branches that may
overlap its score windows. Positives are searched within their label instead. Every branch or label is
partitioned into tiles with a bounded number of rows and anchors, and a task builds the rest of the tree
over each tile's rows. Only the root, with at most ``MAX_BRANCHES`` points, is collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from dealmill.functions.columns import named
from dealmill.llm import gnat
from dealmill.llm.batches import ship_package
from dealmill.llm.gnat import NO_SCORE, Gnat, Queries, SplitPoints
from dealmill.operators.joins import lookup_join
from dealmill.operators.ranking import first_per_key, top_k_per_key
from dealmill.sources.literals import literal_table
from dealmill.sources.scratch import pin, unpin

QUANTIZATION_SCALE = 256
TILE_ELEMENTS = 1 << 22
MIN_BRANCHES, MAX_BRANCHES = 8, 256

_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_RANGES_SCHEMA = "pair long, nearest double, farthest double"
_SEARCH_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")
_ANCHOR_BATCH_SIZE = 2048


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    scale: int = QUANTIZATION_SCALE,
    tile_numbers: int = TILE_ELEMENTS,
) -> DataFrame:
    """For each of an anchor's top ``positives``, find the top ``negatives`` within ``percents`` of its score.

    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding`` columns. Components are quantized to
    ``floor(scale * x)``, and the score is the integer inner product with the anchor. Results are ranked by
    descending score, then ascending id. Positives are other rows with the anchor's label, and negatives
    have a different label. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``. Positives with no matching negatives,
    including those that score below zero, are omitted.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the first ordered by label and vector. Short and empty vectors are
    zero-padded. Other input columns are ignored, and an empty input returns no rows.

    Args:
        is_anchor: Predicate on the input columns that selects the anchors.
        tile_numbers: Approximate number of vector components a task holds at once, for rows and anchors each.

    Raises:
        ValueError: If vector norms are large enough for a score to overflow 64 bits. Lower ``scale`` to avoid this.
    """
    if min(positives, negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    spark = embeddings.sparkSession
    ship_package(spark)
    quantized_df = pin(_quantize_embeddings(embeddings, is_anchor, scale))
    num_rows, dim, squared_radius = _compute_vector_stats(quantized_df)
    if not num_rows:
        return literal_table(spark, _TRIPLETS_SCHEMA, [])
    tile_rows = max(1, tile_numbers // max(dim, 1))
    num_branches = min(max(math.ceil(num_rows / tile_rows), MIN_BRANCHES), MAX_BRANCHES)
    eligible_df = _drop_excess_duplicates(quantized_df, max(positives + 1, negatives))
    rows, root = _split_at_root(eligible_df, num_branches, dim, squared_radius)
    anchors = pin(
        quantized_df.filter("is_anchor").select(
            "label", *named(anchor_id="vec_id", anchor="vector")
        )
    )
    unpin(quantized_df)

    positives_df = pin(_find_top_positives(rows, anchors, positives, tile_rows))
    queries_df = anchors.join(_score_windows(positives_df, percents), "anchor_id")
    routed_df = queries_df.withColumns(
        {"cell": explode(_candidate_branches(root)), "tag": col("label")}
    )
    candidates_df = rows.withColumns({"cell": col("branch"), "tag": col("label")})
    triplets_df = _search_cells(
        candidates_df, pin(routed_df), negatives, tile_rows
    ).join(positives_df, ["anchor_id", "window"])
    output_cols = named(
        negative_id="vec_id", positive_score="positive_score", negative_score="score"
    )
    return triplets_df.select("anchor_id", "positive_id", "rank", *output_cols)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    values = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    finite_df = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    vector = transform(values, lambda x: floor(x * scale))
    rows = finite_df.select(
        *named(
            vec_id=col("vec_id").cast("long"),
            label="label",
            vector=vector,
            is_anchor=is_anchor,
        )
    )
    return first_per_key(
        rows.dropna(subset=["vec_id", "label"]),
        ["vec_id"],
        ["label", "vector", desc("is_anchor")],
    )


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the row count, maximum vector dimension and maximum squared norm."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_rows, dim, squared_radius = rows.agg(
        count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    if num_rows and squared_radius >= 2**62:
        raise ValueError(
            "at this scale, the scores of the longest vectors don't fit in 64 bits"
        )
    return num_rows, dim, squared_radius


def _drop_excess_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first ``max_copies`` rows by id per label and vector. Duplicates always tie, so the rest can't rank.

    Oversized groups are detected by hash to avoid shuffling vectors, and their rows are then compared exactly.
    """
    hashed_df = rows.withColumn("content", xxhash64("label", "vector"))
    hot_keys_df = pin(
        hashed_df.groupBy("content")
        .count()
        .filter(col("count") > max_copies)
        .select("content")
    )
    duplicates_df, remaining_df = (
        lookup_join(hashed_df, hot_keys_df, "content", how)
        for how in ("left_semi", "left_anti")
    )
    capped_df = top_k_per_key(
        duplicates_df, ["content", "label", "vector"], ["vec_id"], max_copies, "copy"
    )
    return remaining_df.unionByName(capped_df.drop("copy")).drop("content")


def _split_at_root(
    rows: DataFrame, num_branches: int, dim: int, squared_radius: float
) -> tuple[DataFrame, SplitPoints]:
    """Return the rows with a ``branch`` column, and the root. Split points are sampled, but ranges cover all rows."""

    def lift_vectors(vectors: pa.Array) -> np.ndarray:
        return gnat.lift_to_sphere(_to_padded_matrix(vectors, dim), squared_radius)

    sample = (
        rows.orderBy(xxhash64("vec_id"))
        .limit(gnat.CANDIDATES_PER_SPLIT * num_branches)
        .toArrow()
    )
    points = gnat.sample_farthest_points(lift_vectors(sample["vector"]), num_branches)

    def assign_branch(vectors: pa.Array) -> pa.Array:
        return pa.array(gnat.distances(lift_vectors(vectors), points).argmin(axis=1))

    def compute_partition_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_dists = np.full(len(points) ** 2, np.inf)
        max_dists = np.zeros(len(points) ** 2)
        for batch in batches:
            split_dists = gnat.distances(lift_vectors(batch["vector"]), points)
            batch_min, batch_max = gnat.distance_ranges(
                split_dists, batch["branch"].to_numpy()
            )
            min_dists = np.minimum(min_dists, batch_min.ravel())
            max_dists = np.maximum(max_dists, batch_max.ravel())
        yield pa.record_batch(
            {
                "pair": np.arange(len(min_dists)),
                "nearest": min_dists,
                "farthest": max_dists,
            }
        )

    assigned_df = pin(
        rows.withColumn("branch", arrow_udf(assign_branch, "long")("vector"))
    )
    partial_ranges_df = assigned_df.select("branch", "vector").mapInArrow(
        compute_partition_ranges, _RANGES_SCHEMA
    )
    ranges = (
        partial_ranges_df.groupBy("pair")
        .agg(F.min("nearest"), F.max("farthest"))
        .toArrow()
        .sort_by("pair")
    )
    min_dists, max_dists = (
        column.to_numpy().reshape(len(points), -1) for column in ranges.columns[1:]
    )
    return assigned_df, SplitPoints(squared_radius, points, min_dists, max_dists)


def _find_top_positives(
    rows: DataFrame, anchors: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    unbounded_window = {
        "lowest": array(lit(NO_SCORE + 1)),
        "highest": array(lit(-NO_SCORE)),
    }
    queries_df = anchors.withColumns(
        {"cell": col("label"), "tag": col("anchor_id"), **unbounded_window}
    )
    matches_df = _search_cells(
        rows.withColumns({"cell": col("label"), "tag": col("vec_id")}),
        queries_df,
        k,
        tile_rows,
    )
    return matches_df.select(
        "anchor_id",
        *named(window=col("rank") - 1, positive_id="vec_id", positive_score="score"),
    )


def _score_windows(positives: DataFrame, percents: tuple[int, int]) -> DataFrame:
    """Compute each anchor's ``lowest`` and ``highest`` allowed scores for negatives, with one entry per positive."""
    low, high = (
        col("positive_score").cast("decimal(20, 0)") * percent / 100
        for percent in percents
    )
    window = struct(
        "window",
        *named(lowest=ceil(low).cast("long"), highest=floor(high).cast("long")),
    )
    windows_df = positives.groupBy("anchor_id").agg(
        sort_array(collect_list(window)).alias("windows")
    )
    return windows_df.select("anchor_id", "windows.lowest", "windows.highest")


def _candidate_branches(root: SplitPoints) -> Column:
    def find_overlapping_branches(
        vectors: pa.Array, lowest: pa.Array, highest: pa.Array
    ) -> pa.Array:
        overlaps, _ = root.reach(
            _queries(
                vectors,
                np.zeros(len(vectors)),
                lowest,
                highest,
                root.points.shape[1] - 1,
            )
        )
        return pa.ListArray.from_arrays(
            np.append(0, overlaps.sum(axis=1).cumsum()), np.nonzero(overlaps)[1].copy()
        )

    return arrow_udf(find_overlapping_branches, "array<long>")(
        "anchor", "lowest", "highest"
    )


def _search_cells(
    rows: DataFrame, anchors: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` rows per anchor and window, among rows with the same ``cell`` and a different ``tag``."""

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias(count_col))

    def hash_to_bucket(count_col: str, key_col: str) -> Column:
        return pmod(xxhash64(key_col), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k)

    bucket_counts_df = pin(
        count_buckets(rows, "shards").join(count_buckets(anchors, "blocks"), "cell")
    )
    shards_df = lookup_join(rows, bucket_counts_df, "cell", "inner").select(
        "cell",
        *named(
            shard=hash_to_bucket("shards", "vec_id"), block=explode_buckets("blocks")
        ),
        "vec_id",
        "tag",
        "vector",
    )
    blocks_df = lookup_join(anchors, bucket_counts_df, "cell", "inner").select(
        *named(
            cell="cell",
            shard=explode_buckets("shards"),
            block=hash_to_bucket("blocks", "anchor_id"),
        ),
        *("anchor_id", "tag", "anchor", "lowest", "highest"),
    )
    tiles = shards_df.groupBy("cell", "shard", "block").cogroup(
        blocks_df.groupBy("cell", "shard", "block")
    )
    matches_df = tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in _SEARCH_RESULT_COLUMNS)
    )
    return top_k_per_key(
        matches_df, ["anchor_id", "window"], [desc("score"), "vec_id"], k, "rank"
    )


def _search_tile(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    results = [np.empty((len(_SEARCH_RESULT_COLUMNS), 0), np.int64)]
    if len(rows) and len(anchors):
        dim = _max_list_length(rows["vector"])
        unique_tags = rows["tag"].unique()
        row_tags, anchor_tags = (
            pc.index_in(table["tag"], unique_tags).fill_null(-1)
            for table in (rows, anchors)
        )
        tree = Gnat(
            rows["vec_id"].to_numpy(),
            row_tags.to_numpy(),
            _to_padded_matrix(rows["vector"], dim),
        )
        queries = _queries(
            anchors["anchor"],
            anchor_tags.to_numpy(),
            anchors["lowest"],
            anchors["highest"],
            dim,
        )
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            scores, ids = tree.search(queries[start : start + _ANCHOR_BATCH_SIZE], k)
            query_idx, window_idx, _ = hit_idx = np.nonzero(scores != NO_SCORE)
            results.append(
                np.stack(
                    [
                        anchors["anchor_id"].take(start + query_idx),
                        window_idx,
                        ids[hit_idx],
                        scores[hit_idx],
                    ]
                )
            )
    return pa.table(dict(zip(_SEARCH_RESULT_COLUMNS, np.hstack(results))))


def _queries(
    vectors: pa.Array, tags: np.ndarray, lowest: pa.Array, highest: pa.Array, dim: int
) -> Queries:
    """Build a query batch, padding anchors that have fewer windows with the empty range [1, 0]."""
    num_windows = _max_list_length(lowest)
    return Queries(
        _to_padded_matrix(vectors, dim),
        tags,
        _to_padded_matrix(lowest, num_windows, fill=1),
        _to_padded_matrix(highest, num_windows),
    )


def _to_padded_matrix(lists: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    """Convert integer lists to matrix rows, truncating or padding each to ``width``."""
    if _max_list_length(lists) > width:
        return _to_padded_matrix(lists, _max_list_length(lists), fill)[:, :width]
    matrix = np.full((len(lists), width), fill, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def _max_list_length(lists: pa.Array) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0
