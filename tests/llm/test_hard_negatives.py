import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dealmill.llm import gnat, hard_negatives
from dealmill.llm.gnat import NO_SCORE, Gnat, Queries
from dealmill.llm.hard_negatives import mine_hard_negatives
from tests.llm import brute_force
from tests.support import assert_same_rows, make_df, values

EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def clustered(
    rng: np.random.Generator, count: int, dim: int, n_clusters: int, std: float
) -> np.ndarray:
    centroids = rng.normal(size=(n_clusters, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(n_clusters, size=count)] + rng.normal(
        0, std, (count, dim)
    )


def assert_matches_full_scan(
    tree: Gnat, ids, tags, vectors, queries: Queries, k: int
) -> None:
    scores, hit_ids = tree.search(queries, k)
    for query, window in np.ndindex(queries.lowest.shape):
        products = vectors @ queries.vectors[query]
        eligible = (queries.lowest[query, window] <= products) & (
            products <= queries.highest[query, window]
        )
        eligible &= tags != queries.tags[query]
        is_hit = scores[query, window] != NO_SCORE
        pairs = zip(-scores[query, window][is_hit], hit_ids[query, window][is_hit])
        assert list(pairs) == sorted(zip(-products[eligible], ids[eligible]))[:k]


VECTOR_GENERATORS = {
    "clustered": lambda rng: clustered(rng, 1500, 6, 12, 0.1) * 256,
    "unequal lengths": lambda rng: rng.normal(size=(1500, 3))
    * rng.lognormal(3, 2, (1500, 1)),
    "many ties": lambda rng: rng.integers(-2, 3, (1500, 2)),
    "all equal": lambda rng: np.full((1500, 4), 7),
    "equally far apart": lambda rng: np.eye(300),
    "beyond doubles": lambda rng: 2**29 + rng.integers(-3, 4, (1500, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_gnat_search_matches_full_scan(shape):
    rng = np.random.default_rng(1)
    vectors = VECTOR_GENERATORS[shape](rng).astype(np.int64)
    ids = rng.permutation(len(vectors)) - 50
    tags = rng.integers(3, size=len(vectors))
    # Use actual scores as window bounds to test boundary matches. Some windows are empty.
    bounds = np.take_along_axis(
        vectors[:60] @ vectors.T, rng.integers(len(vectors), size=(60, 6)), axis=1
    )
    queries = Queries(vectors[:60], tags[:60], bounds[:, :3], bounds[:, 3:])
    assert_matches_full_scan(
        Gnat(ids, tags, vectors, degree=5, leaf_size=12),
        ids,
        tags,
        vectors,
        queries,
        k=4,
    )


@pytest.mark.parametrize("lowest, highest", [(0.9, 2), (-2, -0.9)], ids=["near", "far"])
def test_range_search_prunes_most_subtrees_on_both_sides_of_annulus(lowest, highest):
    vectors = (clustered(np.random.default_rng(2), 8000, 5, 40, 0.03) * 256).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    queries = Queries(
        vectors[:50],
        ids[:50],
        *(np.full((50, 1), int(bound * 256**2)) for bound in (lowest, highest)),
    )
    tree = Gnat(ids, ids, vectors, leaf_size=32)
    assert_matches_full_scan(tree, ids, ids, vectors, queries, k=1000)
    assert 0 < tree.scored < 0.1 * 50 * len(vectors)


@pytest.mark.parametrize(
    "tile_numbers", [160, 1 << 22], ids=["many tiles", "one tile a cell"]
)
def test_mining_matches_brute_force_on_skewed_data_and_edge_cases(spark, tile_numbers):
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 600, 4, 6, 0.3)
    vectors[200:400] = vectors[0]
    labels = rng.choice(5, size=600, p=[0.6, 0.1, 0.1, 0.1, 0.1]).tolist()
    rows = [
        (vec_id, label, vector.tolist())
        for vec_id, (label, vector) in enumerate(zip(labels, vectors))
    ]
    invalid = [
        (603, None, [1.0]),
        (606, 1, None),
        (609, 1, [1.0, None]),
        (612, 1, [math.nan]),
        (615, 2, [-math.inf]),
    ]
    ragged = [
        (618, 1, []),
        (619, 2, []),
        (-3, 2, [0.5]),
        (621, 3, [0.1] * 5),
        (624, 77, [1.0] * 4),
        (None, 1, [9.0]),
    ]
    rows += [*invalid, *ragged, *rows[:30], (3, -1, [0.3] * 4), (4, -1, [0.2] * 4)]
    clashing = dict.fromkeys(
        ("vector", "cell", "tag", "branch", "rank", "score", "is_anchor", "_rank"),
        lit("mine"),
    )
    df = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(clashing).repartition(5)
    negatives_df = mine_hard_negatives(
        df, col("vec_id") % 3 == 0, 3, 4, tile_numbers=tile_numbers
    )
    assert_same_rows(values(negatives_df), brute_force.hard_negatives(rows, 3, 3, 4))


def test_anchors_are_routed_only_to_branches_overlapping_their_windows(
    spark, monkeypatch
):
    vectors = np.eye(8)[np.arange(800) // 100] + np.random.default_rng(4).normal(
        0, 0.02, (800, 8)
    )
    rows = [
        (vec_id, f"class {vec_id % 3}", vector.tolist())
        for vec_id, vector in enumerate(vectors)
    ]
    anchor_counts = []
    search_cells = hard_negatives._search_cells

    def search_cells_spy(candidates_df, anchors_df, *args):
        anchor_counts.append(anchors_df.count())
        return search_cells(candidates_df, anchors_df, *args)

    monkeypatch.setattr(hard_negatives, "_search_cells", search_cells_spy)
    df = make_df(spark, EMBEDDINGS_SCHEMA.replace("label int", "label string"), rows)
    negatives = values(
        mine_hard_negatives(df, col("vec_id") % 20 == 0, percents=(80, 99))
    )
    assert_same_rows(negatives, brute_force.hard_negatives(rows, 20, percents=(80, 99)))
    assert negatives and anchor_counts[-1] <= 2 * 40


def test_excess_duplicate_vectors_are_pruned_before_search(spark, monkeypatch):
    rows = [
        (vec_id, vec_id % 2, [1.0, 0.0] if vec_id % 2 else [0.6, 0.8])
        for vec_id in range(400)
    ]
    candidate_counts = []
    search_cells = hard_negatives._search_cells

    def search_cells_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return search_cells(candidates_df, *args)

    monkeypatch.setattr(hard_negatives, "_search_cells", search_cells_spy)
    negatives = values(
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") % 5 == 0, 3, 2
        )
    )
    assert_same_rows(negatives, brute_force.hard_negatives(rows, 5, 3, 2))
    assert len(negatives) == 80 * 3 * 2 and candidate_counts == [8, 8]


def test_zero_vector_anchor_ranks_few_candidates_despite_ties(monkeypatch):
    rng = np.random.default_rng(5)
    hit_counts = []
    add = gnat._Best.add
    monkeypatch.setattr(
        gnat._Best,
        "add",
        lambda self, *hits: hit_counts.append(len(hits[0])) or add(self, *hits),
    )
    vectors = rng.integers(-99, 99, (20_000, 8))
    ids = rng.permutation(20_000)
    queries = Queries(
        np.zeros((1, 8), np.int64),
        np.array([-1]),
        np.array([[0, 1]]),
        np.array([[0, 0]]),
    )
    assert_matches_full_scan(Gnat(ids, ids, vectors), ids, ids, vectors, queries, k=10)
    assert sum(hit_counts) < 1000


def test_handles_degenerate_inputs_and_rejects_score_overflow(spark):
    all_rows = lit(True)
    df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, [1.0]), (2, 1, [1.0])])
    assert (
        mine_hard_negatives(df.limit(0), all_rows).dtypes
        == mine_hard_negatives(df, lit(False)).dtypes
    )
    assert (
        mine_hard_negatives(df.limit(0), all_rows).count()
        == mine_hard_negatives(df, all_rows).count()
        == 0
    )
    zero_dim_rows = [(1, 1, []), (2, 1, []), (3, 2, [])]
    assert values(
        mine_hard_negatives(make_df(spark, EMBEDDINGS_SCHEMA, zero_dim_rows), all_rows)
    ) == brute_force.hard_negatives(zero_dim_rows, 1)
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, [(1, 1, [1e30])]), all_rows
        )
