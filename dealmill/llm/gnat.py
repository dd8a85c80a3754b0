"""Exact inner-product search using a geometric near-neighbour access tree, or GNAT (Brin, 1995).

Each node partitions its vectors by nearest split point, and each split point stores its minimum and
maximum distance to every subtree. An extra coordinate lifts all vectors onto a sphere, where distance
to a query decreases as the inner product increases, so a score window maps to an annulus around the
query. A subtree is pruned if its distance range from any split point cannot intersect that annulus.
Distances are used only for pruning: leaves are scored with exact integer inner products.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

DEGREE = 16
LEAF_SIZE = 512
CANDIDATES_PER_SPLIT = 3
NO_SCORE = -np.iinfo(np.int64).max

# Equidistant vectors can't be partitioned. They end up in an oversized leaf, which is scanned in batches.
_MAX_DEPTH = 6
# Relative tolerance used to widen annuli, well above the rounding error of the distances.
_TOLERANCE = 1e-5
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Queries:
    """Integer query ``vectors``, each with a row of score windows. Results exclude vectors with the query's tag."""

    vectors: np.ndarray
    tags: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Queries":
        return Queries(
            self.vectors[index],
            self.tags[index],
            self.lowest[index],
            self.highest[index],
        )


@dataclass(frozen=True)
class SplitPoints:
    """Split ``points`` on a sphere, with their distance ranges to each subtree.

    Distances from point i to subtree j range from ``nearest[i, j]`` to ``farthest[i, j]``.
    """

    squared_radius: float
    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Return, per query, a mask of the subtrees that may overlap its score windows, and its closest subtree."""
        centres = np.pad(queries.vectors.astype(float), [(0, 0), (0, 1)])
        split_dists = distances(centres, self.points)
        lower_bound = np.zeros_like(split_dists)
        upper_bound = np.full_like(split_dists, np.inf)
        for dist, min_dists, max_dists in zip(
            split_dists.T[:, :, None], self.nearest, self.farthest
        ):
            lower_bound = np.maximum(
                lower_bound, np.maximum(min_dists - dist, dist - max_dists)
            )
            upper_bound = np.minimum(upper_bound, dist + max_dists)

        squared_norm_sum = squared_norms(centres)[:, None] + self.squared_radius
        margin = _TOLERANCE * np.sqrt(squared_norm_sum)
        overlaps = np.zeros(split_dists.shape, bool)
        for lowest, highest in zip(
            queries.lowest.T[:, :, None], queries.highest.T[:, :, None]
        ):
            inner_radius, outer_radius = (
                np.sqrt(np.maximum(squared_norm_sum - 2.0 * score, 0))
                for score in (highest, lowest)
            )
            overlaps |= (
                (lowest <= highest)
                & (lower_bound <= outer_radius + margin)
                & (upper_bound >= inner_radius - margin)
            )
        return overlaps, split_dists.argmin(axis=1)


@dataclass(frozen=True)
class _Node:
    splits: SplitPoints
    subtrees: list["_Node | np.ndarray"]


class Gnat:
    """A GNAT index over integer ``vectors`` with unique ``ids``. ``scored`` counts inner products computed in leaves."""

    def __init__(
        self,
        ids: np.ndarray,
        tags: np.ndarray,
        vectors: np.ndarray,
        degree: int = DEGREE,
        leaf_size: int = LEAF_SIZE,
    ) -> None:
        self._ids = ids
        self._tags = tags
        self._vectors = vectors
        self._degree, self._leaf_size = degree, leaf_size
        self._squared_radius = squared_norms(vectors).max(initial=0)
        self._random = np.random.default_rng(0)
        self._root = self._build(np.arange(len(ids)), depth=0)
        self.scored = 0

    def search(self, queries: Queries, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` scores and their ids for each query window.

        Ties are broken by ascending id. Windows with fewer than ``k`` scores are padded with ``NO_SCORE``.
        """
        fits_float64 = (
            squared_norms(queries.vectors).max(initial=0) * self._squared_radius
            < _FLOAT64_EXACT_LIMIT**2
        )
        top_k = _Best(
            replace(
                queries,
                vectors=queries.vectors.astype(float if fits_float64 else np.int64),
            ),
            k,
        )
        self._visit(self._root, top_k, np.arange(len(queries.tags)))
        return top_k.scores, top_k.ids

    def _build(self, rows: np.ndarray, depth: int) -> _Node | np.ndarray:
        if len(rows) <= self._leaf_size or depth == _MAX_DEPTH:
            return rows
        lifted_vectors = lift_to_sphere(self._vectors[rows], self._squared_radius)
        # Scale the degree with the subtree size so that a slightly oversized node isn't split into tiny leaves.
        degree = min(self._degree, math.ceil(len(rows) / self._leaf_size) + 1)
        points = sample_farthest_points(
            self._random.choice(lifted_vectors, CANDIDATES_PER_SPLIT * degree), degree
        )
        if len(points) == 1:
            return rows
        split_dists = distances(lifted_vectors, points)
        assignments = split_dists.argmin(axis=1)
        splits = SplitPoints(
            self._squared_radius, points, *distance_ranges(split_dists, assignments)
        )
        del lifted_vectors, split_dists
        return _Node(
            splits,
            [
                self._build(rows[assignments == i], depth + 1)
                for i in range(len(points))
            ],
        )

    def _visit(
        self, node: _Node | np.ndarray, top_k: "_Best", active_idx: np.ndarray
    ) -> None:
        """Search each query's closest subtree first, so that its results tighten the pruning bounds for siblings."""
        if not isinstance(node, _Node):
            for start in range(0, len(node), self._leaf_size):
                self._scan(node[start : start + self._leaf_size], top_k, active_idx)
            return
        for is_first_pass in (True, False):
            overlaps, closest = node.splits.reach(top_k.queries[active_idx])
            should_visit = overlaps & (
                (closest[:, None] == np.arange(len(node.subtrees))) == is_first_pass
            )
            for i in np.flatnonzero(should_visit.any(axis=0)):
                self._visit(node.subtrees[i], top_k, active_idx[should_visit[:, i]])

    def _scan(self, rows: np.ndarray, top_k: "_Best", active_idx: np.ndarray) -> None:
        queries = top_k.queries[active_idx]
        scores = queries.vectors @ self._vectors[rows].T.astype(queries.vectors.dtype)
        self.scored += scores.size
        thresholds = np.where(
            queries.lowest <= queries.highest, queries.lowest, -NO_SCORE
        ).min(axis=1)
        query_idx, col_idx = np.divmod(
            np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None]),
            len(rows),
        )
        candidate_scores = scores[query_idx, col_idx].astype(np.int64)
        row_idx = rows[col_idx]
        # All rows tie for a zero query vector, so filter out those that would lose the tie-break before ranking.
        can_rank = (candidate_scores > thresholds[query_idx]) | (
            self._ids[row_idx] <= top_k.last_ids(active_idx)[query_idx]
        )
        eligible_idx = np.flatnonzero(
            can_rank & (queries.tags[query_idx] != self._tags[row_idx])
        )
        query_idx = query_idx[eligible_idx]
        row_idx = row_idx[eligible_idx]
        candidate_scores = candidate_scores[eligible_idx, None]
        hit_idx, window_idx = np.nonzero(
            (queries.lowest[query_idx] <= candidate_scores)
            & (candidate_scores <= queries.highest[query_idx])
        )
        if len(hit_idx):
            top_k.add(
                active_idx[query_idx[hit_idx]],
                window_idx,
                candidate_scores[hit_idx, 0],
                self._ids[row_idx[hit_idx]],
            )


class _Best:
    """Running top-k results per window. Once a window has ``k`` results, its lower bound rises to the k-th score."""

    def __init__(self, queries: Queries, k: int) -> None:
        self.queries = replace(queries, lowest=queries.lowest.copy())
        self.scores = np.full((*queries.lowest.shape, k), NO_SCORE)
        self.ids = np.full_like(self.scores, np.iinfo(np.int64).max)

    def last_ids(self, query_idx: np.ndarray) -> np.ndarray:
        """Return, per query, the largest id that can still win a tie-break at the lower bound of any window."""
        is_nonempty = self.queries.lowest[query_idx] <= self.queries.highest[query_idx]
        return self.ids[query_idx, :, -1].max(
            axis=1, where=is_nonempty, initial=NO_SCORE
        )

    def add(
        self,
        query_idx: np.ndarray,
        window_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        _, num_windows, k = self.scores.shape
        updated_keys = np.unique(query_idx * num_windows + window_idx)
        updated_idx = np.divmod(updated_keys, num_windows)
        group_keys = np.append(
            np.repeat(updated_keys, k), query_idx * num_windows + window_idx
        )
        scores = np.append(self.scores[updated_idx], scores)
        ids = np.append(self.ids[updated_idx], ids)
        order = np.lexsort([ids, -scores, group_keys])
        top_idx = order[
            np.searchsorted(group_keys[order], updated_keys)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]
        self.queries.lowest[updated_idx] = np.maximum(
            self.queries.lowest[updated_idx], scores[top_idx[:, -1]]
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def lift_to_sphere(vectors: np.ndarray, squared_radius: float) -> np.ndarray:
    """Append a coordinate that gives every vector the same norm."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(squared_radius - squared_norms(vectors), 0))]
    )


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_dists = (
        squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def sample_farthest_points(candidates: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to ``max_points`` distinct candidates, each as far as possible from those already selected."""
    selected = []
    min_squared_dists = np.full(len(candidates), np.inf)
    while len(selected) < max_points and min_squared_dists.max() > 0:
        selected.append(candidates[min_squared_dists.argmax()])
        min_squared_dists = np.minimum(
            min_squared_dists, squared_norms(candidates - selected[-1])
        )
    return np.array(selected)


def distance_ranges(
    split_dists: np.ndarray, assignments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max distance from each split point to each subtree. Empty subtrees are unreachable."""
    num_subtrees = split_dists.shape[1]
    subtree_dists = [split_dists[assignments == i] for i in range(num_subtrees)]
    min_dists = np.column_stack(
        [dists.min(axis=0, initial=np.inf) for dists in subtree_dists]
    )
    return min_dists, np.column_stack(
        [dists.max(axis=0, initial=0) for dists in subtree_dists]
    )
