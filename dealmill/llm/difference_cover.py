"""Longest common extension (LCE) queries using a difference cover (Burkhardt and Kärkkäinen, 2003).

Only suffixes whose position modulo ``MODULUS`` is in ``COVER`` are sampled and sorted. For any two
positions, some shared offset below ``MODULUS`` moves both to sampled positions. A query therefore compares
at most that many symbols, then runs a range minimum query on the sample's longest common prefix (LCP) array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue modulo 31 is the difference of two elements of COVER.
MODULUS = 31
COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED_AFTER = np.isin(
    np.add.outer(range(MODULUS), range(MODULUS)) % MODULUS, COVER
)
_STEPS_TO_SAMPLES = (_IS_SAMPLED_AFTER[:, None] & _IS_SAMPLED_AFTER).argmax(axis=2)


class CommonExtensions:
    """An index over non-negative ``symbols`` that gives the common prefix length of any two suffixes."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with distinct sentinels so that every comparison terminates within bounds.
        self._symbols = np.concatenate(
            [symbols, -np.arange(1, 2 * MODULUS + 1)], dtype=np.int32
        )
        self.sampled = np.add.outer(
            np.arange(0, len(symbols) + 1, MODULUS), COVER
        ).ravel()
        ranks = self._ranks_by_doubling()
        self._rank = ranks[-1]
        self._minima = _build_sparse_table(self._neighbours_in_common(ranks))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions. Positions may be just past the end."""
        offsets = _STEPS_TO_SAMPLES[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, offsets)
        matched_idx = np.flatnonzero(lengths == offsets)
        left_rank, right_rank = (
            self._rank[_sample_index(pos[matched_idx] + offsets[matched_idx])]
            for pos in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        lengths[matched_idx] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Compute LCE lengths, capped at ``limit``, by comparing one symbol at a time."""
        lengths = np.zeros(len(left), np.int32)
        active_idx = np.flatnonzero(limit)
        offset = 0
        while len(active_idx):
            active_idx = active_idx[
                self._symbols[left[active_idx] + offset]
                == self._symbols[right[active_idx] + offset]
            ]
            offset += 1
            lengths[active_idx] = offset
            active_idx = active_idx[limit[active_idx] > offset]
        return lengths

    def _ranks_by_doubling(self) -> list[np.ndarray]:
        """Rank sampled suffixes by their first 1, 2, 4, ... blocks of ``MODULUS`` symbols until all ranks are unique.

        Blocks are compared as bytes. This may reorder the alphabet, but any consistent lexicographic order works.
        """
        blocks = sliding_window_view(self._symbols, MODULUS)[self.sampled]
        ranks = [_dense_ranks(blocks.view(f"S{MODULUS * blocks.itemsize}").ravel())]
        while ranks[-1].max() < len(self.sampled) - 1:
            rank_pairs = ranks[-1].astype(np.int64) << 32
            shifted_ranks = ranks[-1][len(COVER) << (len(ranks) - 1) :]
            rank_pairs[: len(shifted_ranks)] += shifted_ranks
            ranks.append(_dense_ranks(rank_pairs))
        return ranks

    def _neighbours_in_common(self, ranks: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array of the sorted sample, comparing full blocks by rank and the remainder by symbol."""
        order = np.empty(len(self._rank), np.int64)
        order[self._rank] = np.arange(len(order))
        left, right = order[:-1], order[1:]
        for level, rank in reversed(list(enumerate(ranks[:-1]))):
            shift = (rank[left] == rank[right]) * (len(COVER) << level)
            left, right = left + shift, right + shift
        remainder = self._compare(
            self.sampled[left], self.sampled[right], np.full(len(left), MODULUS)
        )
        return self.sampled[left] - self.sampled[order[:-1]] + remainder


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // MODULUS * len(COVER) + np.searchsorted(
        COVER, positions % MODULUS
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table: entry (n, i) is the minimum of the 2^n values starting at i, if in bounds."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
