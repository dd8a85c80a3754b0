"""A suffix array over word ids that supports vectorized binary search for many patterns."""

import numpy as np

# Marks the end of a text or a word that appears in no pattern. It never matches, even against itself.
SENTINEL = 0


class SuffixArray:
    """Suffix array of ``symbols``, with sorted suffix offsets in ``starts``. The last symbol must be ``SENTINEL``."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.starts = _sort_suffixes(symbols)
        self._before = symbols[self.starts - 1]
        self._changes_before = np.cumsum(
            np.diff(self._before, prepend=SENTINEL) != 0, dtype=np.int32
        )

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range with a common prefix of length ``depth`` to suffixes whose next symbol is its target."""
        low = self._first_not_below(low, high, depth, targets)
        return low, self._first_not_below(low, high, depth, targets + 1)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the start offsets of the suffixes in each range, concatenated in range order."""
        sizes = high - low
        return self.starts[
            np.arange(sizes.sum()) + np.repeat(high - np.cumsum(sizes), sizes)
        ]

    def all_follow(
        self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray
    ) -> np.ndarray:
        """Return whether all suffixes in each range are directly preceded by ``symbol``. Ranges must be non-empty."""
        return (self._before[low] == symbol) & (
            self._changes_before[low] == self._changes_before[high - 1]
        )

    def _first_not_below(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        while (is_active := low < high).any():
            middle = (low + high) >> 1
            middle_symbols = self.symbols.take(
                self.starts.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = is_active & (middle_symbols < targets)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    starts = np.argsort(symbols)
    ranks = np.empty_like(starts)
    unsorted_indices = np.arange(len(symbols))
    keys = symbols[starts]
    prefix_length = 1
    is_group_start = np.append(True, keys[1:] != keys[:-1]) | (keys == SENTINEL)
    while True:
        ranks[starts[unsorted_indices]] = np.maximum.accumulate(
            unsorted_indices * is_group_start
        )
        unsorted_indices = unsorted_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        if not len(unsorted_indices):
            return starts
        tied_starts = starts[unsorted_indices]
        keys = ranks[tied_starts] * len(symbols) + ranks[tied_starts + prefix_length]
        order = np.argsort(keys)
        starts[unsorted_indices], keys = tied_starts[order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        prefix_length *= 2
