"""Detect and collapse periodic runs: repeated word sequences from broken templates and text generators.

In a run of period q, a long span of words matches the words q positions later. For each q, it is
therefore enough to probe a grid of positions spaced so that every such span contains a probe. The
spacing grows with q, so the total number of probes is a harmonic sum, about n log n. Two longest
common extension (LCE) queries, one forward and one backward, expand a probe to the full run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealmill.llm.batches import strings_from_buffer, map_texts, utf8_bytes
from dealmill.llm.difference_cover import CommonExtensions
from dealmill.llm.documents import WHITESPACE, with_struct_fields

MIN_WORDS = 24
MIN_REPEATS = 3

_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_WORD_BYTE_MASK = bytes(byte not in WHITESPACE.encode() for byte in range(256))
_PROBES_AT_ONCE = 1 << 18


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a span of at least ``min_words``
    words that repeats its smallest period at least ``min_repeats`` times and can't be extended in either
    direction. ``runs`` lists each run's ``start`` (zero-based word index), ``length`` and ``period``,
    sorted by start and then period. Runs may overlap or be nested. ``collapsed`` is the text with the
    words after each run's first period removed, along with their preceding whitespace.

    Null text is treated as empty, with no words and no runs. Long texts are searched in full, using
    O(n log n) memory for n words. Duplicate rows are preserved, empty input returns no rows, and
    existing columns with the same names as the added ones are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    find_runs = partial(runs_in_texts, min_words=min_words, min_repeats=min_repeats)
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, find_runs, _RESULT_SCHEMA)
    )


def runs_in_texts(
    texts: pa.Array, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> pa.Array:
    """Compute the ``find_periodic_runs`` output fields for a batch of texts, using one shared index."""
    data, byte_offsets = utf8_bytes(texts)
    words, word_ends, word_offsets = _split_words(data, byte_offsets)
    # Terminate each text with a unique sentinel so that extensions can't cross text boundaries.
    encoded = words.dictionary_encode()
    text_ends = word_offsets[1:]
    symbols = np.insert(
        encoded.indices.to_numpy(),
        text_ends,
        len(encoded.dictionary) + np.arange(len(texts)),
    )
    offsets = word_offsets + np.arange(len(word_offsets))

    starts, lengths, periods = _runs(symbols, offsets, min_words, min_repeats)
    run_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    ends = np.insert(word_ends, text_ends, 0)
    collapsed = _remove_spans(
        data, byte_offsets, ends[starts + periods - 1], ends[starts + lengths - 1]
    )
    fields = [
        np.diff(word_offsets),
        pa.ListArray.from_arrays(run_offsets, runs),
        collapsed,
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "runs", "collapsed"])


def _split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, their exclusive end byte offsets, and the offsets of each text in the word array."""
    in_word = np.frombuffer(data.tobytes().translate(_WORD_BYTE_MASK), bool)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    starts = np.flatnonzero(is_start)
    word_bytes = data[in_word]
    packed_starts = np.flatnonzero(is_start[in_word])
    ends = starts + np.diff(packed_starts, append=len(word_bytes))
    return (
        strings_from_buffer(word_bytes, packed_starts),
        ends,
        np.searchsorted(starts, offsets),
    )


def _runs(
    symbols: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and periods of all runs, sorted by start and period."""
    forward_lce = CommonExtensions(symbols)
    backward_lce = CommonExtensions(symbols[::-1])
    runs = np.empty((3, 0), np.int64)
    for probes in _matching_probes(symbols, offsets, min_words, min_repeats):
        pos, period, stride = np.compress(
            ~_is_covered_by_run(*probes[:2], runs), probes, axis=1
        )
        left_len = backward_lce.lengths(len(symbols) - pos, len(symbols) - pos - period)
        match_len = left_len + forward_lce.lengths(pos, pos + period)
        # When several probes hit the same run, only the first emits it.
        matches = np.stack([pos - left_len, match_len + period, period])[
            :, (left_len < stride) & (match_len >= stride)
        ]
        runs = _deduplicate_runs(np.hstack([runs, matches]))
    starts, _, periods = runs
    return runs.take(np.lexsort([periods, starts]), axis=1)


def _is_covered_by_run(
    positions: np.ndarray, period: np.ndarray, runs: np.ndarray
) -> np.ndarray:
    """Flag probes that span whole periods of the farthest-reaching enclosing run and would only find it again."""
    starts, lengths, periods = np.insert(runs, 0, (0, 0, 1), axis=1)
    max_ends = np.maximum.accumulate(starts + lengths)
    max_end_idx = np.maximum.accumulate(
        np.arange(len(max_ends)) * (starts + lengths == max_ends)
    )
    prev_run_idx = np.searchsorted(starts, positions, "right") - 1
    return (positions + period < max_ends[prev_run_idx]) & (
        period % periods[max_end_idx][prev_run_idx] == 0
    )


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate spans and sort by start. Every multiple of a run's period finds the same span (Fine and Wilf)."""
    starts, lengths, _ = sorted_runs = runs.take(np.lexsort(runs[::-1]), axis=1)
    return sorted_runs.take(
        np.flatnonzero(np.diff(starts, prepend=-1) | np.diff(lengths, prepend=0)),
        axis=1,
    )


def _matching_probes(
    symbols: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (positions, periods, grid strides) for probes whose word recurs one period later."""
    word_counts = np.diff(offsets) - 1
    text_idx, periods = _expand_counts(word_counts // min_repeats)
    strides = np.maximum(min_words, min_repeats * periods) - periods
    counts = (word_counts[text_idx] - periods) // strides
    origins = offsets[text_idx] - 1
    splits = np.flatnonzero(np.diff(np.cumsum(counts) // _PROBES_AT_ONCE)) + 1
    for count, origin, period, stride in zip(
        *(np.split(arr, splits) for arr in (counts, origins, periods, strides))
    ):
        grid_idx, probe_number = _expand_counts(count)
        positions = origin[grid_idx] + probe_number * stride[grid_idx]
        match_idx = np.flatnonzero(
            symbols[positions] == symbols[positions + period[grid_idx]]
        )
        yield positions[match_idx], period[grid_idx[match_idx]], stride[
            grid_idx[match_idx]
        ]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated ``counts[i]`` times, and a parallel array numbering its repeats from 1."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return (
        indices,
        np.arange(1, len(indices) + 1) - (np.cumsum(counts) - counts)[indices],
    )


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the byte spans [start, end) from the texts. Spans may overlap but must not cross text boundaries."""
    splits = np.unique(np.concatenate([offsets, starts, ends]))
    n_started, n_ended = (
        np.searchsorted(np.sort(endpoints), splits[:-1], "right")
        for endpoints in (starts, ends)
    )
    keep_mask = n_started == n_ended
    sizes = np.diff(splits)
    new_offsets = np.append(0, np.cumsum(sizes * keep_mask))
    return strings_from_buffer(
        data[np.repeat(keep_mask, sizes)],
        new_offsets[np.searchsorted(splits, offsets[:-1])],
    )
