"""Brute-force reference implementations of the operators in plain Python, written for clarity over speed."""

import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash
from tokenizers import Tokenizer


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def quality_measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in bit_columns
        ),
        2,
    )


def find_near_duplicate_groups(
    fingerprints: Iterable[int], max_distance: int
) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in set(fingerprints):
        matching = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in matching] + [
            {value}.union(*matching)
        ]
    return groups


def without_repeated_runs(
    texts: Sequence[str | None], min_lines: int = 3, min_words: int = 50
) -> list[str | None]:
    """Remove runs of lines that duplicate an earlier run and reach ``min_lines`` lines or ``min_words`` words."""
    seen, cleaned = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if words_of(line)]
        stripped_lines = [
            lines[index].strip(" \t\x0b\x0c\r") for index in nonblank_indices
        ]
        removed: set[int] = set()
        for first in range(len(nonblank_indices)):
            for last in range(first, len(nonblank_indices)):
                run = tuple(stripped_lines[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or len(words_of(" ".join(run))) >= min_words
                ):
                    removed.update(
                        range(nonblank_indices[first], nonblank_indices[last] + 1)
                    )
                seen.add(run)
        cleaned.append(
            text
            and "\n".join(
                line for index, line in enumerate(lines) if index not in removed
            )
        )
    return cleaned


def contamination(
    texts: Iterable[str | None], items: Iterable[tuple], window: int = 13
) -> list[tuple]:
    """Return the word count, matched word count and sorted ids of matching benchmark items for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )

    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def token_ids(
    tokenizer_path: str, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def hard_negatives(
    rows: Iterable[tuple],
    anchor_mod: int,
    max_positives: int = 5,
    max_negatives: int = 10,
    percents: tuple = (30, 90),
) -> list[tuple]:
    """Mine triplets from (id, label, vector) rows, using ids divisible by ``anchor_mod`` as anchors."""
    by_id: dict[int, tuple] = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized = (label, [math.floor(256 * x) for x in vector])
            by_id[vec_id] = min(quantized, by_id.get(vec_id, quantized))

    triplets, (low, high) = [], percents
    for anchor, (anchor_label, anchor_vector) in (
        (vec_id, row) for vec_id, row in by_id.items() if vec_id % anchor_mod == 0
    ):
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (_, vector) in by_id.items()
        }
        ranked = sorted(
            by_id.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [vec_id for vec_id in ranked if by_id[vec_id][0] != anchor_label]
        for positive in [
            vec_id for vec_id in ranked if by_id[vec_id][0] == anchor_label
        ][:max_positives]:
            pos_score = scores[positive]
            hard_ids = [
                vec_id
                for vec_id in negatives
                if low * pos_score <= 100 * scores[vec_id] <= high * pos_score
            ][:max_negatives]
            triplets += [
                (anchor, positive, rank, vec_id, pos_score, scores[vec_id])
                for rank, vec_id in enumerate(hard_ids, 1)
            ]
    return triplets


def periodic_runs(
    words: Sequence[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, sorted by start and period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "1" if word == shifted else "0"
            for word, shifted in zip(words, words[period:])
        )
        for match in re.finditer(
            f"1{{{max(min_words, min_repeats * period) - period},}}", match_mask
        ):
            span = words[match.start() : match.end() + period]
            if not any(
                span[shorter_period:] == span[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(span), period))
    return sorted(runs, key=lambda run: run[::2])


def collapse_periodic_runs(
    words: Sequence[str], runs: Iterable[tuple[int, int, int]]
) -> list[str]:
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped]
