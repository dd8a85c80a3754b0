"""Fuzzy hashing with the binary (23, 12) Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords.
A word and its one-bit neighbours decode to a set of at most six codewords. This set contains the
codeword of any word at distance 1, and intersects the corresponding set of any word at distance 2.
"""

from functools import cache
from itertools import combinations

import numpy as np

CODEWORD_BITS = 23
CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101


def bit_flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all masks of width ``num_bits`` with at most ``max_flips`` bits set, starting with zero."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(num_bits), count)
    ]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the nearest codeword for each word."""
    return words ^ _build_syndrome_table()[_syndromes(words)]


def nearby_codeword_indices(
    words: np.ndarray, num_bits: int = CODEWORD_BITS
) -> np.ndarray:
    """Return a row of 12-bit codeword indices per word: its own, then one for each flip of its low ``num_bits`` bits."""
    return (
        decode(words[:, None] ^ np.array(bit_flip_masks(num_bits, 1), words.dtype))
        >> CHECK_BITS
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, CODEWORD_BITS)):
        words = words ^ (words >> bit) * (GENERATOR_POLYNOMIAL << (bit - CHECK_BITS))
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    error_patterns = np.array(bit_flip_masks(CODEWORD_BITS, 3), np.int32)
    return error_patterns[np.argsort(_syndromes(error_patterns))]
