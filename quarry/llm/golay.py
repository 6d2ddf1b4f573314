"""Fuzzy hash keys of bit strings from the perfect binary Golay code.

Every 23-bit word is within three bits of exactly one codeword.  Listing all
codewords within four bits (one or six of them) makes any two words that differ
in at most two bits share a codeword: the one nearest to their midpoint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECK_BITS = 23, 11
KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


_BIT_SYNDROMES = [_remainder(1 << bit) for bit in range(LENGTH)]


def _near_errors() -> np.ndarray:
    """Per syndrome, the error patterns of up to four bits that cause it; -1
    fills the rows of syndromes with a single pattern."""
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = pattern = 0
            for bit in bits:
                syndrome ^= _BIT_SYNDROMES[bit]
                pattern |= 1 << bit
            found[syndrome].append(pattern)
    return np.array([p + [-1] * (KEYS - len(p)) for p in found], dtype=np.int64)


_NEAR = _near_errors()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """12-bit numbers of the codewords within four bits of each word, as a
    matrix with ``KEYS`` columns; -1 where a word has fewer."""
    words = words.astype(np.int64)
    syndromes = np.zeros(len(words), dtype=np.int64)
    for bit, syndrome in enumerate(_BIT_SYNDROMES):
        syndromes ^= (words >> bit & 1) * syndrome
    errors = _NEAR[syndromes]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)
