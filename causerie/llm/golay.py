"""The binary Golay code of length 23, used to hash short bit strings so that close ones meet.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.  A word's keys
are all codewords within four bits: its own, and five more if its own is three bits away.  Two
words that differ in at most one bit therefore share the nearest codeword of either.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS, KEYS = 23, 11, 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each word's polynomial after division by the generator."""
    rest = words.astype(np.int64)
    for shift in range(LENGTH - CHECK_BITS - 1, -1, -1):
        rest = np.where(rest >> (shift + CHECK_BITS) & 1, rest ^ (GENERATOR << shift), rest)
    return rest


def error_table() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits that cause it: the lightest first, -1 for none."""
    table = np.full((1 << CHECK_BITS, KEYS), -1, np.int64)
    filled = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(LENGTH), weight)], np.int64)
        for syndrome, pattern in zip(syndromes(patterns), patterns, strict=True):
            table[syndrome, filled[syndrome]] = pattern
            filled[syndrome] += 1
    return table


def codeword_keys(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of each key of each word, the nearest codeword first; -1 for none."""
    errors = table[syndromes(words)]
    return np.where(errors < 0, -1, (words.astype(np.int64)[:, None] ^ errors) >> CHECK_BITS)
