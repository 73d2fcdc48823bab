"""The binary Golay code of length 23 as lookup tables for numpy.

The code is perfect: every 23-bit word lies within three bits of exactly one
of the 4,096 codewords.  Its generator is x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
A word has a *home* codeword, the nearest one, and *near* codewords: the home
alone if it is within two bits, else also the five codewords four bits away.
The home of a word is among the near codewords of every word one bit away.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011
NEAR = 6


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


_UNIT = [_remainder(1 << bit) for bit in range(23)]


def _syndrome_table(bits: range) -> np.ndarray:
    table = np.zeros(1, np.int64)
    for bit in bits:
        table = np.concatenate([table, table ^ _UNIT[bit]])
    return table


def _error_table() -> np.ndarray:
    """Per syndrome the error patterns that lead to the near codewords; unused places repeat the first."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for bit in places:
                syndrome ^= _UNIT[bit]
            if weight < 4 or found[syndrome][0].bit_count() == 3:
                found[syndrome].append(sum(1 << bit for bit in places))
    return np.array([(row + row[:1] * NEAR)[:NEAR] for row in found], np.int64)


_LOW, _HIGH, _ERRORS = _syndrome_table(range(12)), _syndrome_table(range(12, 23)), _error_table()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4095) of the near codewords of each word, home first; shape (n, 6), repeats possible."""
    words = words.astype(np.int64)
    errors = _ERRORS[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]
    return (words[:, None] ^ errors) >> 11
