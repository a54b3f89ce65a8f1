"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords, whose 12-bit index is the word's key. Two words one bit apart decode differently only if
both lie on the boundary of their Hamming spheres. One of the two has even weight, so even-weight
words also get the keys of their neighbours: six keys on the boundary, one elsewhere. Words at most
one bit apart then always share a key.

A fingerprint is split into three segments. Three differing bits either fall one in each segment,
or leave one segment equal and another at most one bit off. Each case has its own hash table, so
fingerprints within Hamming distance 3 always collide on a 33- or 36-bit key.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# (exact-match segment, near-match segment) for every table except the last.
_SEGMENT_PAIRS = tuple(permutations(range(3), 2))
_TABLE_SHIFT = 3 * _INDEX_BITS
_NO_KEY = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS]


class GolayHash:
    """Generates fuzzy hash keys from a precomputed syndrome decoding table."""

    def __init__(self):
        bit_masks = 1 << np.arange(_WORD_BITS)
        errors = np.array(
            [
                sum(bits)
                for n in range(4)
                for bits in combinations(bit_masks.tolist(), n)
            ]
        )
        coset_leaders = errors[np.argsort(_compute_syndromes(errors))]
        neighbour_errors = (
            coset_leaders[_compute_syndromes(coset_leaders[:, None] ^ bit_masks)]
            ^ bit_masks
        )
        # Indexed by syndrome: XOR masks that give the word's own codeword, then its neighbours'.
        self._corrections = np.full((len(coset_leaders), 6), _NO_KEY)
        for row, leader, neighbours in zip(
            self._corrections, coset_leaders.tolist(), neighbour_errors.tolist()
        ):
            unique_errors = list(dict.fromkeys([leader, *neighbours]))
            row[: len(unique_errors)] = unique_errors

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices for each 23-bit word; unused slots are negative."""
        corrections = self._corrections[_compute_syndromes(words)]
        corrections[np.bitwise_count(words) % 2 == 1, 1:] = _NO_KEY
        return (words[:, None] ^ corrections) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, keys) for signed 64-bit fingerprints, with about 50 keys each."""
        segments = _split_segments(fingerprints)
        a, b, c = indices = [self.indices(segment) for segment in segments]
        # A missing index is negative, so any key built from it is negative too.
        tables = [
            segments[exact][:, None] << _INDEX_BITS | indices[near]
            for exact, near in _SEGMENT_PAIRS
        ]
        pairs = (a[:, :, None] << _INDEX_BITS | b[:, None, :]).reshape(-1, 6**2)
        tables.append(
            (pairs[:, :, None] << _INDEX_BITS | c[:, None, :]).reshape(-1, 6**3)
        )
        keys = np.hstack(
            [table | table_id << _TABLE_SHIFT for table_id, table in enumerate(tables)]
        )
        rows, columns = np.nonzero(keys >= 0)
        return rows, keys[rows, columns]


def is_first_collision(keys: np.ndarray, diff_masks: np.ndarray) -> np.ndarray:
    """Check if each key is from the first table where a pair with this XOR mask must collide."""
    distances = [np.bitwise_count(segment) for segment in _split_segments(diff_masks)]
    collides = [
        (distances[exact] == 0) & (distances[near] <= 1)
        for exact, near in _SEGMENT_PAIRS
    ]
    return keys >> _TABLE_SHIFT == np.select(
        collides, range(len(collides)), len(collides)
    )
