"""Vectorized word hashing for :mod:`flowsieve.llm.passages`.

For inputs of up to 16 bytes, XXH3 takes only a few multiplications, so computing it in NumPy is
much cheaper than making a Python call per word.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_LOW_32_MASK = 0xFFFFFFFF


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit XXH3 hash of every word and each text's offset into the hash array.

    The last offset is the total word count. Texts are split on ASCII whitespace, and A-Z are
    lowercased before hashing.
    """
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    lanes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    prefixes = lanes[starts]
    lengths_u64 = lengths.view(np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    idx = np.flatnonzero(lengths <= 3)
    hashes[idx] = _xxh3_len_1_to_3(prefixes[idx], lengths_u64[idx])
    idx = np.flatnonzero((3 < lengths) & (lengths <= 8))
    hashes[idx] = _xxh3_len_4_to_8(prefixes[idx], lengths_u64[idx])
    idx = np.flatnonzero((8 < lengths) & (lengths <= 16))
    hashes[idx] = _xxh3_len_9_to_16(
        prefixes[idx], lanes[starts[idx] + lengths[idx] - 8], lengths_u64[idx]
    )
    idx = np.flatnonzero(16 < lengths)
    long_words = (
        buffer[start : start + n]
        for start, n in zip(starts[idx].tolist(), lengths[idx].tolist())
    )
    hashes[idx] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64, len(idx))
    return hashes, starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _xxh3_len_1_to_3(prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    first, middle, last = (
        prefixes >> 8 * offset & 0xFF for offset in (0, lengths >> 1, lengths - 1)
    )
    state = (
        (middle << 24 | first << 16 | lengths << 8 | last) ^ 0x87275A9B
    ) * 0xC2B2AE3D27D4EB4F
    state = (state ^ state >> 29) * 0x165667B19E3779F9
    return state ^ state >> 32


def _xxh3_len_4_to_8(prefixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    state = (
        prefixes << 32 | prefixes >> 8 * (lengths - 4) & _LOW_32_MASK
    ) ^ 0xC73AB174C5ECD5A2
    state ^= (state << 49 | state >> 15) ^ (state << 24 | state >> 40)
    state *= 0x9FB21C651E98DF25
    state = (state ^ (state >> 35) + lengths) * 0x9FB21C651E98DF25
    return state ^ state >> 28


def _xxh3_len_9_to_16(
    prefixes: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    a = prefixes ^ 0x6782737BEA4239B9
    b = suffixes ^ 0xAF56BC3B0996523A
    state = lengths + a.byteswap() + b + (a * b ^ _multiply_high_64(a, b))
    state = (state ^ state >> 37) * 0x165667919E3779F9
    return state ^ state >> 32


def _multiply_high_64(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of the 128-bit product."""
    a_low = a & _LOW_32_MASK
    a_high = a >> 32
    b_low = b & _LOW_32_MASK
    b_high = b >> 32
    cross_term = a_high * b_low + (a_low * b_low >> 32)
    return (
        a_high * b_high
        + (cross_term >> 32)
        + (a_low * b_high + (cross_term & _LOW_32_MASK) >> 32)
    )
