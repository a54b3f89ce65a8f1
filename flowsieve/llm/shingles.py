"""Vectorized hashing of word shingles for :mod:`flowsieve.llm.simhash`."""

from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from flowsieve.llm.arrays import concat_ranges

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
# Below this size XXH64 is a few multiplications, which cost far less than a call from Python.
_SHORT_BYTES = 32


def hash_shingles(
    texts: list[bytes], n: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 of every space-joined ``n``-word shingle and the shingle count per text.

    Texts are split on ASCII whitespace, and A-Z are lower-cased. A non-blank text with fewer than
    ``n`` words yields a single shingle.
    """
    chars = np.frombuffer(
        b" ".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    keep_mask = chars != ord(" ")
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    n_words = np.diff(
        word_ends.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    keep_mask[word_ends] = True
    chars = chars[keep_mask]
    word_offsets = np.append(0, np.flatnonzero(chars == ord(" ")) + 1)

    widths = np.minimum(n_words, n)
    counts = np.where(widths > 0, n_words - widths + 1, 0)
    first_words = np.repeat(n_words.cumsum() - n_words, counts) + concat_ranges(counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + widths.repeat(counts)] - 1
    return (
        _hash_byte_ranges(chars.tobytes() + bytes(_SHORT_BYTES), starts, ends, seed),
        counts,
    )


def _hash_byte_ranges(
    padded: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    windows = np.ndarray(
        len(padded) - _SHORT_BYTES + 1, f"V{_SHORT_BYTES}", padded, strides=1
    )
    sizes = np.minimum(ends - starts, _SHORT_BYTES).astype(np.uint8)
    hashes = np.empty(len(starts), np.uint64)
    for size in np.flatnonzero(np.bincount(sizes)).tolist():
        rows = np.flatnonzero(sizes == size)
        if size < _SHORT_BYTES:
            content = windows[starts[rows]].view(np.uint8).reshape(-1, _SHORT_BYTES)
            hashes[rows] = _xxh64_short(content, size, seed)
        else:
            slices = (
                padded[a:b] for a, b in zip(starts[rows].tolist(), ends[rows].tolist())
            )
            hashes[rows] = np.fromiter(
                map(xxh64_intdigest, slices, repeat(seed)), np.uint64
            )
    return hashes


def _xxh64_short(content: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Compute the XXH64 of the first ``size`` bytes of each row."""
    state = np.full(len(content), _P5 + size, np.uint64) + seed
    for lane in content.view("<u8").T[: size // 8]:
        state = _rotate_left(state ^ _rotate_left(lane * _P2, 31) * _P1, 27) * _P1 + _P4
    for lane in content.view("<u4").T[size // 8 * 2 : size // 4]:
        state = _rotate_left(state ^ lane.astype(np.uint64) * _P1, 23) * _P2 + _P3
    for lane in content.T[size // 4 * 4 : size]:
        state = _rotate_left(state ^ lane.astype(np.uint64) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> 64 - n_bits
