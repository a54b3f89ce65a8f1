"""Compact windows and interval joins on arrays, used by :mod:`flowsieve.llm.passages` tasks.

In the Cartesian tree over a sequence of hashes, every node is the minimum of its subtree. All
subsequences that lie inside the subtree and contain the node therefore share one min-hash, and the
triple (left, centre, right) represents them all. Only about 2n/t of n nodes have a subtree of t or
more tokens (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale").
"""

from functools import cached_property
from typing import Self

import numpy as np

from flowsieve.llm.arrays import GOLDEN_RATIO_64, interval_coverage, stable_argsort

# Sentinel priority for positions that no window may cover, such as document boundaries.
BARRIER = 0

Intervals = tuple[np.ndarray, np.ndarray]


def mix_hashes(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` with ``salt`` to produce new hashes."""
    product = (hashes ^ np.uint64(salt)) * GOLDEN_RATIO_64
    return (product ^ product >> np.uint64(32)) * GOLDEN_RATIO_64


def shingle_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of every n consecutive words from ``word_hashes``."""
    shingles = word_hashes[: max(len(word_hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        shingles *= GOLDEN_RATIO_64
        shingles += word_hashes[offset : offset + len(shingles)]
    return shingles


def sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the min, max, logical AND or logical OR of each sliding window of ``width`` rows."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _nearest_ancestors(
    priorities: np.ndarray, direction: int, comparator: np.ufunc
) -> np.ndarray:
    """Return the nearest ancestor of each non-barrier node in the given direction."""
    nearest = np.arange(len(priorities)) + direction
    nodes = np.flatnonzero(priorities != BARRIER)
    while len(
        nodes := nodes[~comparator(priorities[nearest[nodes]], priorities[nodes])]
    ):
        nearest[nodes] = nearest[nearest[nodes]]
    return nearest


def compact_windows(priorities: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return the inclusive (left, centre, right) of subtrees spanning at least ``width`` positions.

    When priorities tie, the leftmost is the ancestor. Ancestors are at least as wide as their
    subtrees, so the tree is built only over the minima of sliding windows of ``width`` positions.
    """
    padded = np.pad(priorities, width, constant_values=BARRIER)
    max_window_min = sliding_reduce(
        np.maximum, sliding_reduce(np.minimum, padded, width), width
    )
    trimmed = padded[width - 1 : len(padded) - width + 1]
    positions = np.flatnonzero(trimmed == max_window_min)
    minima = trimmed[positions]
    is_node = minima != BARRIER
    left = positions[_nearest_ancestors(minima, -1, np.less_equal)[is_node]]
    right = positions[_nearest_ancestors(minima, 1, np.less)[is_node]] - 2
    is_wide = right - left + 1 >= width
    return left[is_wide], positions[is_node][is_wide] - 1, right[is_wide]


def intervals_with_min_coverage(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> Intervals:
    """Return sorted, disjoint ranges covered by ``min_depth`` or more ``[start, end)`` intervals."""
    low = np.sort(starts)[min_depth - 1 :]
    high = np.sort(ends)[: len(low)]
    low, high = low[low < high], high[low < high]
    merge_indices = np.flatnonzero(low[1:] <= high[:-1])
    return np.delete(low, merge_indices + 1), np.delete(high, merge_indices)


def overlaps(starts: np.ndarray, ends: np.ndarray, intervals: Intervals) -> np.ndarray:
    """Return whether each ``[start, end)`` overlaps any of the sorted, disjoint ``intervals``."""
    low, high = intervals
    return np.searchsorted(low, ends) > np.searchsorted(high, starts, side="right")


def _sliding_distinct_count(matrix: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``width`` rows."""
    order = stable_argsort(matrix.ravel())
    values = matrix.ravel()[order]
    rows = order // matrix.shape[1]
    first_run = np.maximum(rows - width + 1, 0)
    duplicates = np.flatnonzero(values[1:] == values[:-1])
    first_run[duplicates + 1] = np.maximum(
        first_run[duplicates + 1], rows[duplicates] + 1
    )
    return interval_coverage(first_run, rows + 1, len(matrix) - width + 1)


class ShingleRuns:
    """The runs (sliding windows) of ``width`` consecutive shingles in a text."""

    def __init__(self, shingles: np.ndarray, width: int):
        self.shingles, self.width = shingles, width

    def __len__(self) -> int:
        return max(len(self.shingles) - self.width + 1, 0)

    @cached_property
    def order(self) -> np.ndarray:
        """The indices that sort the shingles, with ties ordered by position."""
        return stable_argsort(self.shingles)

    @cached_property
    def ordered(self) -> np.ndarray:
        """The shingles in ascending order."""
        return np.sort(self.shingles)

    @cached_property
    def previous(self) -> np.ndarray:
        """The position of each shingle's previous occurrence, or -1 if there is none."""
        positions = np.full(len(self.shingles), -1)
        if len(self._again):
            positions[self.order[self._again + 1]] = self.order[self._again]
        return positions

    @cached_property
    def _again(self) -> np.ndarray:
        return (self.ordered[1:] == self.ordered[:-1]).nonzero()[0]

    @cached_property
    def _set_sizes(self) -> np.ndarray:
        if not len(self) or not len(self._again):
            return np.full(len(self), self.width)
        prev_pos = self.order[self._again]
        next_pos = self.order[self._again + 1]
        first_run = np.minimum(np.maximum(next_pos - self.width + 1, 0), prev_pos + 1)
        return self.width - interval_coverage(first_run, prev_pos + 1, len(self))

    def has(self, shingles: np.ndarray) -> np.ndarray:
        return (
            self.ordered.take(self.ordered.searchsorted(shingles), mode="clip")
            == shingles
        )

    def highest_similarity(self, source: Self, is_shared: np.ndarray) -> np.ndarray:
        """Return an upper bound on each run's :meth:`compare` similarity over all shifts, given
        the mask ``is_shared`` of shingles that also occur in the source."""
        prefix_sums = np.concatenate([[0], is_shared.cumsum()])
        n_shared = np.minimum(
            prefix_sums[self.width :] - prefix_sums[: len(self)], self._set_sizes
        )
        source_sizes = np.maximum(source._set_sizes.min(initial=self.width), n_shared)
        has_both_ends = is_shared[: len(self)] & is_shared[self.width - 1 :]
        return n_shared / (self._set_sizes + source_sizes - n_shared) * has_both_ends

    def compare(
        self, runs: slice, source: Self, shift: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each of ``runs`` with the source run at offset ``shift``, and return an
        exact-match mask and the Jaccard similarity of their shingle sets.

        The similarity is 0 unless the source contains the run's first and last shingle; otherwise
        a passage would extend into the unrelated words around it.
        """
        a = self.shingles[runs.start : runs.stop + self.width - 1]
        b = source.shingles[runs.start + shift :][: len(a)]
        is_aligned = a == b
        is_exact = sliding_reduce(np.logical_and, is_aligned, self.width)
        if is_exact.all():
            return is_exact, is_exact.astype(float)
        is_shared = is_aligned.copy()
        is_shared[~is_aligned] = source.has(a[~is_aligned])
        has_both_ends = is_shared[: len(is_exact)] & is_shared[self.width - 1 :]
        if (has_both_ends == is_exact).all():
            return is_exact, is_exact.astype(float)
        union_sizes = _sliding_distinct_count(np.stack([a, b], axis=1), self.width)
        size_sums = (
            self._set_sizes[runs]
            + source._set_sizes[runs.start + shift : runs.stop + shift]
        )
        return is_exact, (size_sums - union_sizes) / union_sizes * has_both_ends

    def hashes(self, runs: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each of the given runs."""
        powers = np.cumprod(np.full(self.width, GOLDEN_RATIO_64))
        return np.convolve(mix_hashes(self.shingles, 0), powers, "valid")[runs]
