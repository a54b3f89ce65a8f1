"""Executor-side top-k inner product search within one bucket of vectors with similar norms.

A vector p can reach a query's threshold t only if ``cos(q, p) >= t / (|q| |p|)``. Substituting the
bucket's largest norm for ``|p|`` gives the query's local cosine threshold. When it is high, each
coordinate of normalized p must lie in a narrow interval; when it is low, only ``|p| >= t / |q|`` is
useful. The cheaper filter selects the candidates, whose inner products are then computed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Bounds are relaxed by this amount so that rounding errors never prune a true result.
TOLERANCE = 1e-7

_FOCUS_COORDINATES = 4
# Cost of looking up one candidate by coordinate, measured in rows of a matrix product.
_LOOKUP_COST = 4
_QUERY_BATCH_SIZE = 128


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, vector ids and inner products."""

    query_rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Compute inner products. Integer results are exact and saturate at the int64 limits."""
    if queries.dtype.kind == "f" or bound < 2.0**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(queries.dtype)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


class Bucket:
    """Vectors sorted by descending norm, with a sorted index on each normalized coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = _norms(vectors)
        order = np.argsort(-norms)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.directions = (
            self.vectors / np.where(self.lengths > 0, self.lengths, 1)[:, None]
        )
        self._by_coordinate = np.argsort(self.directions, axis=0)

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Iterator[Hits]:
        """Yield each query's top-k hits that meet its threshold, breaking ties by smallest id."""
        norms = _norms(queries)
        bounds = norms * self.lengths[0]
        usable = (thresholds > 0) & (bounds > 0)
        min_cos = (
            np.divide(thresholds, bounds, out=np.zeros(len(queries)), where=usable)
            - TOLERANCE
        )
        n_norm_candidates = np.searchsorted(
            -self.lengths, -min_cos * self.lengths[0], side="right"
        )

        directions = queries / np.where(norms > 0, norms, 1)[:, None]
        top_coords, low, high = _feasible_intervals(
            directions, np.where(min_cos > 0, min_cos, -1)
        )
        starts, ends = self._ranges(top_coords[:, 0], low[:, 0], high[:, 0])
        use_index = (ends - starts) * _LOOKUP_COST < n_norm_candidates

        def verify_candidates(rows: np.ndarray, candidates: np.ndarray | slice) -> Hits:
            scores = _products(
                queries[rows], self.vectors[candidates], bounds[rows].max()
            )
            return _select_top_hits(
                scores, rows, self.ids[candidates], thresholds[rows], k
            )

        for row in np.flatnonzero(use_index):
            candidates = self._by_coordinate[
                starts[row] : ends[row], top_coords[row, 0]
            ]
            values = self.directions[candidates[:, None], top_coords[row]]
            feasible = ((low[row] <= values) & (values <= high[row])).all(axis=1)
            yield verify_candidates(np.array([row]), candidates[feasible])

        scan_rows = np.flatnonzero(~use_index & (n_norm_candidates > 0))
        scan_rows = scan_rows[np.argsort(n_norm_candidates[scan_rows])]
        for start in range(0, len(scan_rows), _QUERY_BATCH_SIZE):
            rows = scan_rows[start : start + _QUERY_BATCH_SIZE]
            yield verify_candidates(rows, slice(n_norm_candidates[rows[-1]]))

    def _ranges(
        self, coordinates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the start and end of each interval in its coordinate's sorted index."""
        ranges = np.zeros((2, len(coordinates)), int)
        for coordinate in np.unique(coordinates):
            mask = coordinates == coordinate
            values = self.directions[self._by_coordinate[:, coordinate], coordinate]
            ranges[:, mask] = np.searchsorted(values, [low[mask], high[mask]])
        return ranges


def _feasible_intervals(
    directions: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each unit vector's largest coordinates by magnitude, with their lower and upper
    bounds under the given cosine threshold."""
    top_coords = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(directions, top_coords, axis=1), -1, 1)
    )
    max_angles = np.arccos(np.clip(cosines, -1, 1))[:, None]
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
    return top_coords, low, np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE


def _select_top_hits(
    scores: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Hits:
    id_order = np.argsort(ids)
    scores, ids = scores[:, id_order], ids[id_order]
    selected = scores >= thresholds[:, None]
    if len(ids) > k:
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        above_kth = scores > kth_score
        tied = scores == kth_score
        n_remaining = k - above_kth.sum(axis=1, keepdims=True)
        selected &= above_kth | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= n_remaining
        )
    row_idx, col_idx = np.nonzero(selected)
    return Hits(rows[row_idx], ids[col_idx], scores[row_idx, col_idx])
