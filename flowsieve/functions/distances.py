"""Distance computations and cluster assignment strategies for blocks of vectors.

Computing all row-to-centre distances is a matrix multiplication, which Spark SQL lacks. Like
:mod:`flowsieve.functions.blocks`, this module runs inside tasks and is pickled by value with them.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from flowsieve.functions.blocks import VectorBlock

EUCLIDEAN = "euclidean"
COSINE = "cosine"
NO_CLUSTER = -1

# Relative error tolerances for distances computed by matrix product and by element-wise summation.
_DOT_PRODUCT_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-13


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, leaving all-zero rows unchanged.

    The squared Euclidean distance between unit vectors is twice their cosine distance, so the
    same code supports both measures.
    """
    norms = np.sqrt(squared_norms(vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def squared_distances(
    vectors: np.ndarray, centres: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return each row's squared distance to its assigned centre, summed element-wise."""
    diffs = centres[clusters]
    diffs -= vectors
    return squared_norms(diffs)


def find_nearest_centres(
    vectors: np.ndarray,
    centres: np.ndarray,
    penalties: np.ndarray | None = None,
    barred: np.ndarray | None = None,
) -> np.ndarray:
    """Return, for each row, the index of the centre minimising squared distance plus penalty.

    Centres are ranked with a matrix product. Its rounding error depends on a row's position in
    the block, so near-ties are recomputed element-wise to give identical rows identical results.
    Ties go to the lowest index. ``barred`` specifies one excluded centre per row.
    """
    penalties = np.zeros(len(centres)) if penalties is None else penalties
    rows = np.arange(len(vectors))
    offsets = squared_norms(centres) + penalties
    approx_costs = vectors @ (-2 * centres.T)
    approx_costs += offsets
    if barred is not None:
        approx_costs[rows, barred] = np.inf
    nearest = approx_costs.argmin(axis=1)

    tolerances = _DOT_PRODUCT_TOLERANCE * (squared_norms(vectors) + offsets[nearest])
    candidates = approx_costs <= (approx_costs[rows, nearest] + tolerances)[:, None]
    candidates[rows, nearest] = False
    ambiguous_rows = np.flatnonzero(candidates.any(axis=1))
    if len(ambiguous_rows):
        candidates[ambiguous_rows, nearest[ambiguous_rows]] = True
        candidates = candidates[ambiguous_rows]
        exact_costs = np.full(candidates.shape, np.inf)
        for centre in np.flatnonzero(candidates.any(axis=0)):
            diffs = vectors[ambiguous_rows[candidates[:, centre]]] - centres[centre]
            exact_costs[candidates[:, centre], centre] = (
                squared_norms(diffs) + penalties[centre]
            )
        tied = exact_costs <= exact_costs.min(axis=1, keepdims=True) * (
            1 + _ROUNDING_TOLERANCE
        )
        nearest[ambiguous_rows] = tied.argmax(axis=1)
    return nearest


def normalize_for_measure(block: VectorBlock, measure: str) -> VectorBlock:
    """Normalize vectors and mask zero rows for cosine distance. No-op for Euclidean distance."""
    if measure == EUCLIDEAN:
        return block
    is_valid = block.complete & block.vectors.any(axis=1)
    return VectorBlock(block.columns, directions(block.vectors), is_valid)


class NearestCentreAssigner:
    """Assigns each row to its nearest centre."""

    def __init__(self, centres: np.ndarray, measure: str = EUCLIDEAN):
        self.centres = centres if measure == EUCLIDEAN else directions(centres)
        self.measure = measure
        self.n_clusters = len(centres)

    def clusters(self, block: VectorBlock) -> np.ndarray:
        """Return each row's cluster index, or ``NO_CLUSTER`` if it has no valid vector."""
        _, vectors, is_valid = normalize_for_measure(block, self.measure)
        return np.where(
            is_valid, find_nearest_centres(vectors, self.centres), NO_CLUSTER
        )

    def memberships(
        self, slots: np.ndarray, entries: np.ndarray, sq_norms: np.ndarray | float
    ) -> np.ndarray:
        """Return a boolean matrix marking the nearest centre for each column of ``entries``.

        The columns are vectors already normalized for the distance measure and restricted to
        ``slots``, with squared norms ``sq_norms``. Assignments match :func:`find_nearest_centres`.
        """
        centres = self.centres.take(slots, axis=1)
        approx_costs = (-2 * centres) @ entries
        approx_costs += squared_norms(self.centres)[:, None]
        min_costs = approx_costs.min(axis=0)
        # The nearest centre's squared norm is at most 2 * min_costs + 4 * sq_norms.
        is_nearest = approx_costs <= min_costs + _DOT_PRODUCT_TOLERANCE * (
            2 * min_costs + 5 * sq_norms
        )
        if np.count_nonzero(is_nearest) != len(min_costs):
            ambiguous_cols = np.flatnonzero(is_nearest.sum(axis=0) != 1)
            inactive_sq_norms = squared_norms(np.delete(self.centres, slots, axis=1))
            nearest = find_nearest_centres(
                entries.T[ambiguous_cols], centres, inactive_sq_norms
            )
            is_nearest[:, ambiguous_cols] = (
                nearest == np.arange(self.n_clusters)[:, None]
            )
        return is_nearest

    def costs(self, block: VectorBlock, clusters: np.ndarray) -> np.ndarray:
        """Return each row's k-means cost: squared Euclidean or cosine distance to its centre."""
        sq_dists = squared_distances(
            normalize_for_measure(block, self.measure).vectors, self.centres, clusters
        )
        return sq_dists if self.measure == EUCLIDEAN else sq_dists / 2


class TreeAssigner:
    """Assigns each row to a leaf of a tree by descending to the nearest child at each level.

    The root is node 0, and a node's index is always greater than its parent's.
    """

    def __init__(self, centres: np.ndarray, parents: list[int | None]):
        self.centres = centres
        self.parents = parents
        self.n_clusters = len(centres)

    def path_to(self, node: int | None) -> list[int]:
        """Return the path from the root to ``node``."""
        return [] if node is None else [*self.path_to(self.parents[node]), node]

    def clusters(self, block: VectorBlock) -> np.ndarray:
        """Return each row's leaf node, or ``NO_CLUSTER`` for incomplete rows."""
        nodes = np.where(block.complete, 0, NO_CLUSTER)
        for parent in sorted(set(self.parents[1:])):
            children = np.flatnonzero(np.equal(self.parents, parent))
            mask = nodes == parent
            nodes[mask] = children[
                find_nearest_centres(block.vectors[mask], self.centres[children])
            ]
        return nodes


class ColumnAssigner:
    """Assigns clusters from a column of indices in ``[0, n_clusters)``, such as a class index."""

    def __init__(self, column: str, n_clusters: int):
        self.column = column
        self.n_clusters = n_clusters

    def clusters(self, block: VectorBlock) -> np.ndarray:
        """Return each row's cluster index, or ``NO_CLUSTER`` for incomplete rows and nulls."""
        assignments = (
            block.columns[self.column].fill_null(NO_CLUSTER).to_numpy().astype("i8")
        )
        return np.where(block.complete, assignments, NO_CLUSTER)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
