"""Mergeable summary statistics for groups of vectors, and silhouette scores computed from them.

Like :mod:`flowsieve.functions.blocks`, this module runs on executors and is pickled by value.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from flowsieve.functions.blocks import VectorBlock, CompactBlock
from flowsieve.functions.distances import (
    EUCLIDEAN,
    NO_CLUSTER,
    NearestCentreAssigner,
    directions,
    find_nearest_centres,
    squared_distances,
    squared_norms,
)

KEY_COLUMNS = ["name", "measure", "scope", "cluster_no"]
MOMENTS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "measure": pa.string(),
        "scope": pa.string(),
        "cluster_no": pa.int64(),
        "n_rows": pa.int64(),
        "mean": pa.binary(),
        "scatter": pa.float64(),
    }
)

_ROUNDING_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """The row count, mean and sum of squared distances to the mean of a group of vectors."""

    n_rows: int
    mean: np.ndarray
    scatter: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute moments relative to the first row, so identical rows have exactly 0 scatter."""
        deltas = vectors - vectors[0]
        mean_delta = deltas.sum(axis=0) / len(deltas)
        scatter = np.vdot(deltas, deltas) - len(deltas) * (mean_delta @ mean_delta)
        return cls(len(deltas), vectors[0] + mean_delta, max(float(scatter), 0.0))

    def joined(self, other: "Moments") -> "Moments":
        """Merge the moments of two groups (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weight = other.n_rows / n_rows
        scatter = (
            self.scatter + other.scatter + float(delta @ delta) * self.n_rows * weight
        )
        return Moments(n_rows, self.mean + delta * weight, scatter)

    def cost(self, centre: np.ndarray) -> float:
        """Return the sum of squared distances from the group's rows to ``centre``."""
        delta = self.mean - centre
        return self.scatter + self.n_rows * float(delta @ delta)


def merge_moments_by_key(
    keyed_moments: Iterable[tuple[tuple, Moments]],
) -> dict[tuple, Moments]:
    """Merge moments by key, keeping only one running aggregate per key in memory."""
    totals: dict[tuple, Moments] = {}
    for key, moments in keyed_moments:
        totals[key] = totals[key].joined(moments) if key in totals else moments
    return totals


def to_batch(totals: Mapping[tuple, Moments]) -> pa.RecordBatch:
    """Serialize keyed moments to a record batch with ``MOMENTS_SCHEMA``."""
    rows = [(*key, m.n_rows, m.mean.tobytes(), m.scatter) for key, m in totals.items()]
    records = [dict(zip(MOMENTS_SCHEMA.names, row)) for row in rows]
    return pa.RecordBatch.from_pylist(records, MOMENTS_SCHEMA)


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, Moments]]:
    """Deserialize batches created by :func:`to_batch` into (key, moments) pairs."""
    for batch in batches:
        for *key, n_rows, mean, scatter in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            yield tuple(key), Moments(n_rows, np.frombuffer(mean), scatter)


def get_scope_masks(
    block: VectorBlock, column: str | None
) -> list[tuple[str | None, np.ndarray]]:
    """Return (value, row mask) for each distinct value of a string column.

    If ``column`` is None, return a single mask that selects all rows.
    """
    if column is None:
        return [(None, np.ones(len(block.vectors), bool))]
    encoded = block.columns[column].dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    return [
        (value, codes == code)
        for code, value in enumerate(encoded.dictionary.to_pylist())
    ]


def iter_cluster_indices(
    clusters: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group the rows selected by ``mask`` into (cluster number, row indices) pairs."""
    rows = np.flatnonzero(mask)
    rows = rows[np.argsort(clusters[rows], kind="stable")]
    cluster_nos, starts = np.unique(clusters[rows], return_index=True)
    return zip(cluster_nos.tolist(), np.split(rows, starts[1:]))


def sizes_and_costs(
    block: CompactBlock,
    groupings: Iterable[NearestCentreAssigner],
    nonzero_only: bool = False,
) -> np.ndarray:
    """Return one row per grouping with the total weight and cost of rows assigned to a cluster."""
    if nonzero_only:
        block = block._replace(weights=block.weights * block.entries.any(axis=0))
    sums = []
    for assigner in groupings:
        size, squared_error = centre_sums(block, [assigner])[:, :2].sum(axis=0)
        sums.append(
            (
                size,
                squared_error if assigner.measure == EUCLIDEAN else squared_error / 2,
            )
        )
    return np.array(sums)


def vector_sums(
    block: CompactBlock, groupings: Iterable[NearestCentreAssigner]
) -> np.ndarray:
    """Compute :func:`centre_sums` without the squared distances, which dominate its runtime."""
    raw_sq_norms = squared_norms(block.entries.T)
    results = []
    for assigner in groupings:
        entries = block.entries
        weights = block.weights
        sq_norms = raw_sq_norms
        if assigner.measure != EUCLIDEAN:
            entries = directions(entries.T).T
            weights = weights * (raw_sq_norms > 0)
            sq_norms = 1.0
        memberships = assigner.memberships(block.slots, entries, sq_norms)
        nonempty = np.flatnonzero(memberships.any(axis=1))
        member_weights = memberships[nonempty] * weights
        sums = np.zeros((assigner.n_clusters, 1 + assigner.centres.shape[1]))
        sums[nonempty, 0] = member_weights.sum(axis=1)
        sums[nonempty[:, None], 1 + block.slots] = member_weights @ entries.T
        results.append(sums)
    return np.concatenate(results)


def centre_sums(
    block: CompactBlock, groupings: Iterable[NearestCentreAssigner]
) -> np.ndarray:
    """Aggregate vectors by nearest centre. Return one row per centre, in grouping order, with the
    weighted row count, sum of squared distances and vector sum."""
    raw_vectors = np.ascontiguousarray(block.entries.T)
    results = []
    for assigner in groupings:
        vectors, weights, k = raw_vectors, block.weights, assigner.n_clusters
        if assigner.measure != EUCLIDEAN:
            vectors, weights = directions(raw_vectors), weights * raw_vectors.any(
                axis=1
            )
        centres = assigner.centres.take(block.slots, axis=1)
        omitted_sq_norms = squared_norms(
            np.delete(assigner.centres, block.slots, axis=1)
        )
        clusters = find_nearest_centres(vectors, centres, omitted_sq_norms)
        costs = (
            squared_distances(vectors, centres, clusters) + omitted_sq_norms[clusters]
        )
        sums = np.zeros((k, 2 + assigner.centres.shape[1]))
        sums[:, 0], sums[:, 1] = (
            np.bincount(clusters, x, k) for x in (weights, weights * costs)
        )
        nonempty = np.flatnonzero(sums[:, 0])[:, None]
        sums[nonempty, 2 + block.slots] = (
            np.where(clusters == nonempty, weights, 0) @ vectors
        )
        results.append(sums)
    return np.concatenate(results)


class ClusterSummary:
    """Summary statistics for two or more clusters.

    The mean squared distance from a vector to the rows of a cluster is its squared distance to
    their mean plus their mean scatter, so silhouette scores need no pairwise distances.
    """

    def __init__(self, moments: Mapping[int, Moments]):
        self.cluster_nos = np.array(sorted(moments))
        clusters = [moments[cluster_no] for cluster_no in self.cluster_nos]
        self.sizes = np.array([cluster.n_rows for cluster in clusters])
        self.means = np.array([cluster.mean for cluster in clusters])
        self.spreads = np.array(
            [cluster.scatter / cluster.n_rows for cluster in clusters]
        )

    def silhouettes(
        self, vectors: np.ndarray, clusters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the silhouette score and nearest other cluster for rows in these clusters."""
        own_idx = np.searchsorted(self.cluster_nos, clusters)
        other_idx = find_nearest_centres(
            vectors, self.means, self.spreads, barred=own_idx
        )
        sizes = self.sizes[own_idx]
        intra = squared_distances(vectors, self.means, own_idx) + self.spreads[own_idx]
        intra *= sizes / np.maximum(sizes - 1, 1)
        inter = (
            squared_distances(vectors, self.means, other_idx) + self.spreads[other_idx]
        )
        max_dist = np.maximum(intra, inter)
        is_nonzero = (sizes > 1) & (
            np.abs(inter - intra) > _ROUNDING_TOLERANCE * max_dist
        )
        scores = np.divide(
            inter - intra, max_dist, out=np.zeros(len(own_idx)), where=is_nonzero
        )
        return scores, self.cluster_nos[other_idx]


def block_silhouettes(
    block: VectorBlock,
    clusters: np.ndarray,
    scope_masks: Iterable[tuple[str | None, np.ndarray]],
    summaries: Mapping[str | None, ClusterSummary],
) -> list[pa.Array]:
    """Return each row's cluster, silhouette score and nearest other cluster.

    Rows are scored against the summary for their scope. If there is none, the last two are null.
    """
    assigned = block.complete & (clusters != NO_CLUSTER)
    scores = np.zeros(len(clusters))
    neighbours = np.full(len(clusters), NO_CLUSTER)
    for scope, in_scope in scope_masks:
        if scope in summaries:
            mask = assigned & in_scope
            result = summaries[scope].silhouettes(block.vectors[mask], clusters[mask])
            scores[mask], neighbours[mask] = result
    unscored = neighbours == NO_CLUSTER
    return [
        pa.array(clusters, mask=~assigned),
        pa.array(scores, mask=unscored),
        pa.array(neighbours, mask=unscored),
    ]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
