"""Brute-force reference implementations of the library's computations, using rows as dicts."""

import hashlib
import math
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq

from flowsieve.queries.common_sql import (
    CATEGORICAL_FEATURES,
    FEATURE_NAMES,
    NUMERIC_FEATURES,
)

Slots = list[tuple[str, str | None, float]]


def is_complete(row: dict) -> bool:
    return all(
        row[name] is not None and math.isfinite(row[name]) for name in NUMERIC_FEATURES
    )


def label_to_class(label: str | None) -> str | None:
    return (label or "").strip(".") or None


def pattern(row: dict) -> tuple:
    return tuple(
        "NaN" if row[name] != row[name] else row[name] for name in FEATURE_NAMES
    )


def assign_split(conn_id: int, with_validation: bool = False) -> str:
    digest = hashlib.md5(f"{conn_id}:42".encode()).hexdigest()
    if int(digest[:8], 16) % 10 == 9:
        return "test"
    return (
        "validation" if with_validation and int(digest[8:16], 16) % 10 == 9 else "train"
    )


def filter_by_split(
    rows: list[dict], split: str, with_validation: bool = False
) -> list[dict]:
    return [
        row for row in rows if assign_split(row["conn_id"], with_validation) == split
    ]


def sort_by_frequency(values: Iterable[str | None]) -> list[str]:
    counts = Counter(value for value in values if value is not None)
    return sorted(counts, key=lambda value: (-counts[value], value))


def most_frequent(values: Iterable[str]) -> str:
    return [*sort_by_frequency(values), "unknown"][0]


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def _get_slot_values(
    rows: list[dict], feature: str, category: str | None
) -> np.ndarray:
    if category is None and feature not in CATEGORICAL_FEATURES:
        return column(rows, feature)
    return np.array(
        [category is not None and row[feature] == category for row in rows], float
    )


def fit_slots(rows: list[dict]) -> Slots:
    slot_keys = [(name, None) for name in NUMERIC_FEATURES]
    for name in CATEGORICAL_FEATURES:
        slot_keys += [
            (name, category)
            for category in sort_by_frequency(row[name] for row in rows)
        ]
    slot_values = [_get_slot_values(rows, *slot_key) for slot_key in slot_keys]
    return [
        (*slot_key, values.std(ddof=1) if np.ptp(values) else 0.0)
        for slot_key, values in zip(slot_keys, slot_values)
    ]


def vectors(rows: list[dict], slots: Slots) -> np.ndarray:
    return np.column_stack(
        [
            _get_slot_values(rows, feature, category) / (std or math.inf)
            for feature, category, std in slots
        ]
    )


def pairwise_distances(
    points: np.ndarray, others, measure: str = "euclidean"
) -> np.ndarray:
    """Return the squared Euclidean or cosine distance matrix between ``points`` and ``others``."""
    others = np.array(others)
    if measure == "cosine":
        norm_products = np.outer(
            np.linalg.norm(points, axis=1), np.linalg.norm(others, axis=1)
        )
        return 1 - points @ others.T / norm_products
    return np.column_stack([((points - other) ** 2).sum(axis=1) for other in others])


def assign_clusters(
    points: np.ndarray, centres, measure: str = "euclidean"
) -> np.ndarray:
    return pairwise_distances(points, centres, measure).argmin(axis=1)


def costs(points: np.ndarray, centres, measure: str = "euclidean") -> np.ndarray:
    return pairwise_distances(points, centres, measure).min(axis=1)


def scatter(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def update_centres(points: np.ndarray, centres) -> np.ndarray:
    clusters = assign_clusters(points, centres)
    new_centres = np.array(centres)
    for cluster_no in set(clusters):
        new_centres[cluster_no] = points[clusters == cluster_no].mean(axis=0)
    return new_centres


def run_kmeans(
    points: np.ndarray, centres, max_iter: int, tol: float
) -> tuple[np.ndarray, int]:
    for n_iterations in range(1, max_iter + 1):
        centres, prev_centres = update_centres(points, centres), centres
        if np.linalg.norm(centres - prev_centres, axis=1).max() <= tol:
            break
    return centres, n_iterations


def silhouettes(
    points: np.ndarray, clusters: np.ndarray, measure: str = "euclidean"
) -> np.ndarray:
    """Compute each point's silhouette coefficient directly from all pairwise distances."""
    scores = []
    for distances, cluster_no in zip(
        pairwise_distances(points, points, measure), clusters
    ):
        sums, sizes = np.bincount(clusters, distances), np.bincount(clusters)
        intra_dist = sums[cluster_no] / max(sizes[cluster_no] - 1, 1)
        inter_dist = min(
            sums[other] / sizes[other]
            for other in sizes.nonzero()[0]
            if other != cluster_no
        )
        is_defined = sizes[cluster_no] > 1 and max(intra_dist, inter_dist) > 0
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if is_defined
            else 0.0
        )
    return np.array(scores)


def mean_silhouette(
    points: np.ndarray, centres, measure: str = "euclidean"
) -> float | None:
    """Return the mean squared-Euclidean silhouette score, assigning clusters by ``measure``."""
    points = points[points.any(axis=1)] if measure == "cosine" else points
    clusters = assign_clusters(points, centres, measure)
    return silhouettes(points, clusters).mean() if len(set(clusters)) > 1 else None


def auc(attack_scores: np.ndarray, normal_scores: np.ndarray) -> float:
    return (np.sign(np.subtract.outer(attack_scores, normal_scores)).mean() + 1) / 2


class TrafficDataset:
    """Traffic tables loaded into memory from a folder, with connections sorted by ID."""

    def __init__(self, folder: str):
        def read_sorted(name: str, *sort_cols: str) -> list[dict]:
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            return sorted(rows, key=lambda row: [row[name] for name in sort_cols])

        history = read_sorted("connections", "conn_id")
        self.history = [
            row | {"class_name": label_to_class(row["label"])} for row in history
        ]
        self.classed = [row for row in self.history if row["class_name"]]
        self.complete = list(filter(is_complete, self.history))
        self.examples = list(filter(is_complete, self.classed))
        live_by_id = {
            row["conn_id"]: row for row in read_sorted("live_connections", "conn_id")
        }
        self.complete_live = list(filter(is_complete, live_by_id.values()))
        self.reviewed = {
            row["conn_id"]: label_to_class(row["label"])
            for row in read_sorted("label_reviews", "reviewed_at", "review_id")
            if label_to_class(row["label"])
        }
        slots = read_sorted("model_slots", "slot")
        self.slots = [
            (row["feature"], row["category"], row["std_dev"]) for row in slots
        ]
        self.settings = {row["model_name"]: row for row in read_sorted("saved_models")}
        centres = read_sorted("model_centres", "cluster_no")
        self.centres = {
            name: np.array(
                [row["centre"] for row in centres if row["model_name"] == name]
            )
            for name in self.settings
        }
