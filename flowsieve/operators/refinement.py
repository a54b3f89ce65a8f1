"""Warm-start k-means from given centres, which Spark ML's DataFrame estimator does not support."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from flowsieve.errors import TooLargeError
from flowsieve.frames import create_local_df
from flowsieve.functions.blocks import TARGET_COL
from flowsieve.functions.distances import EUCLIDEAN, directions
from flowsieve.functions.moments import Moments, centre_sums
from flowsieve.models import MAX_MODEL_ENTRIES, ClusterModel
from flowsieve.operators.assignment import check_encoding
from flowsieve.operators.moments import compute_cluster_moments
from flowsieve.operators.points import Points

_BLOCK_ROWS = 1000


class CentreUpdate(NamedTuple):
    """Per-centre results of one k-means update step.

    ``sizes`` and ``costs`` are the count and cost of the rows assigned to each centre, ``targets``
    the updated centres (cluster means) and ``shifts`` the distance each centre moves. An empty
    cluster keeps its centre.
    """

    sizes: np.ndarray
    costs: np.ndarray
    targets: np.ndarray
    shifts: np.ndarray


class IterationState(NamedTuple):
    """A model with its iteration count and convergence flag."""

    model: ClusterModel
    n_iterations: int = 0
    settled: bool = False

    @property
    def finished(self) -> bool:
        """Whether the model has converged or reached ``max_iter``."""
        return self.settled or self.n_iterations >= self.model.settings.max_iter


def _compute_update_from_moments(
    model: ClusterModel, cluster_moments: Mapping[int, Moments]
) -> CentreUpdate:
    centres = model.grouping.centres
    sizes = np.zeros(len(centres), "i8")
    costs = np.zeros(len(centres))
    new_centres = centres.copy()
    for i, moments in cluster_moments.items():
        sizes[i], costs[i], new_centres[i] = (
            moments.n_rows,
            moments.cost(centres[i]),
            moments.mean,
        )
    return _build_centre_update(model, sizes, costs, new_centres)


def _build_centre_update(
    model: ClusterModel, sizes: np.ndarray, costs: np.ndarray, new_centres: np.ndarray
) -> CentreUpdate:
    centres = model.grouping.centres
    if model.settings.distance_measure != EUCLIDEAN:
        costs = costs / 2
        new_centres = directions(new_centres)
    return CentreUpdate(
        sizes, costs, new_centres, np.linalg.norm(new_centres - centres, axis=1)
    )


def _compute_condensed_updates(
    points: Points, models: Sequence[ClusterModel]
) -> Iterator[CentreUpdate]:
    groupings = [model.grouping for model in models]
    offset = 0
    shape = (
        sum(grouping.n_clusters for grouping in groupings),
        2 + points.preprocessing.width,
    )
    if shape[0] * shape[1] > MAX_MODEL_ENTRIES:
        raise TooLargeError(
            f"The means of {shape[0]:,} clusters do not fit into memory."
        )
    totals = points.narrow_sum(partial(centre_sums, groupings=groupings), _BLOCK_ROWS)
    totals = np.zeros(shape) if totals is None else totals.reshape(shape)
    for model, grouping in zip(models, groupings):
        model_totals = totals[offset : offset + grouping.n_clusters]
        offset = offset + grouping.n_clusters
        means = np.divide(
            model_totals[:, 2:],
            model_totals[:, :1],
            out=grouping.centres.copy(),
            where=model_totals[:, :1] > 0,
        )
        yield _build_centre_update(
            model, model_totals[:, 0].astype("i8"), model_totals[:, 1], means
        )


def compute_centre_updates(
    points: Points, models: Sequence[ClusterModel]
) -> list[CentreUpdate]:
    """Assign points to clusters for all models in a single pass and aggregate them per centre."""
    check_encoding(points, models)
    if models and TARGET_COL in points.carried:
        return list(_compute_condensed_updates(points, models))
    measures = [model.settings.distance_measure for model in models]
    groupings = {str(i): model.grouping for i, model in enumerate(models)}
    moments = compute_cluster_moments(points, groupings, sorted(set(measures)))
    return [
        _compute_update_from_moments(model, moments[str(i), measures[i], None])
        for i, model in enumerate(models)
    ]


def update_centres_once(points: Points, model: ClusterModel) -> DataFrame:
    """Run one iteration and return each cluster's size, new centre, shift and pre-update cost."""
    (update,) = compute_centre_updates(points, [model])
    rows = zip(
        range(len(update.sizes)),
        update.sizes,
        update.targets,
        update.shifts,
        update.costs,
    )
    schema = (
        "cluster_no bigint, n_rows bigint, new_centre array<double>, "
        "shift double, cost_before double"
    )
    return create_local_df(points.frame.sparkSession, rows, schema)


def run_lloyd_iterations(
    points: Points, initial_states: Sequence[IterationState]
) -> Iterator[list[IterationState]]:
    """Run Lloyd's algorithm until all models finish, yielding their states after each iteration.

    All models share one pass per iteration. Each pass reads ``points`` directly, so the lineage
    does not grow. Use packed points, or condensed points when there are many centres.
    """
    states = list(initial_states)
    while active_indices := [i for i, state in enumerate(states) if not state.finished]:
        updates = compute_centre_updates(
            points, [states[i].model for i in active_indices]
        )
        for i, update in zip(active_indices, updates):
            model, n_iterations, _ = states[i]
            converged = bool(update.shifts.max() <= model.settings.tol)
            states[i] = IterationState(
                replace(model, centres=update.targets), n_iterations + 1, converged
            )
        yield list(states)
