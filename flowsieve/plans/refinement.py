"""Jobs that warm-start k-means from saved centres."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from flowsieve.frames import create_local_df
from flowsieve.functions.distances import EUCLIDEAN
from flowsieve.models import ClusterModel, KMeansSettings
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import (
    IterationState,
    run_lloyd_iterations,
    compute_centre_updates,
)
from flowsieve.operators.silhouette import mean_silhouettes
from flowsieve.operators.splits import IS_TRAIN, IS_VALIDATION
from flowsieve.sources.model_store import ModelStore

log = logging.getLogger(__name__)


def _resume_from_checkpoint(
    model: ClusterModel, checkpoints: ModelStore, run_id: str
) -> IterationState:
    if checkpoints.note(model.name, "run_id") != run_id:
        return IterationState(model)
    state = IterationState(
        checkpoints.load(model.name), *checkpoints.note(model.name, "progress")
    )
    log.info("Going on with %s after iteration %d", model.name, state.n_iterations)
    return state


def refine_model(
    points: Points, model: ClusterModel, store: ModelStore, name: str | None = None
) -> DataFrame:
    """Refine a model on current data until it converges, and save it under a new name.

    The centres are checkpointed after every iteration. If a run stops before saving its result,
    rerunning it for the same model resumes from the checkpoint. Returns each centre with its
    row count and cost.
    """
    initial_model = replace(model, name=name or f"{model.name}-refined")
    checkpoints = ModelStore(store.spark, f"{store.folder}/_refinements")
    run_no = (store.note(initial_model.name, "refinement_no") or 0) + 1
    model_hash = hashlib.sha256(
        model.centres.tobytes() + repr(model.settings).encode()
    ).hexdigest()
    run_id = f"{run_no}-{model_hash}"

    state = _resume_from_checkpoint(initial_model, checkpoints, run_id)
    with points.packed() as packed:
        for (state,) in run_lloyd_iterations(packed, [state]):
            progress = [state.n_iterations, state.settled]
            checkpoints.save(state.model, run_id=run_id, progress=progress)
        (update,) = compute_centre_updates(packed, [state.model])
    store.save(state.model, refinement_no=run_no, refined_from=model.name)
    return create_local_df(
        store.spark,
        [
            (
                cluster_no,
                centre,
                update.sizes[cluster_no],
                update.costs[cluster_no],
                state.n_iterations,
            )
            for cluster_no, centre in enumerate(state.model.centres)
        ],
        "cluster_no bigint, centre array<double>, n_rows bigint, cost double, n_rounds int",
    )


def compare_iteration_limits(
    points: Points,
    models: Sequence[ClusterModel],
    limits: Sequence[int] = (5, 10, 20),
    tol: float = KMeansSettings.tol,
) -> DataFrame:
    """Compute each model's validation silhouette score at each iteration limit.

    ``points`` must include ``split``. A lower limit only stops the same run earlier, so each model
    is trained once and its centres are snapshotted at every limit. All models share each data pass.
    """
    initial_states = [
        IterationState(
            replace(
                model, settings=replace(model.settings, max_iter=max(limits), tol=tol)
            )
        )
        for model in models
    ]
    snapshots: dict[tuple[str, int], IterationState] = {}
    with points.where(IS_TRAIN).condensed() as training:
        for states in run_lloyd_iterations(training, initial_states):
            for state in states:
                snapshots |= {
                    (state.model.name, n): state
                    for n in limits
                    if state.n_iterations <= n
                }
        stage_models = {
            _format_stage_name(snapshot): replace(
                snapshot.model, name=_format_stage_name(snapshot)
            )
            for snapshot in snapshots.values()
        }
        updates = dict(
            zip(
                stage_models,
                compute_centre_updates(training, list(stage_models.values())),
            )
        )
    with points.where(IS_VALIDATION).carrying().reused() as validation:
        scores = mean_silhouettes(validation, list(stage_models.values()))

    rows = []
    for (name, limit), snapshot in snapshots.items():
        cost = updates[_format_stage_name(snapshot)].costs.sum()
        silhouette = scores[_format_stage_name(snapshot), EUCLIDEAN]
        rows.append((name, limit, snapshot.n_iterations, cost, silhouette))
    schema = "model_name string, max_iter int, n_rounds int, train_cost double, silhouette double"
    trials = create_local_df(points.frame.sparkSession, rows, schema)
    window_spec = "partition by model_name order by round(silhouette, 6) desc nulls last, max_iter"
    return trials.selectExpr("*", f"row_number() over ({window_spec}) = 1 as is_best")


def _format_stage_name(state: IterationState) -> str:
    return f"{state.model.name} after {state.n_iterations}"
