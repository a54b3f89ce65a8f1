"""Fit k-means models from scratch with Spark ML, preparing the vectors once for all fits."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import InputError, ModelError, TooLargeError
from flowsieve.frames import (
    cached,
    run_concurrently,
    max_concurrent_fits,
    create_local_df,
)
from flowsieve.functions.blocks import WEIGHT_COL
from flowsieve.functions.distances import COSINE, directions, squared_norms
from flowsieve.functions.moments import sizes_and_costs, vector_sums
from flowsieve.models import MAX_MODEL_ENTRIES, ClusterModel, KMeansSettings
from flowsieve.operators.points import FEATURES, Points, get_default_partition_count

# k-means|| samples its candidates in two steps by default. If a few extreme outliers dominate
# the cost, two steps can yield fewer than k candidates; the fit is then retried with more steps.
_RETRY_INIT_STEPS = 8
_BLOCK_ROWS = 1024


def _fit_spark_kmeans(
    vectors: DataFrame, settings: KMeansSettings, max_iter: int
) -> np.ndarray:
    """Return Spark ML's centres after initialization and at most ``max_iter`` iterations."""
    estimator = KMeans(
        k=settings.k,
        distanceMeasure=settings.distance_measure,
        maxIter=max_iter,
        tol=settings.tol,
        seed=settings.seed,
        initMode=settings.init_mode,
        initSteps=settings.init_steps,
        solver=settings.solver,
        weightCol=WEIGHT_COL,
    )
    return np.array(estimator.fit(vectors).clusterCenters())


def _needs_more_init_steps(centres: np.ndarray, settings: KMeansSettings) -> bool:
    has_too_few_centres = len(np.unique(centres, axis=0)) < settings.k
    return has_too_few_centres and settings.init_steps < _RETRY_INIT_STEPS


def _fit_centres(
    vectors: DataFrame, settings: KMeansSettings
) -> tuple[np.ndarray, KMeansSettings]:
    """Return the fitted centres and effective settings, retrying with more init steps if needed."""
    centres = _fit_spark_kmeans(vectors, settings, settings.max_iter)
    if _needs_more_init_steps(centres, settings):
        return _fit_centres(vectors, replace(settings, init_steps=_RETRY_INIT_STEPS))
    return (
        directions(centres) if settings.distance_measure == COSINE else centres
    ), settings


def _iterate_models(
    initial_models: list[ClusterModel], total: Callable
) -> dict[str, ClusterModel]:
    """Run Lloyd's algorithm as Spark ML would, sharing one pass per iteration across all models."""
    models = {
        model.name: replace(model, centres=model.grouping.centres)
        for model in initial_models
    }
    unconverged, n_iter = list(models), 0
    while active := [
        name for name in unconverged if n_iter < models[name].settings.max_iter
    ]:
        assigners, unconverged, n_iter = (
            [models[name].grouping for name in active],
            [],
            n_iter + 1,
        )
        end_offsets = np.cumsum([assigner.n_clusters for assigner in assigners])
        all_sums = total(partial(vector_sums, groupings=assigners)).reshape(
            end_offsets[-1], -1
        )
        for name, previous, sums in zip(
            active, assigners, np.split(all_sums, end_offsets[:-1])
        ):
            centres = np.divide(
                sums[:, 1:], sums[:, :1], previous.centres.copy(), where=sums[:, :1] > 0
            )
            is_cosine = previous.measure == COSINE
            tol = models[name].settings.tol
            centres = directions(centres) if is_cosine else centres
            models[name] = replace(models[name], centres=centres)
            if squared_norms(centres - previous.centres).max() > (
                2 * tol if is_cosine else tol**2
            ):
                unconverged.append(name)
    return models


def fit_models(
    points: Points,
    settings: Mapping[str, KMeansSettings],
    parallelism: int = 4,
    on_fitted: Callable[[ClusterModel], None] | None = None,
) -> list[ClusterModel]:
    """Fit one model per ``settings`` entry on shared cached vectors, up to ``parallelism`` at once.

    Duplicate rows are collapsed into one weighted row, and row order depends only on the data.
    Zero vectors are skipped under cosine distance, which is undefined for them. ``on_fitted`` is
    called with each model as soon as it is fitted, for example to save it.
    """
    if not settings:
        return []

    def fit_model(
        name: str, train_df: DataFrame, config: KMeansSettings
    ) -> ClusterModel:
        centres, effective_config = _fit_centres(train_df, config)
        model = ClusterModel(name, effective_config, points.preprocessing, centres)
        if on_fitted:
            on_fitted(model)
        return model

    with _prepare_fit_context(points, settings, parallelism) as (_, run_fits):
        return run_fits(fit_model, settings)


def fit_models_with_cost(
    points: Points, settings: Mapping[str, KMeansSettings], parallelism: int = 4
) -> list[tuple[ClusterModel, int, float]]:
    """Fit the same models as :func:`fit_models`, returning each with its row count and total cost.

    Spark ML initializes each model. After that, all models share each pass over the vectors.
    """
    if not settings:
        return []

    def init_model(
        name: str, train_df: DataFrame, config: KMeansSettings
    ) -> ClusterModel:
        return ClusterModel(
            name, config, points.preprocessing, _fit_spark_kmeans(train_df, config, 0)
        )

    with (
        _prepare_fit_context(points, settings, parallelism) as (vectors, run_fits),
        points.sums_over(vectors, _BLOCK_ROWS) as sum_blocks,
    ):
        models, pending = {}, settings
        while pending:
            models |= _iterate_models(run_fits(init_model, pending), sum_blocks)
            pending = {
                name: replace(model.settings, init_steps=_RETRY_INIT_STEPS)
                for name, model in models.items()
                if _needs_more_init_steps(model.centres, model.settings)
            }
        assigners = [model.grouping for model in models.values()]
        compute_metrics = partial(
            sizes_and_costs, groupings=assigners, nonzero_only=points.nonzero_only
        )
        totals = sum_blocks(compute_metrics).reshape(-1, 2).tolist()
    return [
        (model, int(n_rows), cost)
        for model, (n_rows, cost) in zip(models.values(), totals)
    ]


@contextmanager
def _prepare_fit_context(
    points: Points, settings: Mapping[str, KMeansSettings], parallelism: int
) -> Iterator[tuple[DataFrame, Callable]]:
    """Yield the cached weighted vectors and a function that runs one fit per settings entry."""
    spark = points.frame.sparkSession
    width = points.preprocessing.width
    if max(config.k for config in settings.values()) * width > MAX_MODEL_ENTRIES:
        raise TooLargeError(f"k is too large for vectors of {width:,} slots.")

    partition_counts = {config.n_partitions for config in settings.values()}
    if len(partition_counts) > 1:
        raise ModelError("Models that are fitted together must agree on n_partitions.")
    n_partitions = partition_counts.pop() or get_default_partition_count(points.count())

    # Spark ML caches its own deserialized copy in memory, so persist the shared one to disk only.
    with cached(
        points.counted(n_partitions).vectors(), StorageLevel.DISK_ONLY
    ) as vectors:
        is_nonzero = F.size(F.unwrap_udt(FEATURES)["indices"]) > 0
        n_rows, n_nonzero = vectors.agg(F.count("*"), F.count_if(is_nonzero)).first()

        def run_fit(
            fit_fn: Callable, name: str, config: KMeansSettings
        ) -> ClusterModel:
            is_cosine = config.distance_measure == COSINE
            if not (n_nonzero if is_cosine else n_rows):
                raise InputError(
                    f"There are no rows to fit {config.distance_measure} k-means on."
                )
            # Given a view rather than the cached DataFrame itself, Spark ML keeps the rows
            # deserialized between iterations, which more than halves the runtime of a large fit.
            train_df = vectors.where(is_nonzero if is_cosine else F.lit(True))
            return fit_fn(name, train_df, replace(config, n_partitions=n_partitions))

        def run_fits(
            fit_fn: Callable, configs: Mapping[str, KMeansSettings]
        ) -> list[ClusterModel]:
            tasks = [
                partial(run_fit, fit_fn, name, config)
                for name, config in configs.items()
            ]
            return run_concurrently(
                spark, tasks, max_concurrent_fits(spark, n_rows, parallelism)
            )

        yield vectors, run_fits


def fit_kmeans(
    points: Points, settings: KMeansSettings, name: str | None = None
) -> ClusterModel:
    """Fit a single model, named after its k by default."""
    return fit_models(points, {name or str(settings.k): settings})[0]


def build_centres_table(spark: SparkSession, model: ClusterModel) -> DataFrame:
    """Build a table with the ``cluster_no`` and ``centre`` of each cluster."""
    return create_local_df(
        spark, enumerate(model.centres), "cluster_no bigint, centre array<double>"
    )


def join_all_centres(
    per_cluster_df: DataFrame, model: ClusterModel, **defaults
) -> DataFrame:
    """Left-join all centres to a table on ``cluster_no``, filling nulls from ``defaults``."""
    centres_df = build_centres_table(per_cluster_df.sparkSession, model)
    return centres_df.join(per_cluster_df, "cluster_no", "left").fillna(defaults)


def describe_models(spark: SparkSession, models: list[ClusterModel]) -> DataFrame:
    """Return each model's settings, including defaults, and its actual centre and slot counts."""
    rows = [
        (
            model.name,
            model.settings.k,
            model.settings.distance_measure,
            model.settings.max_iter,
            model.settings.tol,
            model.settings.seed,
            model.settings.init_mode,
            model.settings.init_steps,
            model.settings.n_partitions,
            model.settings.solver,
            len(model.centres),
            len(np.unique(model.centres, axis=0)),
            model.preprocessing.width,
            sum(slot.category is None for slot in model.preprocessing.slots),
            sum(slot.std_dev == 0 for slot in model.preprocessing.slots),
        )
        for model in models
    ]
    schema = (
        "model_name string, k int, distance_measure string, max_iter int, tol double, "
        "seed bigint, init_mode string, init_steps int, n_partitions int, solver string, "
        "n_centres bigint, n_distinct_centres bigint, "
        "n_slots bigint, n_numeric_slots bigint, n_constant_slots bigint"
    )
    return create_local_df(spark, rows, schema)
