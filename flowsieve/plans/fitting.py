"""Single-model k-means jobs: random restarts, fitting on a sample and fitting for evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from flowsieve.frames import (
    aggregate,
    cached,
    materialize,
    create_local_df,
    estimate_num_partitions,
)
from flowsieve.functions.distances import COSINE
from flowsieve.functions.draws import uniform
from flowsieve.functions.labels import parse_class_name
from flowsieve.functions.sql import quoted
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, KMeansSettings
from flowsieve.operators.assignment import assign_to_clusters
from flowsieve.operators.classifier import CLUSTER_NAMES
from flowsieve.operators.features import fit_and_count, fit_preprocessing
from flowsieve.operators.kmeans import (
    describe_models,
    fit_models_with_cost,
    fit_kmeans,
    join_all_centres,
)
from flowsieve.operators.labels import (
    class_dictionary,
    filter_reviewed_rows,
    with_reviewed_class,
)
from flowsieve.operators.points import Points
from flowsieve.operators.profiles import (
    build_contingency_table,
    label_clusters_by_majority,
)
from flowsieve.operators.refinement import compute_centre_updates
from flowsieve.operators.splits import IS_TRAIN
from flowsieve.sources.model_store import ModelStore

log = logging.getLogger(__name__)


def fit_and_save(
    examples_df: DataFrame,
    layout: FeatureLayout,
    settings: KMeansSettings,
    store: ModelStore,
) -> ClusterModel:
    """Fit on the training split and save the model under its k with class dictionary and recipe."""
    train_df = examples_df.where(IS_TRAIN)
    model = fit_kmeans(
        Points.of(train_df, fit_preprocessing(train_df, layout)), settings
    )
    store.save(model, {"class_dictionary": class_dictionary(examples_df)})
    store.save_recipe(layout)
    return model


def refit_from_saved_settings(
    rows: DataFrame, store: ModelStore, name: str, new_name: str
) -> ClusterModel:
    """Refit on complete rows using a saved model's settings and preprocessing.

    The same rows produce the same centres, regardless of row order, file layout or core count.
    """
    saved_model = store.load(name)
    model = fit_kmeans(
        Points.of(rows, saved_model.preprocessing), saved_model.settings, new_name
    )
    store.save(model)
    return model


def describe_fit(points: Points, model: ClusterModel) -> DataFrame:
    """Return a one-row summary of a model's settings, centres, ``n_rows`` and ``cost``."""
    spark, (update,) = points.frame.sparkSession, compute_centre_updates(
        points, [model]
    )
    summary_df = create_local_df(
        spark,
        [(model.name, update.sizes.sum(), list(model.centres), update.costs.sum())],
        "model_name string, n_rows bigint, centres array<array<double>>, cost double",
    )
    return describe_models(spark, [model]).join(summary_df, "model_name")


def fit_cosine_kmeans(points: Points, k: int = 23) -> DataFrame:
    """Fit cosine k-means and return each unit-length centre with its row count and cost.

    Zero vectors have no direction, so they are excluded and their count is logged.
    """
    with points.carrying().reused() as points:
        model = fit_kmeans(points, KMeansSettings(k, COSINE))
        aggs = {"n_rows": "count(*)", "cost": "sum(cost)"}
        cluster_stats_df = materialize(
            aggregate(assign_to_clusters(points, model), ["cluster_no"], **aggs)
        )
    zero_vector_stats = cluster_stats_df.where("cluster_no is null").first()
    log.info(
        "Left out %d all-zero vectors",
        zero_vector_stats.n_rows if zero_vector_stats else 0,
    )
    return join_all_centres(cluster_stats_df, model, n_rows=0, cost=0.0)


def fit_with_restarts(
    points: Points,
    seeds: Sequence[int],
    store: ModelStore,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit once per seed to avoid poor local optima, and save the lowest-cost model under its k."""
    settings_by_name = {
        f"seed-{seed}": replace(settings, seed=seed) for seed in sorted(seeds)
    }
    with points.carrying().reused() as points:
        fits = fit_models_with_cost(
            points, settings_by_name, parallelism=len(settings_by_name)
        )
    best_model, _, _ = min(fits, key=lambda fit: fit[2])
    store.save(replace(best_model, name=str(settings.k)))
    return create_local_df(
        store.spark,
        [
            (
                model.settings.seed,
                n_rows,
                list(model.centres),
                cost,
                model is best_model,
            )
            for model, n_rows, cost in fits
        ],
        "seed int, n_rows bigint, centres array<array<double>>, cost double, is_best boolean",
    )


def fit_on_sample(
    points: Points, share: float = 0.1, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Fit on a random sample, then evaluate on all points. The points must include ``conn_id``."""
    is_sampled = uniform("conn_id", "sample", settings.seed) < share
    flagged_points = points.with_column("is_sampled", is_sampled).carrying("is_sampled")
    model = fit_kmeans(flagged_points.where("is_sampled"), settings)
    cluster_stats_df = aggregate(
        assign_to_clusters(flagged_points, model),
        ["cluster_no"],
        n_sampled="count_if(is_sampled)",
        n_rows="count(*)",
        cost="sum(cost)",
    )
    return join_all_centres(cluster_stats_df, model, n_sampled=0, n_rows=0, cost=0.0)


def retrain(
    history_df: DataFrame,
    live: DataFrame,
    reviews_df: DataFrame,
    store: ModelStore,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Refit on historical and reviewed live traffic, and replace the model saved under its k.

    Preprocessing, centres and ``cluster_names`` are saved atomically, so readers see either the
    old model or the complete new one. Fitting needs no labels, so the labelled history is joined
    to the reviews only after it is reduced to ids and clusters; its features are never shuffled.
    """
    layout = FeatureLayout.of(history_df)
    columns = ["conn_id", *map(quoted, layout.names)]
    is_complete = layout.is_complete()
    valid_history_df = history_df.where(is_complete).withColumn(
        "class_name", parse_class_name()
    )
    valid_history_df = valid_history_df.selectExpr(
        *columns, "class_name", "false as is_live"
    )
    valid_live_df = live.where(is_complete).selectExpr(*columns, "true as is_live")
    unlabelled_df = valid_history_df.where("class_name is null").unionByName(
        valid_live_df, allowMissingColumns=True
    )
    # Coalesce because caching keeps even tiny shuffle partitions, adding overhead to every pass.
    reviewed_df = filter_reviewed_rows(unlabelled_df, reviews_df).coalesce(
        estimate_num_partitions(unlabelled_df)
    )
    with cached(reviewed_df) as newly_labelled_df:
        train_df = valid_history_df.where("class_name is not null").unionByName(
            newly_labelled_df
        )
        preprocessing, n_rows = fit_and_count(train_df, layout)
        points = Points.of(
            train_df, preprocessing, ["conn_id", "class_name", "is_live"]
        )
        model = fit_kmeans(points.with_count(n_rows), settings)
        assigned_df = with_reviewed_class(assign_to_clusters(points, model), reviews_df)
        counts_df = materialize(
            build_contingency_table(assigned_df, n_live="count_if(is_live)")
        )
    cluster_labels_df = materialize(label_clusters_by_majority(counts_df, model))
    store.save(model, {CLUSTER_NAMES: cluster_labels_df})
    cluster_stats_df = aggregate(
        counts_df, ["cluster_no"], n_rows="sum(n_rows)", n_live="sum(n_live)"
    )
    clusters_df = join_all_centres(cluster_stats_df, model, n_rows=0, n_live=0)
    return clusters_df.join(
        cluster_labels_df.select("cluster_no", "predicted_class"), "cluster_no"
    )
