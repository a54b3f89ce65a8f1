"""Scoring jobs for saved models: cluster assignment, cluster labelling and outlier detection."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import to_arrow_table, cached, run_concurrently
from flowsieve.functions.labels import NORMAL, is_attack
from flowsieve.models import ClusterModel, KMeansSettings
from flowsieve.operators.assignment import (
    assign_to_clusters,
    assign_rows,
    assign_per_model,
    assign_valid_rows,
)
from flowsieve.operators.kmeans import fit_kmeans
from flowsieve.operators.outliers import (
    filter_outside_radius,
    compute_exact_radii,
    explain_distances,
)
from flowsieve.operators.points import Points
from flowsieve.operators.profiles import (
    build_contingency_table,
    label_clusters_by_majority,
)
from flowsieve.operators.splits import IS_TEST, IS_TRAIN
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import OutputTable, publish

NORMAL_ONLY = "normal-only"

log = logging.getLogger(__name__)


def write_assignments(
    points: Points, models: Sequence[ClusterModel], output_dir: str
) -> DataFrame:
    """Assign points for all given models in one pass, overwriting only those models' partitions."""
    table = OutputTable(
        points.frame.sparkSession, f"{output_dir}/assignments", "model_name"
    )
    table.replace_partitions(assign_per_model(points, models))
    return table.read()


def write_cluster_names(
    training: DataFrame, model: ClusterModel, output_dir: str
) -> DataFrame:
    """Overwrite a model's cluster labels with the majority classes of complete, labelled rows."""
    labels = label_clusters_by_majority(
        build_contingency_table(assign_rows(training, model, ["class_name"])), model
    )
    return publish(labels, f"{output_dir}/cluster_names/{model.name}")


def flag_outliers(
    live: DataFrame,
    history: DataFrame,
    model: ClusterModel,
    output_dir: str,
    percentile: int = 99,
) -> DataFrame:
    """Write the live connections whose distance exceeds their cluster's historical ``percentile``.

    The number of unscored live connections is saved as metadata of ``<output_dir>/outliers``.
    """
    baseline = assign_valid_rows(history, model)
    assigned = assign_rows(live, model, ["conn_id", "sensor_id"]).drop("cost")
    with cached(assigned.dropDuplicates(["conn_id"])) as scored:
        radii, n_unscored = run_concurrently(
            live.sparkSession,
            [
                lambda: compute_exact_radii(baseline, percentile),
                scored.where("cluster_no is null").count,
            ],
        )
        log.info("%d live connections lack a number and were not scored", n_unscored)
        flagged = filter_outside_radius(scored, radii).select(*scored.columns, "radius")
        return publish(flagged, f"{output_dir}/outliers", n_unscored=n_unscored)


def explain_outliers(
    live: DataFrame, history: DataFrame, model: ClusterModel, percentile: int = 99
) -> DataFrame:
    """Return the outliers of :func:`flag_outliers` with their top contributing feature slots."""
    radii = compute_exact_radii(assign_valid_rows(history, model), percentile)
    flagged = Points.of(live, model.preprocessing, ["conn_id"]).extended(
        lambda points: filter_outside_radius(
            assign_to_clusters(points, model), radii
        ).dropDuplicates(["conn_id"])
    )
    return explain_distances(flagged.carrying("conn_id", "cluster_no"), model)


def detect_from_normal_only(
    points: Points,
    store: ModelStore,
    settings: KMeansSettings = KMeansSettings(),
    percentile: int = 99,
) -> DataFrame:
    """Fit k-means on normal training rows only and flag test rows above a distance threshold.

    ``points`` must include ``conn_id``, ``class_name`` and ``split``. The threshold is the given
    ``percentile`` of the normal training rows' distances, and is saved with the model.
    """
    with points.where(
        f"{IS_TRAIN} and class_name = '{NORMAL}'"
    ).carrying().reused() as normal:
        model = fit_kmeans(normal, settings, NORMAL_ONLY)
        pooled_distances = assign_to_clusters(normal, model).withColumn(
            "cluster_no", F.lit(0)
        )
        threshold = compute_exact_radii(pooled_distances, percentile).first().radius
    threshold_table = to_arrow_table(
        [(percentile, threshold)], "percent int, threshold double"
    )
    store.save(model, {"threshold": threshold_table})
    return assign_to_clusters(points.where(IS_TEST), model).select(
        "conn_id",
        is_attack().alias("is_attack"),
        "distance",
        F.lit(threshold).alias("threshold"),
        (F.col("distance") > threshold).alias("is_flagged"),
    )
