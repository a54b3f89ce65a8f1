"""Cluster profiling: class distributions, majority labels and summary statistics.

Profiles are derived from the contingency table, which has one ``n_rows`` count per cluster and
class. Rows are pre-aggregated before the shuffle, so cluster skew does not affect later steps.
``group_cols`` lists additional grouping keys, such as the model or the split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, create_local_df, prepare_lookup
from flowsieve.functions.labels import NORMAL, UNKNOWN
from flowsieve.models import ClusterModel
from flowsieve.operators.assignment import assign_to_clusters, assign_per_model
from flowsieve.operators.features import build_slots_table
from flowsieve.operators.kmeans import join_all_centres
from flowsieve.operators.points import Points
from flowsieve.operators.ranks import get_top_n_per_group
from flowsieve.operators.refinement import compute_centre_updates
from flowsieve.operators.splits import IS_TRAIN


def over(*keys: str) -> str:
    """Build a SQL ``OVER`` clause partitioned by ``keys``."""
    return f"over (partition by {', '.join(keys)})" if keys else "over ()"


def build_contingency_table(
    assigned: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Count rows by ``cluster_no`` and ``class_name``."""
    return aggregate(
        assigned,
        [*group_cols, "cluster_no", "class_name"],
        n_rows="count(*)",
        **extra_aggs,
    )


def build_contingency_per_model(
    examples: DataFrame, models: Sequence[ClusterModel], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a contingency table per ``model_name`` for models with the same preprocessing.

    Cosine models cannot assign all-zero vectors, so these are excluded for every model to ensure
    that all models are evaluated on the same rows.
    """
    points = Points.of(
        examples, models[0].preprocessing, [*group_cols, "class_name"]
    ).nonzero()
    assigned = assign_per_model(points, models).where("cluster_no is not null")
    return build_contingency_table(assigned, ["model_name", *group_cols])


def with_shares(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each contingency cell's share of its cluster and of its class."""
    return counts.selectExpr(
        "*",
        f"n_rows / sum(n_rows) {over(*group_cols, 'cluster_no')} as share_of_cluster",
        f"n_rows / sum(n_rows) {over(*group_cols, 'class_name')} as share_of_class",
    )


def with_class_rank(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each class's ``rank_no`` in its cluster, by descending count, then name (code point order)."""
    keys = ", ".join([*group_cols, "cluster_no"])
    return counts.selectExpr(
        "*",
        f"row_number() over (partition by {keys} order by n_rows desc, class_name) as rank_no",
    )


def build_class_profiles(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cluster with a ``class_counts`` array sorted by descending count."""
    sorted_classes_sql = (
        "sort_array(collect_list(struct(-n_rows as order, class_name, n_rows)))"
    )
    entry_sql = "struct(entry.class_name as class_name, entry.n_rows as n_rows)"
    return aggregate(
        counts,
        [*group_cols, "cluster_no"],
        n_rows="sum(n_rows)",
        class_counts=f"transform({sorted_classes_sql}, entry -> {entry_sql})",
    )


def label_clusters_by_majority(counts: DataFrame, model: ClusterModel) -> DataFrame:
    """Label each cluster with its most frequent class so the model can be used as a classifier."""
    top_classes = aggregate(
        with_class_rank(counts),
        ["cluster_no"],
        predicted_class="max(if(rank_no = 1, class_name, null))",
        n_train="sum(n_rows)",
        n_majority="max(n_rows)",
        runner_up="max(if(rank_no = 2, class_name, null))",
    )
    cluster_labels = join_all_centres(
        top_classes, model, predicted_class=UNKNOWN, n_train=0, n_majority=0
    )
    return cluster_labels.selectExpr(
        "cluster_no",
        "predicted_class",
        f"predicted_class != '{NORMAL}' as is_attack",
        "n_train",
        "n_majority",
        "runner_up",
    )


def with_predicted_class(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each cluster's most frequent training class, or ``unknown``, to per-``split`` counts."""
    candidate_sql = f"if({IS_TRAIN}, struct(-n_rows, class_name), null)"
    top_class_sql = (
        f"(min({candidate_sql}) {over(*group_cols, 'cluster_no')}).class_name"
    )
    return counts.selectExpr(
        "*", f"coalesce({top_class_sql}, '{UNKNOWN}') as predicted_class"
    )


def find_suspect_labels(
    points: Points, model: ClusterModel, percent: int = 95
) -> DataFrame:
    """Find points outside the majority class in clusters with at least ``percent`` purity.

    These points are the most likely to be mislabelled. Adds ``cluster_no``, ``distance``, and the
    cluster's ``majority_class`` and ``purity``.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    majority_classes = (
        build_contingency_table(
            assign_to_clusters(points.carrying("class_name"), model)
        )
        .selectExpr("*", f"sum(n_rows) {over('cluster_no')} as n_cluster")
        .where(f"n_rows * 100 >= n_cluster * {percent:d}")
        .selectExpr(
            "cluster_no", "class_name as majority_class", "n_rows / n_cluster as purity"
        )
    )
    joined_df = assign_to_clusters(points, model).join(
        prepare_lookup(majority_classes), "cluster_no"
    )
    return joined_df.where("class_name != majority_class").drop("cost")


def summarise_clusters(assigned: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute size, purity, normal traffic share, class entropy and mean/max distance per cluster."""
    counts = build_contingency_table(
        assigned, total_distance="sum(distance)", max_distance="max(distance)"
    )
    summary = aggregate(
        counts.selectExpr("*", f"n_rows / sum(n_rows) {over('cluster_no')} as share"),
        ["cluster_no"],
        n_rows="sum(n_rows)",
        n_classes="count(*)",
        purity="max(share)",
        normal_share=f"sum(if(class_name = '{NORMAL}', share, 0))",
        entropy="sum(share * log2(1 / share))",
        mean_distance="sum(total_distance) / sum(n_rows)",
        max_distance="max(max_distance)",
    )
    return join_all_centres(summary, model, n_rows=0, n_classes=0).drop("centre")


def find_marker_features(
    points: Points, model: ClusterModel, n_markers: int = 5
) -> DataFrame:
    """Find the feature slots where each non-empty cluster's mean deviates most from the global mean."""
    (update,) = compute_centre_updates(points, [model])
    global_mean = update.sizes @ update.targets / max(update.sizes.sum(), 1)
    spark = points.frame.sparkSession
    deviations = create_local_df(
        spark,
        [
            (cluster_no, update.targets[cluster_no] - global_mean)
            for cluster_no in update.sizes.nonzero()[0]
        ],
        "cluster_no bigint, deviations array<double>",
    ).selectExpr("cluster_no", "posexplode(deviations) as (slot, deviation)")
    slots = build_slots_table(spark, model.preprocessing)
    order = [F.expr("round(abs(deviation), 6)").desc(), "slot"]
    markers = get_top_n_per_group(deviations, ["cluster_no"], order, n_markers).join(
        slots, "slot"
    )
    return markers.selectExpr(
        "cluster_no",
        "rank_no",
        "bigint(slot) as slot",
        "feature",
        "category",
        "deviation",
    )
