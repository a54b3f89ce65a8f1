"""Monitoring of a live feed against a saved model and its historical baseline.

A feed may deliver a connection more than once, so every metric deduplicates connections.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, materialize, run_concurrently
from flowsieve.functions.sql import (
    array_of,
    double_literal,
    quoted,
    string_array,
    text_literal,
)
from flowsieve.functions.times import TRAFFIC_TIME, traffic_date
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, Preprocessing
from flowsieve.operators.assignment import assign_valid_rows
from flowsieve.operators.classifier import Classifier, build_history_contingency
from flowsieve.operators.features import slot_moments
from flowsieve.operators.labels import get_latest_reviews, with_class
from flowsieve.operators.profiles import label_clusters_by_majority, over

_SIZE_AND_DISTANCE_AGGS = {"n_rows": "count(*)", "mean_distance": "avg(distance)"}


def find_unseen_categories(
    live: DataFrame, layout: FeatureLayout, preprocessing: Preprocessing
) -> DataFrame:
    """Find categories in the live feed that have no one-hot slot and are encoded as zeros.

    Known categories are filtered out during the scan, so only unseen ones are shuffled.
    """

    def build_unseen_category_sql(feature: str) -> str:
        column = quoted(feature)
        known_values = ", ".join(
            map(text_literal, preprocessing.category_slots(feature))
        )
        return (
            f"if({column} in ({known_values}), null, {column})"
            if known_values
            else column
        )

    explode_sql = f"posexplode({array_of(map(build_unseen_category_sql, layout.categorical), 'string')})"
    unseen_df = (
        live.selectExpr(
            "conn_id", "sensor_id", "received_at", f"{explode_sql} as (place, category)"
        )
        .where("category is not null")
        .distinct()
    )
    n_live = live.select("conn_id").distinct().selectExpr("count(*)").scalar()
    category_counts = aggregate(
        unseen_df,
        ["place", "category"],
        n_connections="count(*)",
        n_sensors="count(distinct sensor_id)",
        first_received_at="min(received_at)",
    )
    return category_counts.withColumn(
        "share", F.col("n_connections") / n_live
    ).selectExpr(
        f"{string_array(layout.categorical)}[place] as feature",
        "category",
        "n_connections",
        "share",
        "n_sensors",
        "first_received_at",
    )


def feature_drift(
    live: DataFrame, history: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Compare numeric feature means and category shares between the history and the live feed.

    Only complete rows are included. ``shift`` is the change in historical standard deviations,
    and is null for features or categories that were constant or absent in the history.
    """
    valid_history = history.where(layout.is_complete())
    valid_live = live.where(layout.is_complete()).selectExpr(
        "conn_id", *map(quoted, layout.names)
    )
    jobs = [
        partial(slot_moments, df, layout)
        for df in (valid_history, valid_live.distinct())
    ]
    history_stats, live_stats = run_concurrently(live.sparkSession, jobs)
    combined_stats = history_stats.selectExpr(
        "* except (mean_value)", "mean_value as old", "0D as new"
    ).union(live_stats.selectExpr("feature", "category", "0D", "0D", "mean_value"))
    return aggregate(
        combined_stats,
        ["feature", "category"],
        history_mean="sum(old)",
        live_mean="sum(new)",
        shift="try_divide(sum(new) - sum(old), sum(std_dev))",
    )


def _build_cluster_baseline_sql(history: DataFrame, model: ClusterModel) -> str:
    """Build a SQL array literal of each cluster's historical row share and mean distance."""
    cluster_stats = aggregate(
        assign_valid_rows(history, model), ["cluster_no"], **_SIZE_AND_DISTANCE_AGGS
    )
    stats_by_cluster = {row.cluster_no: row for row in cluster_stats.collect()}
    n_rows = sum(row.n_rows for row in stats_by_cluster.values())

    def build_struct_sql(cluster_no: int) -> str:
        if cluster_no not in stats_by_cluster:
            return f"struct({cluster_no}L, 0D, double(null))"
        share = stats_by_cluster[cluster_no].n_rows / n_rows
        distance = stats_by_cluster[cluster_no].mean_distance
        return f"struct({cluster_no}L, {double_literal(share)}, {double_literal(distance)})"

    return f"array({', '.join(map(build_struct_sql, range(len(model.centres))))})"


def compute_cluster_drift(
    live: DataFrame, history: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compare each cluster's daily row share and mean distance with its historical baseline."""
    dated_df = live.withColumn("traffic_date", traffic_date())
    assigned = assign_valid_rows(dated_df, model, ["conn_id", "traffic_date"])
    cluster_stats = aggregate(
        assigned.dropDuplicates(["conn_id"]),
        ["traffic_date", "cluster_no"],
        **_SIZE_AND_DISTANCE_AGGS,
    )
    daily_stats = aggregate(
        cluster_stats,
        ["traffic_date"],
        n_day="sum(n_rows)",
        seen="map_from_entries(collect_list(struct(cluster_no, struct(n_rows, mean_distance))))",
    )
    baseline_sql = f"inline({_build_cluster_baseline_sql(history, model)})"
    grid = daily_stats.selectExpr(
        "*", f"{baseline_sql} as (cluster_no, history_share, history_distance)"
    )
    return grid.selectExpr(
        "traffic_date",
        "cluster_no",
        "coalesce(seen[cluster_no].n_rows, 0) as n_live",
        "coalesce(seen[cluster_no].n_rows, 0) / n_day as live_share",
        "history_share",
        "seen[cluster_no].mean_distance as live_distance",
        "history_distance",
    )


def compute_sensor_drift(
    live: DataFrame, history: DataFrame, model: ClusterModel
) -> DataFrame:
    """Measure the drift between each sensor's live and historical cluster distributions.

    ``moved_share`` is the total variation distance: the share of live rows that would have to
    change cluster to match the history. It is null for a sensor with no historical or no live rows.
    """
    history_assigned = assign_valid_rows(history, model, ["sensor_id"])
    live_assigned = assign_valid_rows(
        live, model, ["conn_id", "sensor_id"]
    ).dropDuplicates(["conn_id"])
    keys = ["sensor_id", "cluster_no"]
    counts = aggregate(
        history_assigned.selectExpr(*keys, "false as is_live").union(
            live_assigned.selectExpr(*keys, "true")
        ),
        keys,
        n_history="count_if(not is_live)",
        n_live="count_if(is_live)",
    )
    live_share, history_share = (
        f"try_divide({n}, sum({n}) {over('sensor_id')})"
        for n in ("n_live", "n_history")
    )
    return aggregate(
        counts.selectExpr("*", f"{live_share} - {history_share} as gain"),
        ["sensor_id"],
        n_history="sum(n_history)",
        n_live="sum(n_live)",
        moved_share="sum(abs(gain)) / 2",
    )


def compute_alarm_rates(
    live: DataFrame, reviews: DataFrame, history: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compute the share of live connections flagged as attacks, per analyst-assigned class.

    ``is_new`` marks classes absent from the history, which are the key test of an anomaly detector.
    """
    counts = materialize(build_history_contingency(history, model))
    classifier = Classifier.from_map(model, label_clusters_by_majority(counts, model))
    predictions = (
        classifier.verdicts(live, ["conn_id"])
        .where("cluster_no is not null")
        .select("conn_id", "distance", "is_attack")
        .dropDuplicates(["conn_id"])
    )
    rates = aggregate(
        predictions.join(get_latest_reviews(with_class(reviews)), "conn_id"),
        ["class_name"],
        n_connections="count(*)",
        n_flagged="count_if(is_attack)",
        flagged_share="count_if(is_attack) / count(*)",
        mean_distance="avg(distance)",
    )
    known_classes = aggregate(counts, ["class_name"], n_history="sum(n_rows)")
    return rates.join(known_classes, "class_name", "left").selectExpr(
        "class_name", "n_history is null as is_new", *rates.columns[1:]
    )


def sessionize_attacks(
    live: DataFrame, classifier: Classifier, gap_minutes: int = 10
) -> DataFrame:
    """Sessionize alerts by sensor and predicted class, splitting on gaps over ``gap_minutes``.

    Alerts are pre-aggregated per minute, so a burst of traffic adds no rows to the window sort.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    timestamped_df = live.withColumn("seen_at", F.expr(TRAFFIC_TIME))
    alerts = classifier.verdicts(
        timestamped_df, ["conn_id", "sensor_id", "seen_at"]
    ).where("is_attack")
    minute_sql = "struct(date(seen_at), hour(seen_at), minute(seen_at)) as minute"
    keys = ["sensor_id", "predicted_class"]
    minute_stats = aggregate(
        alerts.dropDuplicates(["conn_id"]).selectExpr("*", minute_sql),
        [*keys, "minute"],
        first_seen_at="min(seen_at)",
        last_seen_at="max(seen_at)",
        n_connections="count(*)",
        max_distance="max(distance)",
    )
    window_sql = f"over (partition by {', '.join(keys)} order by first_seen_at)"
    gap_sql = f"first_seen_at - lag(last_seen_at) {window_sql} as pause"
    episode_no_sql = f"count_if(pause > interval {gap_minutes:d} minutes) {window_sql} + 1 as episode_no"
    return aggregate(
        minute_stats.selectExpr("*", gap_sql).selectExpr("*", episode_no_sql),
        [*keys, "episode_no"],
        first_seen_at="min(first_seen_at)",
        last_seen_at="max(last_seen_at)",
        n_connections="sum(n_connections)",
        max_distance="max(max_distance)",
    )
