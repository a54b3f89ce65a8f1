"""Distance-based attack detection and model monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import monitoring, outliers, roc
from flowsieve.operators.assignment import assign_rows
from flowsieve.operators.splits import IS_TRAIN
from flowsieve.plans import scoring
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder
from flowsieve.sources.model_store import ModelStore


def _score_distance_from_normal(
    spark: SparkSession, sf_dir: str, *passthrough_cols: str
) -> DataFrame:
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(tables.examples, *passthrough_cols, "class_name")
    return roc.score_distance_from_normal(points, tables.model)


def distance_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC curve, using distance from normal traffic as the anomaly score."""
    return roc.compute_roc_curve(_score_distance_from_normal(spark, sf_dir))


def distance_auc_by_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance score's exact ROC AUC per sensor, to show where detection is weak."""
    return roc.compute_exact_auc(
        _score_distance_from_normal(spark, sf_dir, "sensor_id"), ["sensor_id"]
    )


def approx_distance_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distance score's ROC AUC for each attack class against normal traffic."""
    return roc.estimate_auc_by_class(_score_distance_from_normal(spark, sf_dir))


def detection_within_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance score's per-class detection rate at 1, 5 and 10% false positives."""
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(tables.examples, "class_name", "split")
    return roc.compute_detection_at_fpr(
        roc.score_distance_from_normal(points, tables.model, IS_TRAIN)
    )


def farthest_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten connections per sensor that are farthest from their cluster centre."""
    tables = TrafficTables(spark, sf_dir)
    assigned = assign_rows(
        tables.complete, tables.model, ["sensor_id", "conn_id", "service"]
    )
    farthest = outliers.get_farthest_rows(assigned, ["sensor_id"])
    return farthest.select(
        "sensor_id", "rank_no", "conn_id", "cluster_no", "distance", "service"
    )


def approx_cluster_radii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the distance to the centre per cluster."""
    tables = TrafficTables(spark, sf_dir)
    return outliers.estimate_radii(assign_rows(tables.complete, tables.model))


def distance_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag live connections whose distance exceeds their cluster's historical 99th percentile."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "outliers")
    return scoring.flag_outliers(
        tables.live, tables.connections, tables.model, output_dir
    )


def explain_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three features in which each outlier deviates most from its cluster centre."""
    tables = TrafficTables(spark, sf_dir)
    explanations = scoring.explain_outliers(
        tables.live, tables.connections, tables.model
    )
    return explanations.select(
        "conn_id", "cluster_no", "rank_no", "slot", "feature", "category", "gap"
    )


def normal_only_detector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means on normal traffic only and flag test rows above the distance threshold."""
    tables = TrafficTables(spark, sf_dir)
    store = ModelStore(spark, new_output_folder(spark, "models"))
    points = tables.points(tables.examples, "conn_id", "class_name", "split")
    return scoring.detect_from_normal_only(points, store)


def cluster_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily drift of live traffic from the historical baseline, per cluster."""
    tables = TrafficTables(spark, sf_dir)
    return monitoring.compute_cluster_drift(
        tables.live, tables.connections, tables.model
    )


def sensor_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the drift between each sensor's live and historical cluster distributions."""
    tables = TrafficTables(spark, sf_dir)
    return monitoring.compute_sensor_drift(
        tables.live, tables.connections, tables.model
    )


def new_class_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's alarm rate per reviewed class, flagging unseen classes."""
    tables = TrafficTables(spark, sf_dir)
    return monitoring.compute_alarm_rates(
        tables.live, tables.reviews, tables.connections, tables.model
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure numeric and categorical feature drift between live and historical traffic."""
    tables = TrafficTables(spark, sf_dir)
    return monitoring.feature_drift(tables.live, tables.connections, tables.layout)


def attack_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize suspected live attacks into episodes per sensor, so a flood raises one alert."""
    tables = TrafficTables(spark, sf_dir)
    return monitoring.sessionize_attacks(tables.live, tables.classifier)
