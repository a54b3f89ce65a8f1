"""Cluster assignment and profiling queries for the saved models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowsieve.layout import FeatureLayout
from flowsieve.operators import profiles
from flowsieve.operators.assignment import assign_rows
from flowsieve.operators.splits import IS_TRAIN
from flowsieve.plans.reports import ReportStore
from flowsieve.plans.scoring import write_assignments, write_cluster_names
from flowsieve.plans.training import BEST
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return every connection's cluster assignment for each saved Euclidean model."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "assignments")
    points = tables.points(tables.connections, "conn_id").spread()
    assignments = write_assignments(points, tables.euclidean_models, output_dir)
    return assignments.selectExpr(
        "conn_id", "model_name", "cluster_no", "cost as sq_distance"
    )


def assign_clusters_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign live connections with the tuned cosine model, giving a reason for unassigned rows."""
    tables = TrafficTables(spark, sf_dir)
    live = tables.live.withColumn(
        "is_complete", FeatureLayout.of(tables.live).is_complete()
    )
    assigned = assign_rows(live, tables.models.load(BEST), ["conn_id", "is_complete"])
    return assigned.dropDuplicates(["conn_id"]).selectExpr(
        "conn_id",
        "cluster_no",
        "1 - distance as similarity",
        """case when cluster_no is not null then 'assigned'
                when is_complete then 'zero_vector'
                else 'bad_numbers'
           end as outcome""",
    )


def cluster_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count connections by cluster and class, for every saved model and both splits."""
    tables = TrafficTables(spark, sf_dir)
    counts = profiles.build_contingency_per_model(
        tables.examples, tables.models.load_all(), ["split"]
    )
    return profiles.with_shares(counts, ["model_name", "split"])


def cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's class counts in descending order, for the training and test splits."""
    tables = TrafficTables(spark, sf_dir)
    assigned = assign_rows(tables.examples, tables.model, ["split", "class_name"])
    return profiles.build_class_profiles(
        profiles.build_contingency_table(assigned, ["split"]), ["split"]
    )


def majority_label_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the mapping from each cluster to its majority training class."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "cluster-names")
    return write_cluster_names(
        tables.examples.where(IS_TRAIN), tables.model, output_dir
    )


def cluster_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each cluster's size, purity, share of normal traffic and compactness."""
    tables = TrafficTables(spark, sf_dir)
    assigned = assign_rows(tables.examples, tables.model, ["class_name"])
    return profiles.summarise_clusters(assigned, tables.model)


def cluster_marker_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five features per cluster that deviate most from the overall mean."""
    tables = TrafficTables(spark, sf_dir)
    return profiles.find_marker_features(tables.points(tables.complete), tables.model)


def cluster_report_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every saved model's cluster profiles as text, and read the lines back."""
    tables = TrafficTables(spark, sf_dir)
    models = tables.models.load_all()
    reports = ReportStore(spark, new_output_folder(spark, "reports"))
    counts = profiles.build_contingency_per_model(tables.examples, models, ["split"])
    model_names = [model.name for model in models]
    reports.write(
        profiles.build_class_profiles(counts, ["model_name", "split"]), model_names
    )
    return reduce(DataFrame.union, map(reports.read, model_names))
