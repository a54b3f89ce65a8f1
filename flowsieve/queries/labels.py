"""Queries on class labels and analyst reviews."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import labels
from flowsieve.operators.profiles import find_suspect_labels
from flowsieve.plans.label_table import LabelTable
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder
from flowsieve.sources.replay import split_into_batches


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's count, share and stable index, flagging the 23 most frequent."""
    return labels.compute_label_distribution(TrafficTables(spark, sf_dir).connections)


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode review labels as class indices and attack flags using the historical dictionary."""
    tables = TrafficTables(spark, sf_dir)
    reviews_df = tables.reviews.select("review_id", "label").distinct()
    encoded_df = labels.encode_labels(
        reviews_df, labels.class_dictionary(tables.classed)
    )
    return encoded_df.select(
        "review_id", "class_name", "class_index", "binary_label", "outcome"
    )


def merge_label_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert reviews in batches and return the current label of each connection."""
    tables = TrafficTables(spark, sf_dir)
    label_table = LabelTable(spark, new_output_folder(spark, "labels"))
    label_table.start(tables.connections)
    for (batch_df,) in split_into_batches([(tables.reviews, "reviewed_at")]):
        label_table.merge(batch_df, tables.live)
    return label_table.current()


def suspect_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find potentially mislabelled connections for analysts to review.

    A label is suspect if it differs from the majority class of a cluster with at least 95% purity.
    """
    tables = TrafficTables(spark, sf_dir)
    points = tables.points(tables.examples, "conn_id", "class_name")
    return find_suspect_labels(points, tables.model).select(
        "conn_id", "class_name", "cluster_no", "distance", "majority_class", "purity"
    )
