"""Queries for four train/test split strategies."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import splits
from flowsieve.plans.datasets import write_random_splits
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder


def split_by_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each labelled connection's stable hash bucket and 90/10 train/test assignment."""
    split_df = splits.split_by_hash(TrafficTables(spark, sf_dir).classed)
    return split_df.select(
        "conn_id", "class_name", splits.hash_bucket().alias("bucket_no"), "split"
    )


def split_stratified_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly split each class into approximately 90% training and 10% test rows."""
    split_df = splits.split_at_random(TrafficTables(spark, sf_dir).classed)
    return split_df.select("conn_id", "class_name", "split")


def split_stratified_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each class exactly 90/10, regardless of its size."""
    labelled_df = TrafficTables(spark, sf_dir).classed.select("conn_id", "class_name")
    return splits.split_exactly(labelled_df)


def split_train_validation_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all connections as random training (81%), validation (9%) and test (10%) sets."""
    connections_df = TrafficTables(spark, sf_dir).connections
    split_df = write_random_splits(connections_df, new_output_folder(spark, "splits"))
    return split_df.select("conn_id", "split")
