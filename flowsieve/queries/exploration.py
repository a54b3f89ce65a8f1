"""Exploratory queries that profile features and classes before training."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import exploration
from flowsieve.queries.tables import TrafficTables


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and columns of the historical data, and the rows usable for training."""
    tables = TrafficTables(spark, sf_dir)
    return exploration.table_shape(tables.connections, tables.layout)


def feature_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feature's range and null, non-finite and negative counts, flagging constants."""
    tables = TrafficTables(spark, sf_dir)
    return exploration.profile_feature_quality(tables.connections, tables.layout)


def class_feature_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric feature per class."""
    tables = TrafficTables(spark, sf_dir)
    return exploration.compute_class_statistics(tables.classed, tables.layout)


def approx_distinct_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct feature rows per class, which bounds its cluster count."""
    tables = TrafficTables(spark, sf_dir)
    return exploration.estimate_distinct_patterns(tables.classed, tables.layout)


def label_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per class whose features are identical to a row in another class.

    No model can distinguish these rows.
    """
    tables = TrafficTables(spark, sf_dir)
    return exploration.count_label_conflicts(tables.classed, tables.layout)
