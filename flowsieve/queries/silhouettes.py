"""Queries that measure clustering quality with silhouette scores."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import silhouette
from flowsieve.operators.features import fit_preprocessing
from flowsieve.operators.labels import class_dictionary
from flowsieve.operators.points import Points
from flowsieve.queries.tables import TrafficTables


def _compute_active_model_silhouettes(
    tables: TrafficTables, *passthrough_cols: str
) -> DataFrame:
    return silhouette.model_silhouettes(
        tables.points(tables.complete, *passthrough_cols), [tables.model]
    )


def silhouette_per_connection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each complete connection's silhouette score and nearest neighbouring cluster."""
    scores_df = _compute_active_model_silhouettes(
        TrafficTables(spark, sf_dir), "conn_id"
    )
    return scores_df.select("conn_id", "cluster_no", "silhouette", "neighbour_cluster")


def silhouette_by_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise silhouette scores per cluster to identify clusters with poor cohesion."""
    scores_df = _compute_active_model_silhouettes(TrafficTables(spark, sf_dir))
    return silhouette.summarise_silhouettes(scores_df, ["cluster_no"])


def silhouette_by_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved model's mean silhouette using squared Euclidean and cosine distances."""
    tables = TrafficTables(spark, sf_dir)
    models = tables.models.load_all()
    return silhouette.silhouettes_by_measure(tables.points(tables.complete), models)


def silhouette_of_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute silhouette scores for the ground-truth classes as a baseline for clustering."""
    tables = TrafficTables(spark, sf_dir)
    preprocessing = fit_preprocessing(tables.examples, tables.layout)
    points = Points.of(tables.examples, preprocessing, ["class_name"])
    scores_df = silhouette.class_silhouettes(points, class_dictionary(tables.classed))
    summary_df = silhouette.summarise_silhouettes(scores_df, ["class_name"])
    return summary_df.select("class_name", "n_rows", "mean_silhouette", "n_negative")
