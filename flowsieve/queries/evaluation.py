"""Queries that evaluate saved clustering models against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import metrics
from flowsieve.operators.assignment import assign_rows
from flowsieve.operators.classifier import build_history_contingency
from flowsieve.operators.kmeans import describe_models
from flowsieve.operators.profiles import (
    build_contingency_table,
    build_contingency_per_model,
    with_predicted_class,
)
from flowsieve.operators.splits import IS_TEST, N_BUCKETS, hash_bucket
from flowsieve.plans.evaluation import evaluate, evaluate_model
from flowsieve.queries.tables import ACTIVE_MODEL_NAME, TrafficTables
from flowsieve.session import new_output_folder


def _build_contingency_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = TrafficTables(spark, sf_dir)
    assigned_df = assign_rows(tables.examples, tables.model, ["split", "class_name"])
    return build_contingency_table(assigned_df, ["split"])


def evaluate_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the evaluation job on raw files, comparing the saved model with LDA and perceptrons."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "evaluation")
    names_path, data_path = tables.lay_out_files(output_dir)
    return evaluate(
        spark, names_path, data_path, tables.folder, ACTIVE_MODEL_NAME, output_dir
    )


def evaluate_saved_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's silhouette, ROC AUC, and binary and multiclass F1 per split."""
    tables = TrafficTables(spark, sf_dir)
    return evaluate_model(tables.examples, tables.model)


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix on the test set."""
    counts_df = with_predicted_class(_build_contingency_by_split(spark, sf_dir))
    return metrics.confusion_matrix(counts_df.where(IS_TEST))


def per_class_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class and split, as averages can hide weak classes."""
    counts_df = with_predicted_class(_build_contingency_by_split(spark, sf_dir))
    return metrics.per_class_scores(counts_df, ["split"])


def literal_index_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute metrics using cluster IDs as class indices, for comparison with older reports."""
    return metrics.literal_index_scores(
        _build_contingency_by_split(spark, sf_dir), ["split"]
    )


def compare_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all saved models by weighted F1 on the test set."""
    tables = TrafficTables(spark, sf_dir)
    models = tables.models.load_all()
    counts_df = build_contingency_per_model(tables.examples, models, ["split"])
    return metrics.rank_models(counts_df, describe_models(spark, models))


def clustering_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved model's adjusted Rand index, homogeneity and completeness.

    These metrics do not require a cluster-to-class mapping.
    """
    tables = TrafficTables(spark, sf_dir)
    counts_df = build_contingency_per_model(tables.examples, tables.models.load_all())
    return metrics.agreement_scores(counts_df, ["model_name"])


def evaluate_on_novel_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the saved model's test metrics on unseen rows and on duplicates of training rows."""
    tables = TrafficTables(spark, sf_dir)
    examples_df = tables.examples.withColumn("pattern", tables.layout.pattern_key())
    assigned_df = assign_rows(
        examples_df, tables.model, ["pattern", "split", "class_name"]
    )
    return metrics.scores_by_novelty(assigned_df)


def cross_validate_cluster_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the cluster-to-class mapping over ten folds to show variance across splits."""
    tables = TrafficTables(spark, sf_dir)
    examples_df = tables.examples.withColumn("bucket_no", hash_bucket())
    assigned_df = assign_rows(examples_df, tables.model, ["bucket_no", "class_name"])
    return metrics.cross_validated_scores(
        build_contingency_table(assigned_df, ["bucket_no"]), N_BUCKETS
    )


def leave_one_attack_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's detection rate for each attack class with its labels held out."""
    tables = TrafficTables(spark, sf_dir)
    return metrics.alarms_if_unlabelled(
        build_history_contingency(tables.connections, tables.model)
    )
