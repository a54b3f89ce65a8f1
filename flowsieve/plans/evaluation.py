"""Evaluation job that compares a saved k-means model with LDA and perceptron baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.frames import run_concurrently, create_local_df
from flowsieve.models import ClusterModel
from flowsieve.operators.labels import class_dictionary, get_class_names
from flowsieve.operators.metrics import Alignment, score_clustering, silhouette_counts
from flowsieve.operators.perceptron import PerceptronSettings
from flowsieve.operators.points import Points
from flowsieve.operators.silhouette import model_silhouettes
from flowsieve.operators.topics import TopicSettings
from flowsieve.plans import baselines
from flowsieve.plans.ingest import load_examples
from flowsieve.plans.training import prepare
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import publish

_TRAIN_TEST_SPLITS = ("train", "test")
_CLUSTERING_METRICS = ("silhouette", "auc", "f1_binary", "f1_multi")


def evaluate_model(
    examples_df: DataFrame, model: ClusterModel, align: Alignment = "majority"
) -> DataFrame:
    """Compute silhouette, ROC AUC, and binary and multiclass F1 per split, without refitting."""
    points = Points.of(examples_df, model.preprocessing, ["class_name", "split"])
    silhouettes = model_silhouettes(points, [model], per_split=True)
    return score_clustering(silhouette_counts(silhouettes), align)


def _build_report_rows(
    method: str, scores: DataFrame, splits: Sequence[str], metrics: Sequence[str]
) -> list[tuple]:
    """Build one row per split and metric; an empty split gets a count of 0 and null scores."""
    scores_by_split = {split: {"n_rows": 0} for split in splits}
    scores_by_split |= {row.split: row.asDict() for row in scores.collect()}
    return [
        (
            method,
            split,
            metric,
            scores_by_split[split]["n_rows"],
            scores_by_split[split].get(metric),
        )
        for split in splits
        for metric in metrics
    ]


def evaluate(
    spark: SparkSession,
    names_path: str,
    data_path: str,
    models_folder: str,
    selector: str,
    output: str,
    align: Alignment = "majority",
    perceptron: PerceptronSettings = PerceptronSettings(),
) -> DataFrame:
    """Run the evaluation job and return one row per score, also written to ``<output>/report``.

    ``selector`` identifies the saved model, which is applied unchanged; its k sets the number of
    LDA topics. The three baselines share one preprocessing, fitted from the recipe saved with the
    models, or from the names file if there is none. ``align`` controls how clusters and topics are
    mapped to classes.
    """
    store = ModelStore(spark, models_folder)
    model = store.load(selector)
    layout, examples_df = load_examples(spark, names_path, data_path, output)
    class_names = get_class_names(class_dictionary(examples_df))
    topic_settings = TopicSettings(model.settings.k)
    with prepare(examples_df, store.load_recipe() or layout).reused() as points:
        # The fits cache only compressed blocks, so they can overlap to use idle cores at any scale.
        kmeans_scores_df, lda, detector, predictor = run_concurrently(
            spark,
            [
                lambda: evaluate_model(examples_df, model, align),
                lambda: baselines.topic_baseline(points, output, topic_settings, align),
                lambda: baselines.attack_detector_baseline(points, output, perceptron),
                lambda: baselines.class_predictor_baseline(
                    points, class_names, output, perceptron
                ),
            ],
        )
    rows = [
        *_build_report_rows(
            "kmeans", kmeans_scores_df, _TRAIN_TEST_SPLITS, _CLUSTERING_METRICS
        ),
        *_build_report_rows("lda", lda.scores, _TRAIN_TEST_SPLITS, _CLUSTERING_METRICS),
        *_build_report_rows("mlp", detector.scores, ["test"], ["auc", "f1_binary"]),
        *_build_report_rows("mlp", predictor.scores, ["test"], ["f1_multi"]),
    ]
    schema = "method string, split string, metric string, n_rows bigint, score double"
    return publish(create_local_df(spark, rows, schema), f"{output}/report")
