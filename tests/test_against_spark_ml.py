"""Vectors, clusters and scores against plain Spark ML pipelines and evaluators."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pytest import approx

from flowsieve.errors import ModelError
from flowsieve.operators.assignment import assign_rows
from flowsieve.operators.labels import (
    class_dictionary,
    get_class_names,
    with_class_index,
)
from flowsieve.operators.splits import IS_TEST, IS_TRAIN
from flowsieve.plans.evaluation import evaluate_model
from flowsieve.queries.tables import TrafficTables
from flowsieve.sources.spark_ml import (
    build_pipeline,
    from_pipeline_model,
    read_pipeline_model,
)
from tests.comparing import collect_sorted
from tests.small_data import LAYOUT, make_separable_df


@pytest.fixture(scope="module")
def history(spark, tables) -> TrafficTables:
    return TrafficTables(spark, tables)


@pytest.fixture(scope="module")
def pipeline(history) -> PipelineModel:
    return build_pipeline(history.layout, KMeans(k=8, seed=42)).fit(
        history.examples.where(IS_TRAIN)
    )


def test_scores_by_index_equal_those_of_the_evaluators(history, pipeline):
    scores = evaluate_model(
        history.examples, from_pipeline_model(pipeline, "8"), align="index"
    )
    ours = scores.where(IS_TEST).first()
    dictionary = class_dictionary(history.examples)
    test = with_class_index(
        pipeline.transform(history.examples.where(IS_TEST)), dictionary
    )
    theirs = test.selectExpr(
        "features",
        "double(class_index) as label",
        "double(prediction) as prediction",
        f"double(prediction != {get_class_names(dictionary).index('normal')}) as flag",
    )

    def f1(column: str) -> float:
        return MulticlassClassificationEvaluator(predictionCol=column).evaluate(theirs)

    auc = BinaryClassificationEvaluator(rawPredictionCol="flag").evaluate(theirs)
    assert ours.silhouette == approx(ClusteringEvaluator().evaluate(theirs))
    assert (ours.auc, ours.f1_binary, ours.f1_multi) == approx(
        (auc, f1("flag"), f1("prediction"))
    )


def test_a_saved_nested_pipeline_keeps_its_clusters(spark, tmp_path):
    examples = make_separable_df(spark)
    encoding = [
        StringIndexer(inputCol="service", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="indicators"),
    ]
    scaling = [
        VectorAssembler(inputCols=[*LAYOUT.numeric, "indicators"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
    ]
    stages = [
        Pipeline(stages=part) for part in (encoding, scaling, [KMeans(k=3, seed=1)])
    ]
    fitted = Pipeline(stages=stages).fit(examples)
    fitted.save(f"{tmp_path}/model")
    model = read_pipeline_model(spark, f"{tmp_path}/model", "3")

    ours = collect_sorted(
        assign_rows(examples, model, ["conn_id"]), "conn_id", "cluster_no"
    )
    assert ours == collect_sorted(fitted.transform(examples), "conn_id", "prediction")


def test_a_pipeline_without_k_means_is_refused(pipeline):
    with pytest.raises(ModelError, match="must end in"):
        from_pipeline_model(PipelineModel(pipeline.stages[:-1]), "8")
