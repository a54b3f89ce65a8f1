"""Import and export preprocessing and models as standard Spark ML pipelines."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from urllib.parse import quote

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import ModelError
from flowsieve.frames import run_concurrently
from flowsieve.functions.distances import EUCLIDEAN
from flowsieve.functions.sql import quoted
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, KMeansSettings, Preprocessing, Slot
from flowsieve.sources import storage

# OneHotEncoder rejects empty categories, so it gets column copies with prefixed names and values.
_CATEGORY_PREFIX = "_"


def _marking(features: Iterable[str]) -> str:
    prefix_exprs = [
        f"concat('{_CATEGORY_PREFIX}', {quoted(name)}) as {quoted(_CATEGORY_PREFIX + name)}"
        for name in features
    ]
    return f"select *, {', '.join(prefix_exprs)} from __THIS__"


def build_pipeline(
    layout: FeatureLayout, estimator: Estimator | None = None
) -> Pipeline:
    """Build an unfitted Spark ML preprocessing pipeline, with an optional final estimator.

    Fitted on the same rows, it produces the same ``features`` as this library's own preprocessing.
    """
    index_cols = [f"{name}_index" for name in layout.categorical]
    one_hot_cols = [f"{name}_indicators" for name in layout.categorical]
    prefixed_cols = [_CATEGORY_PREFIX + name for name in layout.categorical]
    encoding_stages = [
        SQLTransformer(statement=_marking(layout.categorical)),
        StringIndexer(
            inputCols=prefixed_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
    ]
    return Pipeline(
        stages=[
            *(encoding_stages if layout.categorical else []),
            VectorAssembler(
                inputCols=[*layout.numeric, *one_hot_cols], outputCol="unscaled"
            ),
            StandardScaler(inputCol="unscaled", outputCol="features"),
            *([estimator] if estimator else []),
        ]
    )


def _build_java_model(model_class: type[JavaModel], *args) -> JavaModel:
    """Build a Spark ML model via its JVM constructor, as PySpark only creates one by fitting."""
    java_class_name = f"{model_class.__module__.replace('pyspark', 'org.apache.spark')}.{model_class.__name__}"
    return JavaModel._from_java(
        JavaModel._new_java_obj(java_class_name, model_class._randomUID(), *args)
    )


def _build_indexer_model(
    spark: SparkSession, labels: list[list[str]]
) -> StringIndexerModel:
    """Build an indexer without ``from_arrays_of_labels``, which pads shorter lists with nulls."""
    gateway = spark.sparkContext._gateway
    java_labels = gateway.new_array(gateway.jvm.String, len(labels), 0)
    for i, column_labels in enumerate(labels):
        java_labels[i] = JavaModel._new_java_array(column_labels, gateway.jvm.String)
    return _build_java_model(StringIndexerModel, java_labels).setHandleInvalid("keep")


def _build_kmeans_model(spark: SparkSession, model: ClusterModel) -> KMeansModel:
    mllib = spark.sparkContext._jvm.org.apache.spark.mllib
    settings = model.settings
    centres = [
        mllib.linalg.Vectors.parse(str(centre)) for centre in model.centres.tolist()
    ]
    mllib_model = mllib.clustering.KMeansModel(
        JavaModel._new_java_array(centres, mllib.linalg.Vector),
        settings.distance_measure,
        0.0,
        0,
    )
    return _build_java_model(KMeansModel, mllib_model)._set(
        k=settings.k,
        distanceMeasure=settings.distance_measure,
        maxIter=settings.max_iter,
        tol=settings.tol,
        seed=settings.seed,
        initMode=settings.init_mode,
        initSteps=settings.init_steps,
        solver=settings.solver,
    )


def to_pipeline_model(
    spark: SparkSession, model: ClusterModel, layout: FeatureLayout
) -> PipelineModel:
    """Convert a model to a pipeline of built-in Spark ML stages without refitting.

    It takes raw rows with finite numeric values and adds ``features`` and a cluster ``prediction``.
    """
    numeric_cols = [
        slot.feature
        for slot in model.preprocessing.slots
        if slot.feature in layout.numeric
    ]
    one_hot_slots = list(enumerate(model.preprocessing.slots))[len(numeric_cols) :]
    features, labels = [], []
    for feature, slots in groupby(
        one_hot_slots, key=lambda indexed_slot: indexed_slot[1].feature
    ):
        features.append(feature)
        # Every value is prefixed, so none matches the placeholder for a slot with no category.
        labels.append(
            [
                str(i) if s.category is None else _CATEGORY_PREFIX + s.category
                for i, s in slots
            ]
        )
    index_cols = [f"{name}_index_{i}" for i, name in enumerate(features)]
    one_hot_cols = [f"{name}_indicators_{i}" for i, name in enumerate(features)]
    encoding_stages = []
    if features:
        indexer = _build_indexer_model(spark, labels).setOutputCols(index_cols)
        indexer.setInputCols([_CATEGORY_PREFIX + name for name in features])
        # The encoder drops its last category, which is the index of null and unseen values.
        sizes = JavaModel._new_java_array(
            [len(x) + 1 for x in labels], spark.sparkContext._jvm.int
        )
        encoder = (
            _build_java_model(OneHotEncoderModel, sizes)
            .setInputCols(index_cols)
            .setOutputCols(one_hot_cols)
        )
        encoding_stages = [
            SQLTransformer(statement=_marking(dict.fromkeys(features))),
            indexer,
            encoder,
        ]

    std_devs = model.preprocessing.std_devs
    scaler = _build_java_model(
        StandardScalerModel, Vectors.dense(std_devs), Vectors.dense(0 * std_devs)
    )
    return PipelineModel(
        [
            *encoding_stages,
            VectorAssembler(
                inputCols=[*numeric_cols, *one_hot_cols], outputCol="unscaled"
            ),
            scaler.setInputCol("unscaled").setOutputCol("features"),
            _build_kmeans_model(spark, model),
        ]
    )


def export_models(
    spark: SparkSession,
    models: Sequence[ClusterModel],
    layout: FeatureLayout,
    folder: str,
) -> dict[str, str]:
    """Save models for ``PipelineModel.load``, each under its name, and return their paths.

    The unfitted k-means pipeline is saved to ``<folder>/recipe`` for ``Pipeline.load``.
    Existing exports are replaced.
    """
    paths = {
        model.name: f"{folder}/models/{quote(model.name, safe='')}" for model in models
    }
    exports = {
        paths[model.name]: to_pipeline_model(spark, model, layout) for model in models
    }
    defaults = KMeansSettings()
    exports[f"{folder}/recipe"] = build_pipeline(
        layout, KMeans(k=defaults.k, seed=defaults.seed)
    )

    def save(path: str) -> None:
        with storage.replacing(spark, path) as staging_path:
            exports[path].save(staging_path)

    run_concurrently(spark, [partial(save, path) for path in exports])
    return paths


def score_with_export(
    df: DataFrame, path: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compute ``cluster_no`` and ``vector_length`` for complete rows using only Spark ML.

    All-zero vectors are filtered out because Spark ML's cosine distance fails on them.
    """
    values = F.unwrap_udt("features")["values"]
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
    scored_df = PipelineModel.load(path).transform(df)
    return scored_df.where(F.exists(values, lambda x: x != 0)).select(
        *passthrough_cols,
        F.col("prediction").cast("long").alias("cluster_no"),
        norm.alias("vector_length"),
    )


def read_pipeline_model(spark: SparkSession, path: str, name: str) -> ClusterModel:
    """Load the Spark ML model at ``path`` and convert it with :func:`from_pipeline_model`."""
    storage.require_path(spark, path, "the Spark ML model")
    return from_pipeline_model(PipelineModel.load(path), name)


def from_pipeline_model(pipeline: PipelineModel, name: str) -> ClusterModel:
    """Convert a fitted k-means pipeline, flat or nested, to a ``ClusterModel`` without refitting.

    Its stages must be string indexers and one-hot encoders, then an assembler with numeric columns
    first, a standard scaler and k-means. Cluster assignments are preserved.
    """
    match list(_flatten_stages(pipeline)):
        case [
            *encoding_stages,
            VectorAssembler() as assembler,
            StandardScalerModel() as scaler,
            KMeansModel() as kmeans,
        ]:
            slot_metadata = _get_slot_metadata(encoding_stages, assembler)
        case _:
            raise ModelError(
                "The pipeline must end in an assembler, a scaler and k-means."
            )

    std_devs = scaler.std.toArray() if scaler.getWithStd() else np.ones(len(scaler.std))
    if len(slot_metadata) != len(std_devs):
        raise ModelError(
            "The pipeline assembles more than numbers and known categories."
        )
    centres = np.array(kmeans.clusterCenters())
    if scaler.getWithMean():
        if kmeans.getDistanceMeasure() != EUCLIDEAN:
            raise ModelError("A cosine model of centred vectors cannot be taken over.")
        centres += scaler.mean.toArray() / np.where(std_devs > 0, std_devs, np.inf)
    settings = KMeansSettings(
        k=kmeans.getK(),
        distance_measure=kmeans.getDistanceMeasure(),
        max_iter=kmeans.getMaxIter(),
        tol=kmeans.getTol(),
        seed=kmeans.getSeed(),
        init_mode=kmeans.getInitMode(),
        init_steps=kmeans.getInitSteps(),
    )
    slots = tuple(
        Slot(*metadata, float(std_dev))
        for metadata, std_dev in zip(slot_metadata, std_devs)
    )
    return ClusterModel(name, settings, Preprocessing(slots), centres)


def _flatten_stages(pipeline: PipelineModel) -> Iterator[Transformer]:
    for stage in pipeline.stages:
        yield from (
            _flatten_stages(stage) if isinstance(stage, PipelineModel) else [stage]
        )


def _get_input_output_columns(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]


def _starts_with_prefix_stage(encoding_stages: list[Transformer]) -> bool:
    match encoding_stages:
        case [SQLTransformer() as first_stage, StringIndexerModel() as indexer, *_]:
            features = [
                column.removeprefix(_CATEGORY_PREFIX)
                for column, _ in _get_input_output_columns(indexer)
            ]
            return first_stage.getStatement() == _marking(features)
    return False


def _get_slot_metadata(
    encoding_stages: list[Transformer], assembler: VectorAssembler
) -> list[tuple[str, str | None]]:
    """Return the feature and category for each slot of the assembled vector."""
    slots_by_column: dict[str, list[tuple[str, str | None]]] = {}
    prefix_len = (
        len(_CATEGORY_PREFIX) if _starts_with_prefix_stage(encoding_stages) else 0
    )
    for stage in encoding_stages[1:] if prefix_len else encoding_stages:
        if isinstance(stage, StringIndexerModel):
            for (feature, column), categories in zip(
                _get_input_output_columns(stage), stage.labelsArray
            ):
                slots_by_column[column] = [
                    (
                        feature[prefix_len:],
                        (
                            label[prefix_len:]
                            if label.startswith(_CATEGORY_PREFIX[:prefix_len])
                            else None
                        ),
                    )
                    for label in categories
                ]
        elif isinstance(stage, OneHotEncoderModel):
            drops_last = stage.getDropLast() and stage.getHandleInvalid() != "keep"
            for (index_col, column), size in zip(
                _get_input_output_columns(stage), stage.categorySizes
            ):
                slots_by_column[column] = slots_by_column.get(index_col, [])[
                    : size - drops_last
                ]
        else:
            raise ModelError(
                f"A pipeline with a {type(stage).__name__} cannot be taken over."
            )
    input_cols = assembler.getInputCols()
    return [
        metadata
        for column in input_cols
        for metadata in slots_by_column.get(column, [(column, None)])
    ]
