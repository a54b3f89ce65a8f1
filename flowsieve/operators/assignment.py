"""Nearest-centre cluster assignment: a narrow transformation with no join or shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.errors import ModelError
from flowsieve.functions.blocks import VectorBlock
from flowsieve.functions.distances import EUCLIDEAN, NO_CLUSTER
from flowsieve.functions.sql import quoted, string_array
from flowsieve.models import ClusterModel
from flowsieve.operators.points import Points


def check_encoding(points: Points, models: Sequence[ClusterModel]) -> None:
    """Raise ``ModelError`` if any model's vector layout or scaling does not match the points."""
    for model in models:
        if not model.preprocessing.matches(points.preprocessing):
            raise ModelError(
                f"The rows were not encoded with the preprocessing of {model.name!r}."
            )


def assign_per_model(points: Points, models: Sequence[ClusterModel]) -> DataFrame:
    """Assign clusters for all models in a single pass, returning one row per point and model.

    Adds ``model_name``, ``cluster_no`` (the lowest on ties), ``distance`` by the model's measure,
    and ``cost`` (squared Euclidean distance, or cosine distance unchanged). The last three are null
    for rows with a missing numeric value, and for zero vectors under cosine distance.
    """
    check_encoding(points, models)
    assigners = [model.grouping for model in models]

    def assign_block(block: VectorBlock):
        for model_no, assigner in enumerate(assigners):
            clusters = assigner.clusters(block)
            costs = assigner.costs(block, clusters)
            distances = np.sqrt(costs) if assigner.measure == EUCLIDEAN else costs
            is_unassigned = clusters == NO_CLUSTER
            results = [
                pa.array(values, mask=is_unassigned)
                for values in (clusters, distances, costs)
            ]
            yield np.full(len(clusters), model_no, "i4"), *results

    schema = "model_no int, cluster_no bigint, distance double, cost double"
    return points.map_blocks(assign_block, schema).selectExpr(
        *map(quoted, points.carried),
        f"{string_array(model.name for model in models)}[model_no] as model_name",
        "cluster_no",
        "distance",
        "cost",
    )


def assign_to_clusters(points: Points, model: ClusterModel) -> DataFrame:
    """Assign clusters using a single model. See :func:`assign_per_model`."""
    return assign_per_model(points, [model]).drop("model_name")


def assign_rows(
    df: DataFrame, model: ClusterModel, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Encode raw batch or streaming rows with the model's preprocessing and assign clusters."""
    return assign_to_clusters(
        Points.of(df, model.preprocessing, passthrough_cols), model
    )


def assign_valid_rows(
    df: DataFrame, model: ClusterModel, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`assign_rows` and drop rows that cannot be assigned to a cluster."""
    return assign_rows(df, model, passthrough_cols).where("cluster_no is not null")
