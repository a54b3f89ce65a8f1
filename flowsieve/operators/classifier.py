"""Cluster-based classification: each cluster predicts the majority class of its labelled rows."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from flowsieve.functions.labels import NORMAL
from flowsieve.functions.sql import quoted, string_array
from flowsieve.models import ClusterModel
from flowsieve.operators.assignment import assign_rows, assign_valid_rows
from flowsieve.operators.labels import with_class
from flowsieve.operators.profiles import (
    build_contingency_table,
    label_clusters_by_majority,
)
from flowsieve.sources.model_store import ModelStore

CLUSTER_NAMES = "cluster_names"


def build_history_contingency(history: DataFrame, model: ClusterModel) -> DataFrame:
    """Build the cluster-by-class contingency table from labelled rows that can be assigned."""
    return build_contingency_table(
        assign_valid_rows(with_class(history), model, ["class_name"])
    )


class Classifier(NamedTuple):
    """A cluster model with a class label for each cluster."""

    model: ClusterModel
    cluster_names: tuple[str, ...]

    @classmethod
    def from_map(cls, model: ClusterModel, labels_df: DataFrame) -> Self:
        """Build a classifier from a table mapping ``cluster_no`` to ``predicted_class``."""
        label_by_cluster = dict(
            labels_df.select("cluster_no", "predicted_class").collect()
        )
        return cls(model, tuple(label_by_cluster[i] for i in range(len(model.centres))))

    @classmethod
    def from_history(cls, model: ClusterModel, history: DataFrame) -> Self:
        """Label each cluster with the majority class of the labelled rows assigned to it."""
        return cls.from_map(
            model,
            label_clusters_by_majority(
                build_history_contingency(history, model), model
            ),
        )

    @classmethod
    def load(cls, store: ModelStore, name: str) -> Self:
        """Load a saved model together with its cluster labels."""
        saved = store.as_saved(name)
        return cls.from_map(saved.load(name), saved.table(name, CLUSTER_NAMES))

    def verdicts(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return each row's cluster, distance, predicted class and attack flag.

        All four are null for rows with a missing numeric value.
        """
        prediction_expr = f"get({string_array(self.cluster_names)}, int(cluster_no))"
        return assign_rows(df, self.model, passthrough_cols).selectExpr(
            *map(quoted, passthrough_cols),
            "cluster_no",
            "distance",
            f"{prediction_expr} as predicted_class",
            f"{prediction_expr} != '{NORMAL}' as is_attack",
        )
