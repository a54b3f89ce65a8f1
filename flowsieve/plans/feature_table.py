"""Build and save the table of scaled feature vectors shared by all models, and its preprocessing."""

import logging

from pyspark.sql import DataFrame

from flowsieve.frames import materialize, run_concurrently
from flowsieve.functions.labels import is_attack
from flowsieve.layout import FeatureLayout
from flowsieve.operators.features import (
    describe_scaling,
    fit_preprocessing,
    build_preprocessing,
    compute_slot_statistics,
)
from flowsieve.operators.labels import class_dictionary, with_class, with_class_index
from flowsieve.operators.points import FEATURES, Points
from flowsieve.operators.splits import IS_TRAIN, split_by_hash
from flowsieve.sources.model_store import ModelStore

FEATURE_TABLE = "feature_table"
PREPROCESSING = "preprocessing"

log = logging.getLogger(__name__)


def fit_and_save_preprocessing(
    train_df: DataFrame, layout: FeatureLayout, store: ModelStore
) -> DataFrame:
    """Fit and save a standalone ``preprocessing``, and return the scaling of each feature slot."""
    statistics = compute_slot_statistics(train_df, layout)
    store.save_preprocessing(PREPROCESSING, build_preprocessing(statistics))
    return describe_scaling(train_df.sparkSession, statistics)


def build_feature_table(connections_df: DataFrame, store: ModelStore) -> DataFrame:
    """Derive ``split``, ``class_index``, ``is_attack`` and ``features`` for labelled connections.

    The table is partitioned by split and saved as ``feature_table`` atomically with the
    preprocessing and the class dictionary, so all three always come from the same run. The
    preprocessing is fitted on training rows only.
    """
    layout = FeatureLayout.of(connections_df)
    examples_df = split_by_hash(with_class(connections_df.where(layout.is_complete())))
    preprocessing, class_dictionary_df, n_connections = run_concurrently(
        connections_df.sparkSession,
        [
            lambda: fit_preprocessing(examples_df.where(IS_TRAIN), layout),
            lambda: materialize(class_dictionary(examples_df)),
            connections_df.count,
        ],
    )
    n_dropped = n_connections - class_dictionary_df.selectExpr("sum(n_rows)").first()[0]
    log.info(
        "Left out %d connections without a class or with a missing number", n_dropped
    )

    vectors_df = Points.of(
        examples_df, preprocessing, ["conn_id", "split", "class_name"]
    ).vectors()
    features_df = with_class_index(vectors_df, class_dictionary_df).select(
        "conn_id", "class_index", is_attack().alias("is_attack"), FEATURES, "split"
    )
    tables = {
        "features": features_df.write.partitionBy("split"),
        "class_dictionary": class_dictionary_df,
    }
    store.save_preprocessing(FEATURE_TABLE, preprocessing, tables, n_left_out=n_dropped)
    return store.table(FEATURE_TABLE, "features")
