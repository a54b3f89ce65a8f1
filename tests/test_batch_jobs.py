"""Tests for batch job outputs and recovery after an interruption."""

from dataclasses import replace

import numpy as np
import pytest

from flowsieve.frames import create_local_df
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.points import Points
from flowsieve.plans.feature_table import FEATURE_TABLE, build_feature_table
from flowsieve.plans.label_table import LabelTable
from flowsieve.plans.refinement import refine_model
from flowsieve.plans.scoring import (
    detect_from_normal_only,
    write_assignments,
    write_cluster_names,
)
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import VersionedOutput, read_output
from tests.comparing import assert_same_rows, records, collect_sorted
from tests.small_data import (
    FEATURES_SCHEMA,
    MODEL,
    PREPROCESSING,
    make_timestamp,
    make_reviews_df,
    make_separable_df,
)
from tests.stopping import stopped_after


def test_builds_classifier_from_stored_cluster_names(spark, tmp_path):
    df = make_separable_df(spark)
    write_cluster_names(df, MODEL, str(tmp_path))
    write_cluster_names(df.where("class_name = 'scan'"), MODEL, str(tmp_path))
    names_df = read_output(spark, f"{tmp_path}/cluster_names/2")

    assert Classifier.from_map(MODEL, names_df).cluster_names == ("scan", "unknown")


def test_interrupted_refinement_resumes_from_last_iteration(spark, tmp_path):
    df = create_local_df(
        spark, [(float(i), "web", 0.0, 0.0) for i in range(301)], FEATURES_SCHEMA
    )
    points = Points.of(df, PREPROCESSING)
    store = ModelStore(spark, f"{tmp_path}/stopped")
    expected_df = refine_model(
        points, MODEL, ModelStore(spark, f"{tmp_path}/undisturbed")
    )
    store.save(MODEL)
    with stopped_after(ModelStore, "save", 3):
        refine_model(points, MODEL, store)
    assert store.names() == ["2"]

    assert_same_rows(refine_model(points, MODEL, store), expected_df)
    checkpoints = VersionedOutput(spark, f"{store.folder}/_refinements/2-refined")
    assert checkpoints.latest().number == expected_df.first().n_rounds > 3
    assert store.names() == ["2", "2-refined"]
    assert store.load("2").centres.tolist() == MODEL.centres.tolist()


def test_write_assignments_overwrites_only_rows_of_given_model(spark, tmp_path):
    points = Points.of(
        create_local_df(spark, [(3.0, "web", 0.0, 0.0)], FEATURES_SCHEMA), PREPROCESSING
    )
    write_assignments(points, [MODEL, replace(MODEL, name="other")], str(tmp_path))
    stored_df = write_assignments(
        points, [replace(MODEL, centres=MODEL.centres[::-1])], str(tmp_path)
    )

    assert collect_sorted(stored_df, "model_name", "cluster_no", "cost") == [
        ("2", 1, 4),
        ("other", 0, 4),
    ]


def test_feature_table_is_saved_with_preprocessing_and_metadata(spark, tmp_path):
    labelled_df = make_separable_df(spark).selectExpr(
        "* except (class_name, split)",
        "if(conn_id < 2, '.', concat(class_name, '.')) as label",
    )
    store = ModelStore(spark, str(tmp_path))
    features_df = build_feature_table(labelled_df, store)

    assert (features_df.count(), store.note(FEATURE_TABLE, "n_left_out")) == (598, 2)
    assert {file.split("/")[-2] for file in features_df.inputFiles()} == {
        "split=train",
        "split=test",
    }
    assert (
        store.load_preprocessing(FEATURE_TABLE).width
        == features_df.first().features.size
        == 6
    )
    dictionary = collect_sorted(
        store.table(FEATURE_TABLE, "class_dictionary"), "class_index", "class_name"
    )
    assert dictionary == [(0, "scan"), (1, "guess"), (2, "normal")]


def test_merge_handles_late_duplicate_and_unmatched_reviews(spark, tmp_path):
    labels = LabelTable(spark, str(tmp_path))
    live_df = spark.range(3, 5).toDF("conn_id")
    labels.start(
        create_local_df(
            spark, [(1, "normal."), (2, ".")], "conn_id bigint, label string"
        )
    )
    newer_df = make_reviews_df(
        spark,
        [
            (10, 1, make_timestamp(2), "scan."),
            (11, 3, make_timestamp(2), "a"),
            (12, 4, make_timestamp(2), "b"),
        ],
    )
    older_df = make_reviews_df(
        spark, [(20, 1, make_timestamp(1), "flood."), (21, 2, make_timestamp(1), None)]
    )
    for batch_df in (newer_df, older_df, newer_df):
        labels.merge(batch_df, live_df.where("conn_id = 3"))
    expected = [
        (1, "scan", "updated", 10),
        (2, None, "original", None),
        (3, "a", "inserted", 11),
    ]
    assert collect_sorted(labels.current()) == expected
    assert collect_sorted(labels.set_aside(), "review_id") == [(12,)]

    labels.merge(labels.set_aside(), live_df)
    assert collect_sorted(labels.current()) == [*expected, (4, "b", "inserted", 12)]
    assert labels.set_aside().isEmpty()
