"""Tests for feature encoding, scaling and model fitting on degenerate inputs."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pytest import approx

from flowsieve.errors import InputError, ModelError, TooLargeError
from flowsieve.frames import create_local_df
from flowsieve.layout import FeatureLayout
from flowsieve.models import KMeansSettings
from flowsieve.operators import features, moments
from flowsieve.operators.assignment import assign_to_clusters, assign_rows
from flowsieve.operators.kmeans import fit_kmeans
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import compute_centre_updates
from tests.comparing import collect_sorted
from tests.small_data import (
    FEATURES_SCHEMA,
    LAYOUT,
    MODEL,
    PREPROCESSING,
    make_separable_df,
)


@pytest.fixture
def gappy(spark):
    rows = [
        (-1.0, "web", 0.0, 1.0),
        (None, None, math.nan, math.inf),
        (5.0, "Web", 2.0, None),
    ]
    return create_local_df(spark, rows, FEATURES_SCHEMA)


def test_missing_numbers_are_imputed_with_means(gappy):
    assert collect_sorted(features.handle_missing_numbers(gappy, LAYOUT, "fill")) == [
        (-1, "web", 0, 1, 0),
        (2, None, 1, 1, 3),
        (5, "Web", 2, 1, 1),
    ]
    imputed_df = features.handle_missing_numbers(
        gappy.where("sent is null"), LAYOUT, "fill"
    )
    assert collect_sorted(imputed_df) == [(0, None, 0, 0, 3)]


def test_rows_with_missing_numbers_are_dropped_or_raise(gappy):
    assert collect_sorted(features.handle_missing_numbers(gappy, LAYOUT, "drop")) == [
        (-1, "web", 0, 1, 0)
    ]
    with pytest.raises(SparkRuntimeException, match="null, NaN or infinite"):
        features.handle_missing_numbers(gappy, LAYOUT, "stop").count()


def test_null_is_not_a_category_even_when_tied_with_empty_string(spark):
    rows = [
        (0.1, service, 0.0, float(i)) for i, service in enumerate(["b", None, "", "a"])
    ]
    slots = features.fit_preprocessing(
        create_local_df(spark, rows, FEATURES_SCHEMA), LAYOUT
    ).slots

    assert [slot.category for slot in slots] == [None, None, None, "", "a", "b"]
    assert [slot.std_dev for slot in slots] == [
        0,
        0,
        approx(math.sqrt(5 / 3)),
        0.5,
        0.5,
        0.5,
    ]


@pytest.mark.parametrize("column", ["sent", "service"])
def test_supports_all_numeric_or_all_categorical_features(spark, column):
    df = (
        make_separable_df(spark)
        .select(column, "class_name")
        .where("class_name != 'scan'")
    )
    preprocessing = features.fit_preprocessing(df, FeatureLayout.of(df))
    points = Points.of(df, preprocessing, ["class_name"])
    assigned_df = assign_to_clusters(points, fit_kmeans(points, KMeansSettings(k=2)))

    assert [
        cluster_no
        for cluster_no, _ in sorted(
            set(collect_sorted(assigned_df, "cluster_no", "class_name"))
        )
    ] == [0, 1]


def test_too_many_categories_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(features, "MAX_SLOTS", 5)
    with pytest.raises(TooLargeError):
        features.fit_preprocessing(make_separable_df(spark), LAYOUT)


def test_fitting_rejects_empty_input(spark):
    empty_df = create_local_df(spark, [], FEATURES_SCHEMA)
    with pytest.raises(InputError, match="no usable rows"):
        features.fit_preprocessing(empty_df, LAYOUT)
    with pytest.raises(InputError, match="no rows"):
        fit_kmeans(Points.of(empty_df, PREPROCESSING), KMeansSettings())
    assert collect_sorted(assign_rows(empty_df, MODEL)) == []


def test_fit_returns_k_centres_despite_extreme_outliers(spark):
    rows = [(float(sent), "web", 0.0, 0.0) for sent in [*range(200), 1e8, 1e14]]
    points = Points.of(create_local_df(spark, rows, FEATURES_SCHEMA), PREPROCESSING)

    assert len(fit_kmeans(points, KMeansSettings(k=9)).centres) == 9


def test_assignment_rejects_input_incompatible_with_model(gappy):
    with pytest.raises(ModelError, match="lack features.*peers"):
        assign_rows(gappy.drop("peers"), MODEL)
    with pytest.raises(ModelError, match="which features are numbers"):
        assign_rows(gappy.withColumn("sent", gappy.sent.cast("string")), MODEL)
    with pytest.raises(ModelError, match="which features are numbers"):
        assign_rows(gappy.withColumn("peers", gappy.peers.cast("string")), MODEL)
    with pytest.raises(ModelError, match="not encoded with"):
        assign_to_clusters(Points.of(gappy, PREPROCESSING.unscaled()), MODEL)


def test_cosine_assignment_ignores_centre_magnitude(spark):
    model = replace(MODEL, settings=KMeansSettings(2, "cosine"))
    scaled_model = replace(model, centres=model.centres * [[1024], [1 / 64]])
    original_df, scaled_df = (
        assign_rows(make_separable_df(spark), m) for m in (model, scaled_model)
    )

    assert collect_sorted(original_df) == collect_sorted(scaled_df)


def test_cluster_sums_match_between_direct_and_shuffle_aggregation(spark, monkeypatch):
    points = Points.of(make_separable_df(spark).repartition(7), PREPROCESSING)
    (direct,) = compute_centre_updates(points, [MODEL])
    monkeypatch.setattr(moments, "DIRECT_ENTRIES", 0)
    (shuffled,) = compute_centre_updates(points, [MODEL])

    assert list(direct.sizes) == [400, 200]
    for actual, expected in zip(shuffled, direct):
        assert actual == approx(expected)
