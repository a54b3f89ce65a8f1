"""Tests comparing k-means fits that share input scans with separate Spark ML fits."""

from unittest.mock import patch

import numpy as np
from pytest import approx

from flowsieve.frames import create_local_df
from flowsieve.functions.blocks import CompactBlock
from flowsieve.functions.distances import COSINE, NearestCentreAssigner
from flowsieve.functions.moments import vector_sums
from flowsieve.models import KMeansSettings
from flowsieve.operators.features import fit_preprocessing
from flowsieve.operators.kmeans import KMeans, fit_models_with_cost, fit_models
from flowsieve.operators.points import Points
from tests.small_data import FEATURES_SCHEMA, LAYOUT


def make_scattered_points(spark, n_rows: int) -> Points:
    samples = np.random.default_rng(0).exponential(size=(n_rows, 3)).tolist()
    rows = [(x, "abc"[i % 3], y, z) for i, (x, y, z) in enumerate(samples)]
    df = create_local_df(
        spark, rows + rows[:2] * 9 + [(0.0, None, 0.0, 0.0)], FEATURES_SCHEMA
    )
    return Points.of(df, fit_preprocessing(df, LAYOUT))


def test_shared_scan_centres_match_separate_fits(spark):
    points = make_scattered_points(spark, 300)
    settings = {
        "cut short": KMeansSettings(5, max_iter=3, seed=1, n_partitions=2),
        "settled": KMeansSettings(4, tol=0.2, seed=2, n_partitions=2),
        "by direction": KMeansSettings(4, COSINE, tol=0.01, seed=3, n_partitions=2),
    }
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        results = fit_models_with_cost(points, settings)

    assert {call.args[0].getMaxIter() for call in fit_spy.call_args_list} == {0}
    assert [n_rows for _, n_rows, _ in results] == [319, 319, 318]
    for (model, _, _), expected in zip(
        results, fit_models(points, settings), strict=True
    ):
        assert (model.name, vars(model.settings)) == (
            expected.name,
            vars(expected.settings),
        )
        assert model.centres == approx(expected.centres, rel=1e-12)


def test_initialisation_with_too_few_centres_is_retried(spark):
    settings = {"short": KMeansSettings(5, n_partitions=1)}
    ((model, n_rows, cost),) = fit_models_with_cost(
        make_scattered_points(spark, 2), settings
    )

    assert (model.settings.init_steps, len(model.centres), n_rows) == (8, 3, 21)
    assert cost == approx(0)


def test_equidistant_row_is_assigned_only_to_first_centre():
    block = CompactBlock(
        np.array([1]), np.array([[1.0, 2.0]]), np.array([3.0, 1.0]), np.zeros(2)
    )
    assigner = NearestCentreAssigner(np.array([[0.0, 0.0], [0.0, 2.0], [5.0, 1.0]]))

    assert vector_sums(block, [assigner]).tolist() == [[3, 0, 3], [1, 0, 2], [0, 0, 0]]
