"""Tests for the number of input scans and tasks used by the fitting jobs."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from flowsieve.frames import create_local_df
from flowsieve.models import KMeansSettings
from flowsieve.operators.features import fit_preprocessing
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import compute_centre_updates
from flowsieve.operators.splits import IS_TEST, IS_TRAIN
from flowsieve.plans import fitting
from flowsieve.sources.model_store import ModelStore
from tests.small_data import (
    FEATURES_SCHEMA,
    LAYOUT,
    PREPROCESSING,
    make_timestamp,
    make_live_df,
    make_reviews_df,
    make_separable_df,
    make_separable_rows,
)
from tests.stopping import SimulatedFailure
from tests.test_plans import settings

SMALL_SETTINGS = KMeansSettings(k=2, max_iter=2)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator that counts its full scans."""
    scan_count = df.sparkSession.sparkContext.accumulator(0.0)
    n_rows = df.count()

    def count_scans(batches):
        for batch in batches:
            scan_count.add(batch.num_rows / n_rows)
            yield batch

    return df.mapInArrow(count_scans, df.schema), scan_count


def test_cached_count_is_reused_only_for_the_same_rows(spark):
    df = make_separable_df(spark)
    n_train = df.where(IS_TRAIN).count()
    points = Points.of(df, PREPROCESSING, ["split"]).with_count(n_train, IS_TRAIN)
    train = points.where(IS_TRAIN)

    assert (points.count(), points.where(IS_TEST).count()) == (600, 600 - n_train)
    assert (train.carrying().count(), train.where(IS_TEST).count()) == (n_train, 0)
    assert train.with_frame(train.frame.limit(5)).count() == 5


def test_retrain_avoids_recount_and_empty_partitions(spark, tmp_path):
    labelled_df = make_separable_df(spark).selectExpr(
        "conn_id", *LAYOUT.names, "class_name as label"
    )
    history_df, scan_count = with_scan_counter(labelled_df)
    live_df = make_live_df(
        spark, [(700, 1.0, make_timestamp(1), make_timestamp(1))] * 2
    )
    reviews_df = make_reviews_df(spark, [(1, 700, make_timestamp(2), "scan.")])

    def fake_fit(points: Points, _):
        scans_before = scan_count.value
        assert points.frame.rdd.getNumPartitions() < 20
        assert (points.count(), scan_count.value) == (601, scans_before)
        raise SimulatedFailure

    with (
        settings(spark, {"spark.sql.shuffle.partitions": "50"}),
        patch.object(fitting, "fit_kmeans", fake_fit),
        pytest.raises(SimulatedFailure),
    ):
        fitting.retrain(
            history_df, live_df, reviews_df, ModelStore(spark, str(tmp_path))
        )


@pytest.mark.parametrize("measure, n_rows", [("euclidean", 602), ("cosine", 600)])
def test_restarts_compute_costs_without_extra_scan(spark, tmp_path, measure, n_rows):
    zero_rows = [(0.0, "other", 0.0, 0.0)] * 2
    features_df = create_local_df(
        spark, [row[:-1] for row in make_separable_rows()] + zero_rows, FEATURES_SCHEMA
    )
    preprocessing = fit_preprocessing(make_separable_df(spark), LAYOUT)
    (tracked_df, scan_count), store = with_scan_counter(features_df), ModelStore(
        spark, str(tmp_path)
    )
    points = Points.of(tracked_df, preprocessing)
    fit_settings = replace(SMALL_SETTINGS, distance_measure=measure)
    (best,) = (
        fitting.fit_with_restarts(points, [1, 2], store, fit_settings)
        .where("is_best")
        .collect()
    )
    (update,) = compute_centre_updates(
        Points.of(features_df, preprocessing), [store.load("2")]
    )

    assert (best.n_rows, best.cost) == (
        n_rows,
        pytest.approx(update.costs.sum(), rel=1e-12),
    )
    assert scan_count.value == pytest.approx(2)
