"""Tests for metrics in undefined cases and at row counts beyond those of the test tables."""

import numpy as np
from pytest import approx

from flowsieve.frames import create_local_df
from flowsieve.operators import roc
from flowsieve.operators.points import Points
from flowsieve.operators.profiles import with_predicted_class
from tests import brute_force as bf
from tests.comparing import collect_sorted
from tests.small_data import FEATURES_SCHEMA, MODEL, PREPROCESSING

TRILLION = 10**12


def test_predicted_class_uses_only_training_rows(spark):
    rows = [
        (0, "train", "b", 2),
        (0, "train", "a", 2),
        (0, "test", "c", 9),
        (1, "test", "c", 1),
    ]
    schema = "cluster_no bigint, split string, class_name string, n_rows bigint"
    counts_df = create_local_df(spark, rows, schema)

    predictions = collect_sorted(
        with_predicted_class(counts_df), "cluster_no", "predicted_class"
    )
    assert set(predictions) == {(0, "a"), (1, "unknown")}


def test_roc_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(1)
    attack_scores = np.concatenate(
        [rng.exponential(2, 2_000).round(2), np.full(1_500, 0.5)]
    )
    normal_scores = np.concatenate(
        [rng.exponential(1, 2_000).round(2), np.full(500, 0.5)]
    )
    rows = [(1, "scan", score) for score in attack_scores] + [
        (1, "normal", score) for score in normal_scores
    ]
    rows.append((2, "rare", 0.5))
    scored_df = create_local_df(spark, rows, "id int, class_name string, score double")

    exact = collect_sorted(roc.compute_exact_auc(scored_df, ["id"]))
    assert exact == [
        (1, 3_500, 2_500, approx(bf.auc(attack_scores, normal_scores))),
        (2, 1, 0, None),
    ]
    assert collect_sorted(
        roc.estimate_auc_by_class(scored_df), "class_name", "auc"
    ) == [
        ("rare", approx(bf.auc(np.array([0.5]), normal_scores), abs=0.006)),
        ("scan", approx(bf.auc(attack_scores, normal_scores), abs=0.006)),
    ]


def test_roc_metrics_are_empty_without_majority_normal_cluster(spark):
    rows = [(1.0, "web", 0.0, 0.0, name) for name in ("normal", "scan")]
    labelled_df = create_local_df(spark, rows, f"{FEATURES_SCHEMA}, class_name string")
    scored_df = roc.score_distance_from_normal(
        Points.of(labelled_df, PREPROCESSING, ["class_name"]), MODEL
    )

    assert (
        collect_sorted(roc.compute_roc_curve(scored_df))
        == collect_sorted(roc.estimate_auc_by_class(scored_df))
        == []
    )
