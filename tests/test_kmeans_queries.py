"""Test queries that fit or update centres against brute-force results from the returned centres."""

import math
from itertools import groupby, pairwise

import numpy as np
from pytest import approx

from flowsieve.queries import detection, streams, training
from tests import brute_force as bf
from tests.comparing import records


def assert_converged(points: np.ndarray, centres) -> None:
    updated_centres = bf.update_centres(points, centres)
    assert (
        bf.costs(points, updated_centres).sum()
        >= 0.98 * bf.costs(points, centres).sum()
    )


def assert_sizes_and_costs(
    rows: list[dict], points: np.ndarray, measure="euclidean"
) -> None:
    centres = bf.column(rows, "centre")
    clusters = bf.assign_clusters(points, centres, measure)
    costs = bf.costs(points, centres, measure)
    assert [row["cluster_no"] for row in rows] == list(range(len(rows)))
    assert list(bf.column(rows, "n_rows")) == list(
        np.bincount(clusters, minlength=len(rows))
    )
    cluster_costs = np.bincount(clusters, costs, len(rows))
    assert bf.column(rows, "cost") == approx(cluster_costs, rel=1e-9, abs=1e-9)


def test_fit_kmeans_converges_to_cluster_means(spark, tables, traffic):
    rows = records(training.fit_kmeans(spark, tables), "conn_id")
    points = bf.vectors(traffic.complete, bf.fit_slots(traffic.complete))
    clusters = bf.column(rows, "cluster_no")
    cost = bf.column(rows, "sq_distance").sum()
    min_cost = sum(
        bf.scatter(points[clusters == cluster_no]) for cluster_no in set(clusters)
    )

    assert list(bf.column(rows, "conn_id")) == list(
        bf.column(traffic.complete, "conn_id")
    )
    assert set(clusters) == set(range(23))
    assert (
        min_cost * (1 - 1e-9) <= cost <= min(1.02 * min_cost, 0.85 * bf.scatter(points))
    )
    patterns = list(map(bf.pattern, traffic.complete))
    assert len(set(zip(patterns, clusters))) == len(set(patterns))


def test_cosine_fit_skips_zero_vectors(spark, tables, traffic, caplog):
    caplog.set_level("INFO", "flowsieve")
    rows = records(training.fit_kmeans_cosine(spark, tables), "cluster_no")
    points = bf.vectors(traffic.complete, bf.fit_slots(traffic.complete))
    nonzero_points = points[points.any(axis=1)]

    assert len(nonzero_points) < len(points)
    assert (
        f"Left out {len(points) - len(nonzero_points)} all-zero vectors" in caplog.text
    )
    assert np.linalg.norm(bf.column(rows, "centre"), axis=1) == approx(np.ones(23))
    assert_sizes_and_costs(rows, nonzero_points, "cosine")


def test_restarts_mark_lowest_cost_run_as_best(spark, tables, traffic):
    rows = records(training.kmeans_restarts(spark, tables), "cost", "seed")
    points = bf.vectors(traffic.complete, traffic.slots)

    assert sorted(row["seed"] for row in rows) == [42, 43, 44, 45, 46]
    assert [row["is_best"] for row in rows] == [True, False, False, False, False]
    assert rows[0]["cost"] < rows[-1]["cost"]
    for row in rows:
        assert row["n_rows"] == len(points)
        assert row["cost"] == approx(bf.costs(points, row["centres"]).sum())
        assert_converged(points, row["centres"])


def test_model_fitted_on_sample_is_scored_on_all_rows(spark, tables, traffic):
    rows = records(training.fit_reduced_score_full(spark, tables), "cluster_no")
    n_rows = len(traffic.complete)

    assert abs(bf.column(rows, "n_sampled").sum() - n_rows / 10) <= 1.5 * math.sqrt(
        n_rows
    )
    assert_sizes_and_costs(rows, bf.vectors(traffic.complete, traffic.slots))


def test_sweep_scores_match_brute_force(spark, tables, traffic):
    rows = records(training.kmeans_sweep(spark, tables), "k")
    slots = bf.fit_slots(bf.filter_by_split(traffic.examples, "train"))
    train, test = (
        bf.vectors(bf.filter_by_split(traffic.examples, s), slots)
        for s in ("train", "test")
    )

    assert (
        [row["k"] for row in rows]
        == [len(row["centres"]) for row in rows]
        == [2, 23, 100, 150]
    )
    assert all(prev["train_cost"] > curr["train_cost"] for prev, curr in pairwise(rows))
    for row in rows:
        assert row["test_silhouette"] == approx(
            bf.mean_silhouette(test, row["centres"])
        )
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        assert row["train_cost"] == approx(bf.costs(train, row["centres"]).sum())
        assert_converged(train, row["centres"])


def test_tuning_selects_highest_validation_silhouette(spark, tables, traffic):
    rows = records(training.tune_kmeans(spark, tables))
    train = bf.filter_by_split(traffic.examples, "train", with_validation=True)
    held_out = bf.filter_by_split(traffic.examples, "validation", with_validation=True)
    validation = bf.vectors(held_out, bf.fit_slots(train))

    assert len({(row["distance_measure"], row["k"]) for row in rows}) == len(rows) == 8
    for row in rows:
        expected = bf.mean_silhouette(
            validation, row["centres"], row["distance_measure"]
        )
        assert (row["n_train"], row["n_validation"]) == (len(train), len(validation))
        assert row["silhouette"] == approx(expected)
    (best,) = [row for row in rows if row["is_best"]]
    assert best["silhouette"] == max(row["silhouette"] or -1 for row in rows)


def test_refinement_matches_reference_kmeans(spark, tables, traffic):
    rows = records(training.refine_saved_centres(spark, tables), "cluster_no")
    points = bf.vectors(traffic.complete, traffic.slots)
    settings = traffic.settings["23"]
    centres, n_iter = bf.run_kmeans(
        points, traffic.centres["23"], settings["max_iter"], settings["tol"]
    )

    assert bf.column(rows, "centre") == approx(centres, rel=1e-9, abs=1e-9)
    assert {row["n_rounds"] for row in rows} == {n_iter}
    assert_sizes_and_costs(rows, points)


def test_each_iteration_limit_matches_independent_run(spark, tables, traffic):
    rows = records(
        training.tune_iteration_limit(spark, tables), "model_name", "max_iter"
    )
    train, validation = (
        bf.vectors(
            bf.filter_by_split(traffic.complete, split, with_validation=True),
            traffic.slots,
        )
        for split in ("train", "validation")
    )

    assert len(rows) == 12
    for row in rows:
        centres, n_iter = bf.run_kmeans(
            train, traffic.centres[row["model_name"]], row["max_iter"], 1e-4
        )
        assert row["n_rounds"] == n_iter
        assert row["train_cost"] == approx(bf.costs(train, centres).sum())
        assert row["silhouette"] == approx(bf.mean_silhouette(validation, centres))
    for _, trials in groupby(rows, key=lambda row: row["model_name"]):
        trials = sorted(trials, key=lambda row: -round(row["silhouette"] or -2, 6))
        assert [row["is_best"] for row in trials] == [True, False, False]


def test_retraining_uses_reviewed_labels(spark, tables, traffic):
    rows = records(training.retrain_after_reviews(spark, tables), "cluster_no")
    relabelled = [
        row
        | {"class_name": traffic.reviewed.get(row["conn_id"], row.get("class_name"))}
        for row in traffic.complete + traffic.complete_live
    ]
    train_rows = [row for row in relabelled if row["class_name"]]
    points = bf.vectors(train_rows, bf.fit_slots(train_rows))
    centres = bf.column(rows, "centre")
    clusters = bf.assign_clusters(points, centres)

    assert_converged(points, centres)
    for row in rows:
        members = [train_rows[i] for i in np.flatnonzero(clusters == row["cluster_no"])]
        assert row["n_rows"] == len(members)
        assert row["n_live"] == sum("received_at" in member for member in members)
        assert row["predicted_class"] == bf.most_frequent(
            member["class_name"] for member in members
        )


def test_reloaded_model_produces_identical_assignments(spark, tables, traffic):
    rows = records(training.model_save_reload(spark, tables), "conn_id")
    classes = bf.sort_by_frequency(row["class_name"] for row in traffic.examples)

    assert {row["cluster_before"] for row in rows} == {0, 1}
    for row, example in zip(rows, traffic.examples, strict=True):
        assert classes[row["class_index"]] == example["class_name"]
        assert row["cluster_before"] == row["cluster_after"]
        assert row["distance_before"] == row["distance_after"]


def test_normal_only_detector_flags_attacks(spark, tables, traffic):
    rows = records(detection.normal_only_detector(spark, tables), "conn_id")
    test = bf.filter_by_split(traffic.examples, "test")
    is_attack = bf.column(rows, "is_attack")
    distances = bf.column(rows, "distance")
    (threshold,) = {row["threshold"] for row in rows}

    assert list(is_attack) == [row["class_name"] != "normal" for row in test]
    assert list(bf.column(rows, "is_flagged")) == list(distances > threshold)
    assert bf.auc(distances[is_attack], distances[~is_attack]) > 0.7
    assert np.mean(distances[~is_attack] > threshold) < 0.2


def test_streaming_updates_centres_once_per_date(spark, tables, traffic):
    rows = records(streams.stream_centre_updates(spark, tables), "cluster_no")
    centres = traffic.centres["23"].copy()
    history_clusters = bf.assign_clusters(
        bf.vectors(traffic.complete, traffic.slots), centres
    )
    initial_weights = np.bincount(history_clusters, minlength=len(centres))
    weights = initial_weights.copy()
    live_rows = sorted(traffic.complete_live, key=lambda row: row["received_at"])
    for _, daily_rows in groupby(live_rows, key=lambda row: row["received_at"].date()):
        points = bf.vectors(list(daily_rows), traffic.slots)
        for point, cluster_no in zip(points, bf.assign_clusters(points, centres)):
            centres[cluster_no] = (
                weights[cluster_no] * centres[cluster_no] + point
            ) / (weights[cluster_no] + 1)
            weights[cluster_no] += 1

    assert bf.column(rows, "centre") == approx(centres, rel=1e-9, abs=1e-9)
    assert list(bf.column(rows, "weight")) == list(weights)
    assert list(bf.column(rows, "n_live")) == list(weights - initial_weights)
