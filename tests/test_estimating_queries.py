"""Test approximate and randomised queries against exact values, within their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
from pytest import approx

from flowsieve.queries import detection, exploration, splits
from tests import brute_force as bf
from tests.comparing import records


def assert_split_proportions(
    rows: list[dict], groups, fractions: dict[str, float]
) -> None:
    counts_by_group = defaultdict(Counter)
    for row, group in zip(rows, groups, strict=True):
        counts_by_group[group][row["split"]] += 1
    for counts in [*counts_by_group.values(), sum(counts_by_group.values(), Counter())]:
        assert set(counts) <= set(fractions)
        for split, fraction in fractions.items():
            assert (
                abs(counts[split] - fraction * counts.total())
                <= 2 * math.sqrt(counts.total()) + 1
            )


def test_distinct_patterns(spark, tables, traffic):
    patterns = defaultdict(list)
    for row in traffic.classed:
        patterns[row["class_name"]].append(bf.pattern(row))
    rows = records(exploration.approx_distinct_patterns(spark, tables), "class_name")

    assert [row["class_name"] for row in rows] == sorted(patterns)
    for row in rows:
        assert row["n_rows"] == len(patterns[row["class_name"]])
        assert row["n_patterns"] == approx(
            len(set(patterns[row["class_name"]])), rel=0.02
        )


def test_cluster_radii(spark, tables, traffic):
    points = bf.vectors(traffic.complete, traffic.slots)
    centres = traffic.centres["23"]
    clusters = bf.assign_clusters(points, centres)
    distances = np.sqrt(bf.costs(points, centres))
    rows = records(detection.approx_cluster_radii(spark, tables), "cluster_no")

    assert {row["cluster_no"]: row["n_rows"] for row in rows} == Counter(clusters)
    for row in rows:
        for percentile in (50, 90, 99):
            cluster_distances = distances[clusters == row["cluster_no"]]
            low, high = np.percentile(
                cluster_distances,
                [percentile - 0.2, percentile + 0.2],
                method="inverted_cdf",
            )
            assert low * (1 - 1e-9) <= row[f"p{percentile}"] <= high * (1 + 1e-9)


def test_roc_auc_per_attack_class(spark, tables, traffic):
    points = bf.vectors(traffic.examples, traffic.slots)
    centres = traffic.centres["23"]
    classes = bf.column(traffic.examples, "class_name")
    clusters = bf.assign_clusters(points, centres)
    normal_clusters = [
        cluster_no
        for cluster_no in set(clusters)
        if np.mean(classes[clusters == cluster_no] == "normal") > 0.5
    ]
    scores = bf.costs(points, centres[normal_clusters])
    rows = records(detection.approx_distance_auc(spark, tables), "class_name")

    assert [row["class_name"] for row in rows] == sorted(set(classes) - {"normal"})
    for row in rows:
        attack_scores = scores[classes == row["class_name"]]
        normal_scores = scores[classes == "normal"]
        assert (row["n_rows"], row["n_normal"]) == (
            len(attack_scores),
            len(normal_scores),
        )
        assert row["auc"] == approx(bf.auc(attack_scores, normal_scores), abs=0.006)


def test_random_split_preserves_proportions_per_class_and_sensor(
    spark, tables, traffic
):
    rows = records(splits.split_stratified_random(spark, tables), "conn_id")

    assert [row["conn_id"] for row in rows] == [
        row["conn_id"] for row in traffic.classed
    ]
    for key in ("class_name", "sensor_id"):
        assert_split_proportions(
            rows, bf.column(traffic.classed, key), {"train": 0.9, "test": 0.1}
        )


def test_three_way_split_contains_each_row_exactly_once(spark, tables, traffic):
    rows = records(splits.split_train_validation_test(spark, tables), "conn_id")
    fractions = {"train": 0.81, "validation": 0.09, "test": 0.1}

    assert [row["conn_id"] for row in rows] == [
        row["conn_id"] for row in traffic.history
    ]
    assert_split_proportions(rows, bf.column(traffic.history, "sensor_id"), fractions)
