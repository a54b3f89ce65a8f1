"""Test model reproducibility, export, backtesting, hierarchies and projection against brute force."""

import subprocess
import sys
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pytest import approx

from flowsieve.frames import create_local_df
from flowsieve.functions.blocks import sort_within_chunks
from flowsieve.models import KMeansSettings
from flowsieve.operators.hierarchy import describe_hierarchy, fit_hierarchy
from flowsieve.operators.kmeans import fit_kmeans
from flowsieve.operators.points import Points, get_default_partition_count
from flowsieve.queries import training
from flowsieve.queries.tables import TrafficTables
from flowsieve.sources.spark_ml import export_models, read_pipeline_model
from tests import brute_force as bf
from tests.comparing import records, collect_sorted
from tests.small_data import (
    FEATURES_SCHEMA,
    LAYOUT,
    MODEL,
    PREPROCESSING,
    make_separable_df,
)
from tests.test_kmeans_queries import assert_converged

PLAIN_SPARK_JOB = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", False).getOrCreate()
row = spark.sql("select 90D sent, 'web' service, 0D failures, 0D peers")
print(PipelineModel.load(sys.argv[1]).transform(row).first().prediction, "flowsieve" in sys.modules)
"""


def make_web_df(spark, *pairs):
    return create_local_df(
        spark, [(sent, "web", failures, 0) for sent, failures in pairs], FEATURES_SCHEMA
    )


def test_fit_is_independent_of_input_partitioning(spark, tables):
    traffic_tables = TrafficTables(spark, tables)
    baseline, *other_models = (
        fit_kmeans(
            traffic_tables.points(traffic_tables.complete.repartition(n)),
            KMeansSettings(k=8),
        )
        for n in (1, 3, 9)
    )

    assert all(
        model.centres == approx(baseline.centres, abs=1e-9) for model in other_models
    )
    assert (
        baseline.settings.n_partitions
        == get_default_partition_count(1)
        < get_default_partition_count(10**9)
    )


def test_refit_from_recorded_settings_reproduces_model(spark, tables, traffic):
    original, replay = records(training.reproduce_fit(spark, tables), "run_name")
    points = bf.vectors(traffic.complete, traffic.slots)

    assert list(original.values())[:7] == [
        "original",
        23,
        "euclidean",
        20,
        1e-4,
        42,
        "k-means||",
    ]
    assert list(original.values())[1:11] == list(replay.values())[1:11]
    assert (replay["n_partitions"], replay["n_rows"]) == (100, len(points))
    assert np.array(replay["centres"]) == approx(
        np.array(original["centres"]), abs=1e-9
    )
    assert replay["cost"] == approx(bf.costs(points, replay["centres"]).sum())
    assert_converged(points, replay["centres"])


def test_exported_models_assign_rows_to_nearest_centre(spark, tables, traffic):
    rows = records(training.export_portable_models(spark, tables), "conn_id")
    points = bf.vectors(traffic.complete_live, traffic.slots)
    points = points[points.any(axis=1)]

    for name, centres in traffic.centres.items():
        model_rows = [row for row in rows if row["model_name"] == name]
        distances = bf.pairwise_distances(
            points, centres, traffic.settings[name]["distance_measure"]
        )
        assert list(bf.column(model_rows, "cluster_no")) == list(
            distances.round(12).argmin(axis=1)
        )
        assert bf.column(model_rows, "vector_length") == approx(
            np.linalg.norm(points, axis=1)
        )


def test_export_overwrites_previous_model_and_loads_without_flowsieve(spark, tmp_path):
    export_models(
        spark, [replace(MODEL, centres=MODEL.centres[::-1])], LAYOUT, str(tmp_path)
    )
    (path,) = export_models(spark, [MODEL], LAYOUT, str(tmp_path)).values()
    command = [sys.executable, "-c", PLAIN_SPARK_JOB, path]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    refitted_model = Pipeline.load(f"{tmp_path}/recipe").fit(make_separable_df(spark))

    assert result.stdout.split()[-2:] == ["1", "False"]
    assert read_pipeline_model(spark, path, "2").preprocessing == PREPROCESSING
    assert refitted_model.stages[-1].getK() == 23


def test_backtest_evaluates_each_week_with_model_fitted_on_prior_weeks(
    spark, tables, traffic
):
    rows = records(training.backtest_weekly_refit(spark, tables), "week_start")
    dated_rows = [row for row in traffic.examples if row["started_at"]]
    week_starts = [
        row["started_at"].date() - timedelta(row["started_at"].weekday())
        for row in dated_rows
    ]

    assert [row["week_start"] for row in rows] == sorted(set(week_starts))[1:]
    for row in rows:
        train_rows = [
            example
            for example, week in zip(dated_rows, week_starts)
            if week < row["week_start"]
        ]
        test_rows = [
            example
            for example, week in zip(dated_rows, week_starts)
            if week == row["week_start"]
        ]
        train, test = (
            bf.vectors(examples, bf.fit_slots(train_rows))
            for examples in (train_rows, test_rows)
        )
        clusters, classes = bf.assign_clusters(train, row["centres"]), bf.column(
            train_rows, "class_name"
        )
        cluster_names = np.array(
            [
                bf.most_frequent(classes[clusters == cluster_no])
                for cluster_no in range(23)
            ]
        )
        y_pred = cluster_names[bf.assign_clusters(test, row["centres"])]
        y_true = bf.column(test_rows, "class_name")

        assert (row["n_train"], row["n_test"]) == (len(train_rows), len(test_rows))
        assert row["n_correct"] == sum(y_pred == y_true)
        assert row["n_false_alarms"] == sum((y_true == "normal") & (y_pred != "normal"))
        assert row["n_missed"] == sum((y_true != "normal") & (y_pred == "normal"))
        assert_converged(train, row["centres"])


def test_hierarchy_sizes_and_costs_match_brute_force(spark, tables, traffic):
    nodes = records(training.cluster_hierarchy(spark, tables), "node_no")
    points_by_node = {0: bf.vectors(traffic.complete, traffic.slots)}
    leaf_costs = []
    for node in nodes:
        points = points_by_node[node["node_no"]]
        assert node["n_rows"] == len(points)
        assert node["cost"] == approx(((points - node["centre"]) ** 2).sum(), abs=1e-6)
        if children := [
            child for child in nodes if child["parent_no"] == node["node_no"]
        ]:
            assignments = bf.assign_clusters(points, bf.column(children, "centre"))
            points_by_node |= {
                children[i]["node_no"]: points[assignments == i] for i in (0, 1)
            }
        else:
            leaf_costs.append((node["cost"], bf.scatter(points)))
    cost, min_cost = np.sum(leaf_costs, axis=0)

    assert (len(nodes), len(leaf_costs)) == (45, 23)
    assert nodes[0]["centre"] == approx(points_by_node[0].mean(axis=0))
    assert 0.98 * cost <= min_cost and cost < 0.85 * nodes[0]["cost"]


@pytest.mark.parametrize(
    "values, sizes", [([0.1] * 3, [3]), ([0.1] * 3 + [5], [1, 3, 4])]
)
def test_hierarchy_does_not_split_identical_rows(spark, values, sizes):
    points = Points.of(
        make_web_df(spark, *((sent, 0) for sent in values)), PREPROCESSING
    )
    nodes_df = describe_hierarchy(
        points, fit_hierarchy(points, KMeansSettings(max_iter=2))
    )

    assert [n_rows for (n_rows,) in collect_sorted(nodes_df, "n_rows")] == sizes


def test_sort_within_chunks_preserves_all_rows(monkeypatch):
    monkeypatch.setattr("flowsieve.functions.blocks._ORDERED_BYTES", 32)
    values = [[4, 3], [], [2, 1], [None, 0]]
    batches = [
        pa.record_batch({"x": pa.array(batch_values, pa.int64())})
        for batch_values in values
    ]
    sorted_table = pa.Table.from_batches(sort_within_chunks(batches, "x"))

    assert sorted_table["x"].to_pylist() == [1, 2, 3, 4, 0, None]
