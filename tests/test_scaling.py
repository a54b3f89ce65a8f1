"""Tests that inspect Spark plans, settings and calls for costs that only appear at scale."""

from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark.ml.clustering import BisectingKMeans

from flowsieve.models import KMeansSettings
from flowsieve.operators.hierarchy import fit_hierarchy
from flowsieve.operators.points import Points
from flowsieve.plans import evaluation
from flowsieve.plans.backtest import backtest_weekly
from flowsieve.queries import training
from flowsieve.queries.tables import TrafficTables
from flowsieve.sources.model_store import ModelStore
from tests.small_data import (
    LAYOUT,
    MODEL,
    PREPROCESSING,
    make_timestamp,
    make_live_df,
    make_separable_df,
)
from tests.stopping import SimulatedFailure
from tests.test_plans import get_query_plan


def test_traffic_tables_set_huge_method_limit_only_if_unset(spark, tables):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.unset(conf_key)
    TrafficTables(session, tables)
    assert session.conf.get(conf_key) == "8000"

    session.conf.set(conf_key, "9000")
    TrafficTables(session, tables)
    assert session.conf.get(conf_key) == "9000"


def test_backtest_sets_fit_partitions_without_recount(spark, monkeypatch):
    monkeypatch.setattr("flowsieve.operators.points._ROWS_PER_PARTITION", 1)
    days = [3] * 9 + [10] * 2
    live_df = make_live_df(
        spark,
        [
            (i, float(i), make_timestamp(day), make_timestamp(day))
            for i, day in enumerate(days)
        ],
    )
    with patch(
        "flowsieve.plans.backtest.fit_kmeans", side_effect=SimulatedFailure
    ) as mock_fit:
        with pytest.raises(SimulatedFailure):
            backtest_weekly(live_df.selectExpr("*", "'normal' as class_name"), LAYOUT)

    assert mock_fit.call_args.args[1].n_partitions == 9


def test_input_with_one_partition_per_core_is_not_shuffled_or_cached(spark):
    ids_df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    features_df = ids_df.selectExpr(
        "double(id) sent", "'web' service", "0D failures", "0D peers"
    )
    with Points.of(features_df, PREPROCESSING).reused() as points:
        assert not points.frame.is_cached and "Exchange" not in get_query_plan(
            points.frame
        )


def test_fit_hierarchy_passes_uncached_input_to_spark_ml(spark):
    def fake_fit(estimator, df):
        # Spark ML only caches the deserialised rows if the input is not already cached.
        assert not (df.storageLevel.useMemory or df.storageLevel.useDisk)
        raise SimulatedFailure

    with (
        patch.object(BisectingKMeans, "fit", fake_fit),
        pytest.raises(SimulatedFailure),
    ):
        fit_hierarchy(Points.of(make_separable_df(spark), PREPROCESSING))


def test_reproduce_fit_reorders_rows_without_sorting(spark, tables):
    with (
        patch.object(training.kmeans, "fit_kmeans", return_value=MODEL),
        patch.object(training, "publish", side_effect=SimulatedFailure) as mock_publish,
        pytest.raises(SimulatedFailure),
    ):
        training.reproduce_fit(spark, tables)
    rewritten_df = mock_publish.call_args.args[0]
    original_df = TrafficTables(spark, tables).complete
    new_order, old_order = (
        df.select("conn_id").collect() for df in (rewritten_df, original_df)
    )

    assert "Sort" not in get_query_plan(
        rewritten_df
    ) and "RoundRobin" not in get_query_plan(rewritten_df)
    assert rewritten_df.rdd.getNumPartitions() == 8
    assert new_order != old_order and sorted(new_order) == sorted(old_order)


def test_large_evaluation_runs_baselines_concurrently(spark, tmp_path, monkeypatch):
    start_barrier = Barrier(3, timeout=20)
    examples_df = make_separable_df(spark)

    def fake_fit(*_):
        start_barrier.wait()
        raise SimulatedFailure

    monkeypatch.setattr("flowsieve.frames._BUSY_ROWS_PER_CORE", 1)
    monkeypatch.setattr(evaluation, "load_examples", lambda *_: (LAYOUT, examples_df))
    for name in (
        "topic_baseline",
        "attack_detector_baseline",
        "class_predictor_baseline",
    ):
        monkeypatch.setattr(evaluation.baselines, name, fake_fit)
    ModelStore(spark, f"{tmp_path}/models").save(MODEL)

    with pytest.raises(SimulatedFailure):
        evaluation.evaluate(
            spark, "names", "data", f"{tmp_path}/models", "2", str(tmp_path)
        )
