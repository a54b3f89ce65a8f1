"""Tests for ranks and splits, with size limits lowered to exercise the large-input code paths."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve import frames
from flowsieve.frames import create_local_df
from flowsieve.operators import splits
from flowsieve.operators.ranks import (
    compute_order_statistic,
    percentile_rank_sql,
    with_running_totals,
)
from tests.comparing import collect_sorted

CLASS_SIZES = {"flood": 1_003, "normal": 10, "scan": 9, "rare": 1}


@pytest.fixture
def classed(spark):
    rows = enumerate(Counter(CLASS_SIZES).elements(), start=-3)
    return create_local_df(spark, rows, "conn_id bigint, class_name string")


@pytest.mark.parametrize("small_rows", [frames.SMALL_ROWS, 2])
def test_running_totals(spark, monkeypatch, small_rows):
    monkeypatch.setattr(frames, "SMALL_ROWS", small_rows)
    groups = {"hot": range(500, 0, -1), "one": [7], "two": [9, 3]}
    rows = [(key, n) for key, amounts in groups.items() for n in amounts]
    df = create_local_df(spark, rows, "key string, n bigint").repartition(5)

    assert collect_sorted(
        with_running_totals(df, ["key"], [F.desc("n")], {"rows": "n"})
    ) == sorted(
        (key, n, running_total, sum(amounts))
        for key, amounts in groups.items()
        for n, running_total in zip(amounts, accumulate(amounts))
    )


@pytest.mark.parametrize("percent", [1, 99])
def test_order_statistics_are_exact_after_range_narrowing(spark, percent):
    rng = np.random.default_rng(1)
    groups = {
        "far_outlier": [*rng.random(999), 1e12],
        "flood": [*rng.random(5), *[0.5] * 995],
        "negative": list(-rng.random(777)),
        "single": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "key string, x double")
    result_df = compute_order_statistic(
        df, "key", ["x"], percentile_rank_sql(percent), sort_limit=10
    )

    assert collect_sorted(result_df, "key", "n_rows", "pivot.x") == [
        (key, len(values), np.percentile(values, percent, method="inverted_cdf"))
        for key, values in groups.items()
    ]


@pytest.mark.parametrize(
    "draw",
    [
        splits.split_by_hash,
        splits.split_at_random,
        splits.split_exactly,
        splits.sample_each_class,
    ],
)
def test_sampling_depends_on_seed_but_not_partitioning(classed, draw):
    baseline_rows = collect_sorted(draw(classed))

    assert baseline_rows == collect_sorted(draw(classed.repartition(7)))
    assert baseline_rows != collect_sorted(draw(classed, seed=43))


def test_stratified_test_and_sample_sizes_round_up(classed):
    test_df = splits.split_exactly(classed).where(splits.IS_TEST)
    for sample_df in (test_df, splits.sample_each_class(classed)):
        class_counts = dict(collect_sorted(sample_df.groupBy("class_name").count()))
        assert class_counts == {"flood": 101, "normal": 1, "scan": 1, "rare": 1}


def test_stable_ids_for_skewed_duplicates_are_independent_of_partition_count(spark):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, id, -1) as sent")
    few_partitions_df, many_partitions_df = (
        splits.with_stable_ids(skewed_df, partitions) for partitions in (3, 50)
    )
    partition_counts_df = (
        many_partitions_df.where("sent = -1").groupBy(F.spark_partition_id()).count()
    )

    assert collect_sorted(few_partitions_df) == collect_sorted(many_partitions_df)
    assert many_partitions_df.select("conn_id").distinct().count() == 30_000
    assert max(n_rows for _, n_rows in partition_counts_df.collect()) <= 5_000


def test_validation_rows_come_only_from_train_split(classed):
    split_df = splits.split_by_hash(classed).withColumn("before", F.col("split"))

    assert set(
        collect_sorted(splits.hold_out_validation(split_df), "before", "split")
    ) == {
        ("test", "test"),
        ("train", "train"),
        ("train", "validation"),
    }
