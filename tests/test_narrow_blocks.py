"""Test that sums over only the active slots match sums over full vectors."""

import numpy as np
from pytest import approx

from flowsieve.frames import create_local_df
from flowsieve.functions.blocks import read_narrow_blocks
from flowsieve.operators.points import Points
from tests.small_data import FEATURES_SCHEMA, PREPROCESSING


def test_condensed_points_count_every_complete_row(spark):
    rows = [(2, "web", 0, 7)] * 3 + [
        (-1, None, 4, 0),
        (None, "web", 1, 0),
        (np.inf, "web", 1, 0),
    ]
    points = Points.of(create_local_df(spark, rows, FEATURES_SCHEMA), PREPROCESSING)
    with points.condensed(2) as condensed:
        total = condensed.narrow_sum(
            lambda b: np.bincount(b.slots, b.entries @ b.weights, 4), 2
        )

    assert list(total) == [5, 4, 0, 6]


def test_repeated_sums_scale_rows_only_once(spark, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    def read_and_count(*args):
        read_count.add(1)
        return read_narrow_blocks(*args)

    monkeypatch.setattr("flowsieve.operators.points.read_narrow_blocks", read_and_count)
    rows = [(2, "web", 0, 7)] * 3 + [
        (-1, None, 4, 0),
        (None, "web", 1, 0),
        (0, None, 0, 0),
    ]
    points = Points.of(create_local_df(spark, rows, FEATURES_SCHEMA), PREPROCESSING)
    with points.condensed(1) as condensed, condensed.repeated_sums(1) as sum_blocks:
        sums = [
            sum_blocks(lambda b: np.bincount(b.slots, b.entries @ b.weights, 4))
            for _ in range(3)
        ]

    assert np.array(sums).tolist() == [[5, 4, 0, 6]] * 3
    assert read_count.value == 1
