"""Tests for k-means iterations on condensed points and for their input scan."""

import re
from dataclasses import replace

import numpy as np
from pytest import approx

from flowsieve.frames import create_local_df
from flowsieve.models import KMeansSettings
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import compute_centre_updates
from flowsieve.operators.splits import IS_TRAIN, hold_out_validation
from flowsieve.queries.tables import TrafficTables
from tests.small_data import FEATURES_SCHEMA, MODEL, PREPROCESSING
from tests.test_plans import MAX_COMPILED_METHOD_BYTES, get_query_plan


def test_centre_updates_on_condensed_points_match_full_data(spark):
    rows = [(3, "web", 0, 0)] * 9 + [
        (51, "web", 0, 0),
        (90, None, 0, 1),
        (0, None, 0, 0),
    ]
    points = Points.of(create_local_df(spark, rows, FEATURES_SCHEMA), PREPROCESSING)
    centres = np.vstack([MODEL.centres, MODEL.centres[:1], [3, 50, 0, 2]])
    models = [
        replace(MODEL, centres=centres),
        replace(MODEL, settings=KMeansSettings(2, "cosine")),
    ]
    with points.condensed(2) as condensed:
        updates = compute_centre_updates(condensed, models)

    for update, expected_update in zip(
        updates, compute_centre_updates(points, models), strict=True
    ):
        assert all(
            actual == approx(expected, abs=1e-9)
            for actual, expected in zip(update, expected_update)
        )


def test_three_way_split_codegen_stays_below_jit_method_limit(spark, tables):
    history = TrafficTables(spark, tables)
    train_df = hold_out_validation(history.examples.where(IS_TRAIN)).where(IS_TRAIN)
    generated_code = get_query_plan(history.points(train_df).frame, "codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )
