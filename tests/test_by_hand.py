"""Test queries on a small synthetic dataset against hand-computed results.

Each vector is (sent, 1 if the service is web). The active model has centres at sent = 0, 100, 1000.
"""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowsieve.frames import to_arrow_table
from flowsieve.operators.profiles import find_suspect_labels
from flowsieve.plans.scoring import flag_outliers
from flowsieve.queries.tables import TrafficTables
from flowsieve.sources.outputs import VersionedOutput
from tests.comparing import collect_sorted
from tests.small_data import make_timestamp

NINE = make_timestamp(1, 9)
TEN_PAST = make_timestamp(1, 9, 10)
LATER = make_timestamp(1, 9, 21)
FEATURES_SCHEMA = "conn_id bigint, sensor_id bigint, started_at timestamp_ntz, sent double, service string"

MODEL_TABLES = {
    "model_slots": (
        "slot bigint, feature string, category string, std_dev double",
        [(0, "sent", None, 1), (1, "service", "web", 1)],
    ),
    "saved_models": (
        "model_name string, k int, distance_measure string, max_iter int, tol double",
        [("23", 23, "euclidean", 20, 0), ("2", 2, "euclidean", 20, 0)],
    ),
    "model_centres": (
        "model_name string, cluster_no bigint, centre array<double>",
        [("23", 0, [0, 1]), ("23", 1, [100, 1]), ("23", 2, [1000, 1])]
        + [("2", 0, [0, 1]), ("2", 1, [1000, 1])],
    ),
    "feature_names": (
        "line_no bigint, line_text string",
        [(1, "normal."), (2, "sent: continuous."), (3, "service: symbolic.")],
    ),
}
TRAFFIC_TABLES = {
    "connections": (
        f"{FEATURES_SCHEMA}, label string",
        [
            # Training rows. 2 and 3 differ only in class; 4 and 7 tie for their cluster's majority.
            (1, 1, None, 0, "web", "normal."),
            (2, 1, None, 2, "web", "normal."),
            (3, 1, None, 2, "web", "scan."),
            (4, 2, None, 100, "web", "flood."),
            (7, 2, None, 104, "web", "scan."),
            # Test rows. 5 is equidistant from two centres, and 6 duplicates a training row.
            (5, 1, None, 50, "web", "normal."),
            (6, 2, None, 100, "web", "flood."),
            (25, 2, None, 100, "mail", "scan."),
            # 8 has a missing numeric value, and 9 has no class.
            (8, 1, None, math.nan, None, "normal."),
            (9, 1, None, -1, "web", "."),
        ],
    ),
    "live_connections": (
        f"{FEATURES_SCHEMA}, received_at timestamp_ntz",
        [
            (101, 1, NINE, 1, "web", NINE),
            # This row's distance from its centre is exactly the cluster radius.
            (102, 2, NINE, 104, "web", NINE),
            *[(103, 2, TEN_PAST, 110, "web", TEN_PAST)] * 2,
            (104, 2, LATER, 100, "chat", LATER),
            (105, 3, NINE, math.nan, "chat", NINE),
            (106, 1, NINE, 100, "web", NINE),
        ],
    ),
    "label_reviews": (
        "review_id bigint, conn_id bigint, reviewed_at timestamp_ntz, label string",
        [(1, 102, LATER, "flood."), (2, 103, LATER, "flood."), (3, 103, LATER, "worm.")]
        + [(4, 101, LATER, "worm."), (5, 104, LATER, None)],
    ),
    "connection_lines": (
        "file_id bigint, line_no bigint, line_text string",
        [(1, 1, '1,"a,b",normal.'), (1, 2, ""), (1, 3, "cut"), (2, 1, " ")],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        [(1, [0.25, 0.5, 0.5]), (2, [])],
    ),
}

DAY = date(2025, 3, 1)
MEAN_SENT = 457 / 9
SPREAD_SENT = math.sqrt((43325 - 457**2 / 9) / 8)
EXPECTED_WITHOUT_TRAFFIC = {
    "table_shape": [(0, 6, 2, 0, 0, 0)],
    "feature_quality_report": [
        ("sent", "numeric", 0, 0, 0, 0, None, None, None, True),
        ("service", "categorical", 0, 0, 0, 0, None, None, 0, True),
    ],
    "cluster_summary": [
        (cluster_no, 0, 0, None, None, None, None, None) for cluster_no in range(3)
    ],
    "compare_saved_models": [
        ("2", 0, None, None, None, 1),
        ("23", 0, None, None, None, 2),
    ],
    "feature_drift": [("sent", None, 0, 0, None)],
}


def write_tables(folder: Path, tables: dict) -> str:
    for name, (schema, rows) in tables.items():
        pq.write_table(to_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("few"), MODEL_TABLES | TRAFFIC_TABLES)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory) -> str:
    empty_tables = {name: (schema, []) for name, (schema, _) in TRAFFIC_TABLES.items()}
    return write_tables(tmp_path_factory.mktemp("none"), MODEL_TABLES | empty_tables)


def round_floats(rows: list[tuple]) -> list[list]:
    return [[round(x, 9) if isinstance(x, float) else x for x in row] for row in rows]


def test_suspect_label_purity_threshold_is_inclusive(spark, few_rows):
    tables = TrafficTables(spark, few_rows)
    points = tables.points(tables.examples, "conn_id", "class_name")
    suspects_df = find_suspect_labels(points, tables.model, percent=75)

    assert collect_sorted(suspects_df, "conn_id", "majority_class", "purity") == [
        (3, "normal", 0.75)
    ]


def test_unscored_connections_are_counted(spark, few_rows, tmp_path):
    tables = TrafficTables(spark, few_rows)
    flag_outliers(tables.live, tables.connections, tables.model, str(tmp_path))

    assert VersionedOutput(spark, f"{tmp_path}/outliers").note("n_unscored") == 1
