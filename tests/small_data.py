"""A synthetic dataset with four features, small enough to verify results by hand."""

from datetime import datetime
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flowsieve.frames import create_local_df
from flowsieve.layout import FeatureLayout
from flowsieve.models import ClusterModel, KMeansSettings, Preprocessing, Slot
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.splits import split_by_hash
from flowsieve.sources.names import names_lines

LAYOUT = FeatureLayout(
    ("sent", "service", "failures", "peers"), ("sent", "failures", "peers")
)
FEATURES_SCHEMA = "sent double, service string, failures double, peers double"
CLASSES = ("normal", "guess", "scan")

PREPROCESSING = Preprocessing(
    (
        Slot("sent", None, 1.0),
        Slot("failures", None, 1.0),
        Slot("peers", None, 0.0),
        Slot("service", "web", 0.5),
    )
)
MODEL = ClusterModel(
    "2",
    KMeansSettings(k=2),
    PREPROCESSING,
    np.array([[1.0, 0, 0, 2], [101.0, 0, 0, 2]]),
)
CLASSIFIER = Classifier(MODEL, ("normal", "flood"))


def make_separable_rows(n_rows: int = 600) -> list[tuple]:
    """Generate labelled rows in which each class has its own nonzero numeric feature and service."""
    rng, rows = np.random.default_rng(1), []
    for i in range(n_rows):
        class_index = i % len(CLASSES)
        sent, failures, peers = (
            np.eye(3)[class_index] * rng.integers(95, 105)
        ).tolist()
        rows.append(
            (
                sent,
                ("web", "login", "echo")[class_index],
                failures,
                peers,
                CLASSES[class_index],
            )
        )
    return rows


def make_separable_df(spark: SparkSession) -> DataFrame:
    rows = [(conn_id, *row) for conn_id, row in enumerate(make_separable_rows())]
    return split_by_hash(
        create_local_df(
            spark, rows, f"conn_id bigint, {FEATURES_SCHEMA}, class_name string"
        )
    )


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_names_file(folder: Path) -> str:
    return write_lines(folder / "names.txt", names_lines(LAYOUT, CLASSES))


def write_data_file(folder: Path, *extra_lines: str) -> str:
    lines = [",".join(map(str, row)) + "." for row in make_separable_rows()]
    return write_lines(folder / "data.csv", [*lines, *extra_lines])


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute)


def make_live_df(spark: SparkSession, rows) -> DataFrame:
    """Build web connections for sensor 1 from (conn_id, sent, started_at, received_at) tuples."""
    timestamps_schema = "started_at timestamp_ntz, received_at timestamp_ntz"
    return create_local_df(
        spark,
        [
            (conn_id, 1, *timestamps, sent, "web", 0.0, 0.0)
            for conn_id, sent, *timestamps in rows
        ],
        f"conn_id bigint, sensor_id bigint, {timestamps_schema}, {FEATURES_SCHEMA}",
    )


def make_reviews_df(spark: SparkSession, rows) -> DataFrame:
    schema = "review_id bigint, conn_id bigint, reviewed_at timestamp_ntz, label string"
    return create_local_df(spark, rows, schema)
