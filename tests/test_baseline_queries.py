"""End-to-end tests for the training and evaluation jobs, including baseline scores on held-out rows."""

import math

import numpy as np
from pytest import approx
from flowsieve.queries import evaluation, training
from flowsieve.queries.files_sql import INGEST_CONNECTION_FILES
from tests import brute_force as bf
from tests.comparing import records, run_sql


def assert_duplicates_have_same_result(examples: list[dict], results) -> None:
    result_by_pattern = {}
    for example, result in zip(examples, results, strict=True):
        assert result_by_pattern.setdefault(bf.pattern(example), result) == result


def test_training_job_reports_five_models_on_all_valid_lines(spark, tables):
    rows_by_model = {
        row["model_name"]: row
        for row in records(training.train_from_files(spark, tables))
    }
    classes = run_sql(INGEST_CONNECTION_FILES, tables)["class_name"].to_pylist()
    sizes = {
        (row["n_rows"], row["n_classes"], row["n_test"])
        for row in rows_by_model.values()
    }
    ((n_rows, n_classes, n_test),) = sizes

    assert set(rows_by_model) == {"2", "23", "100", "150", "best"}
    assert (n_rows, n_classes) == (len(classes), len(set(classes)))
    assert abs(n_test - n_rows / 10) <= 1.5 * math.sqrt(n_rows)
    assert rows_by_model["150"]["train_purity"] > max(
        0.8, rows_by_model["2"]["train_purity"]
    )


def test_evaluation_job_reports_nineteen_scores(spark, tables):
    rows = records(evaluation.evaluate_from_files(spark, tables))
    scores = {
        (row["method"], row["split"], row["metric"]): row["score"] for row in rows
    }
    split_sizes = {(row["split"], row["n_rows"]) for row in rows}

    assert len(scores) == len(rows) == 19
    assert (
        sum(n_rows for _, n_rows in split_sizes)
        == run_sql(INGEST_CONNECTION_FILES, tables).num_rows
    )
    assert all(-1 <= score <= 1 for score in scores.values())
    assert min(scores["kmeans", "train", "auc"], scores["mlp", "test", "auc"]) > 0.7
