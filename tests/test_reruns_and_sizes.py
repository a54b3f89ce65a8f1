"""Tests for job reruns and for inputs too large to hold in a single process."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flowsieve import frames
from flowsieve.frames import create_local_df
from flowsieve.models import Preprocessing, Slot
from flowsieve.operators.monitoring import feature_drift
from flowsieve.operators.points import Points
from flowsieve.operators.profiles import build_class_profiles
from flowsieve.operators.splits import with_stable_ids
from flowsieve.plans.label_table import LabelTable
from flowsieve.plans.reports import ReportStore
from flowsieve.sources import by_connection
from flowsieve.sources.data_files import write_data_files
from flowsieve.sources.feeds import stream_live_feed, stream_reviews
from flowsieve.sources.outputs import VersionedOutput, OutputTable, publish, read_output
from flowsieve.sources.replay import append_to_inbox
from flowsieve.streaming.confusion import start_confusion
from tests.comparing import collect_sorted
from tests.small_data import (
    CLASSIFIER,
    FEATURES_SCHEMA,
    LAYOUT,
    make_timestamp,
    make_live_df,
    make_reviews_df,
)
from tests.stopping import stopped_after


def make_high_cardinality_df(spark, n_rows: int):
    numeric_exprs = [f"0D as {name}" for name in LAYOUT.numeric]
    return spark.range(n_rows).selectExpr(
        "id as conn_id", "concat('é', id) as service", *numeric_exprs
    )


def test_drift_reports_all_unseen_categories_at_high_cardinality(spark):
    drift_df = feature_drift(
        make_high_cardinality_df(spark, 200_000),
        make_high_cardinality_df(spark, 2),
        LAYOUT,
    )

    assert drift_df.where("live_mean = 1 / 200000").count() == 200_000


def test_high_cardinality_categories_map_to_correct_slots(spark):
    preprocessing = Preprocessing(
        tuple(Slot("service", f"é{i}", 1.0) for i in range(3000))
    )
    vectors_df = Points.of(
        make_high_cardinality_df(spark, 3001), preprocessing, ["conn_id"]
    ).sparse()

    assert collect_sorted(vectors_df, "conn_id", "slots") == [
        *((i, [i]) for i in range(3000)),
        (3000, []),
    ]


@pytest.mark.parametrize("n_rows", [50, 5000])
def test_lookup_is_computed_once(spark, monkeypatch, n_rows):
    monkeypatch.setattr(frames, "SMALL_ROWS", 100)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    lookup_df = frames.prepare_lookup(
        spark.range(n_rows).mapInArrow(count_rows, "id bigint")
    )

    assert (
        spark.range(n_rows).join(lookup_df, "id").count()
        == rows_computed.value
        == n_rows
    )


@pytest.mark.parametrize("partition_by", [None, "name"])
def test_direct_parquet_read_fails_instead_of_mixing_runs(
    spark, tmp_path, partition_by
):
    for _ in range(2):
        publish(
            spark.range(5).selectExpr("id", "'a' as name"), str(tmp_path), partition_by
        )

    assert read_output(spark, str(tmp_path)).count() == 5
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.read.parquet(str(tmp_path)).count()


def test_stable_ids_distinguish_null_positions(spark):
    df = create_local_df(spark, [("0", None), (None, "0")], "a string, b string")

    assert len(set(collect_sorted(with_stable_ids(df, 1), "conn_id"))) == 2


def test_replaced_line_breaks_are_counted(spark, tmp_path):
    rows = [
        (0, "a\nb", 0, 0, "x\r"),
        (0, None, 0, 0, "y\n"),
        (0, "web", 0, 0, "normal"),
    ]
    labelled_df = create_local_df(spark, rows, f"{FEATURES_SCHEMA}, class_name string")

    assert write_data_files(labelled_df, LAYOUT, f"{tmp_path}/data") == 2


def test_review_merge_is_idempotent(spark, tmp_path):
    labels = LabelTable(spark, str(tmp_path))
    live_df = spark.range(0).toDF("conn_id")
    labels.start(
        create_local_df(spark, [(1, "normal.")], "conn_id bigint, label string")
    )
    batch_df = make_reviews_df(
        spark,
        [(10, 1, make_timestamp(2), "scan."), (11, 9, make_timestamp(2), "unknown.")]
        * 2,
    )
    with stopped_after(OutputTable, "append"):
        labels.merge(batch_df, live_df)
    for _ in range(2):
        labels.merge(batch_df, live_df)

        assert (labels.winners.table.read().count(), labels.set_aside().count()) == (
            1,
            1,
        )


def test_compaction_keeps_max_value_per_connection(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(by_connection, "MAX_WRITES_PER_RANGE", 1)
    upsert_table = by_connection.ConnectionUpsertTable(spark, str(tmp_path))
    for rows in ([(1, 1), (2, 5)], [(1, 2)], [(-1, 3)]):
        upsert_table.add(create_local_df(spark, rows, "conn_id bigint, value int"))

    assert collect_sorted(upsert_table.table.read(), "conn_id", "value") == [
        (-1, 3),
        (1, 2),
        (2, 5),
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("flowsieve.sources.feeds.BATCH_BYTES", 1)
    for i in range(3):
        live_inbox = append_to_inbox(
            make_live_df(spark, [(i, 1.0, make_timestamp(1), make_timestamp(1))]),
            f"{tmp_path}/live",
        )
        reviews_inbox = append_to_inbox(
            make_reviews_df(spark, [(i, 2 - i, make_timestamp(2), "scan.")]),
            f"{tmp_path}/reviews",
        )
    streams = stream_live_feed(spark, live_inbox, LAYOUT), stream_reviews(
        spark, reviews_inbox
    )
    start_confusion(*streams, CLASSIFIER, str(tmp_path)).awaitTermination()

    assert VersionedOutput(spark, f"{tmp_path}/confusion").note("batch_id") == 2
    assert collect_sorted(read_output(spark, f"{tmp_path}/confusion")) == [
        ("scan", "normal", 3)
    ]


def test_text_report_is_sorted_untruncated_and_overwritten(spark, tmp_path):
    schema = "model_name string, split string, cluster_no bigint, class_name string, n_rows bigint"
    rows = [("test", 0, "a\r\nb", 1), ("train", 10, "x" * 500, 2), ("train", 9, "b", 3)]
    rows += [("train", 9, "a", 3), ("train", 9, "c", 4)]
    counts_df = create_local_df(spark, [("a/b", *row) for row in rows], schema)
    profiles_df = build_class_profiles(counts_df, ["model_name", "split"])
    reports = ReportStore(spark, str(tmp_path))

    reports.write(profiles_df, ["a/b"])
    assert list(reports.lines("a/b")) == [
        "train 9: [c, 4], [a, 3], [b, 3]",
        f"train 10: [{'x' * 500}, 2]",
        "test 0: [a  b, 1]",
    ]
    reports.write(profiles_df.limit(0), ["a/b"])
    assert list(reports.lines("a/b")) == []
