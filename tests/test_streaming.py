"""Tests for stream recovery after a failure between a batch write and its checkpoint commit."""

import math

from pytest import approx

from flowsieve.sources.feeds import (
    stream_labelled_feed,
    stream_live_feed,
    stream_reviews,
)
from flowsieve.sources.model_store import ModelStore
from flowsieve.sources.outputs import OutputTable, read_output
from flowsieve.sources.replay import append_to_inbox
from flowsieve.streaming import batches
from flowsieve.streaming.centres import DailyCentreUpdater, WeightedModel
from flowsieve.streaming.confusion import start_confusion
from flowsieve.streaming.ingest import read_ingested, start_ingest
from flowsieve.streaming.profile import start_profile
from flowsieve.streaming.verdicts import start_alerts
from tests.comparing import collect_sorted
from tests.small_data import (
    CLASSIFIER,
    LAYOUT,
    MODEL,
    make_timestamp,
    make_live_df,
    make_reviews_df,
    write_lines,
    write_names_file,
)
from tests.stopping import stopped_after


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    names_path = write_names_file(tmp_path)
    inbox = tmp_path / "inbox"
    output = f"{tmp_path}/out"

    def run_stream() -> list[tuple]:
        start_ingest(
            spark, names_path, str(inbox), output, maxFilesPerTrigger=1
        ).awaitTermination()
        return collect_sorted(
            read_ingested(spark, names_path, output), "outcome", "sent", "line_text"
        )

    inbox.mkdir()
    assert run_stream() == []
    write_lines(inbox / "a.csv", ["1,web,0,0,normal."] * 2)
    assert run_stream() == [("accepted", 1, None)] * 2
    write_lines(inbox / "b.csv", ["2,web,0,0,normal."])
    write_lines(inbox / "c.csv", ["", "cut"])
    new_rows = [("accepted", 2, None), ("rejected", None, "cut")]
    assert run_stream() == run_stream() == [("accepted", 1, None)] * 2 + new_rows


def test_alerts_count_late_and_duplicate_connections_once(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"
    output = f"{tmp_path}/out"

    def run_stream() -> None:
        start_alerts(
            stream_live_feed(spark, inbox, LAYOUT), CLASSIFIER, output
        ).awaitTermination()

    initial_rows = [
        (1, 4.0, make_timestamp(1, 9, 59), make_timestamp(1, 10)),
        (2, 100.0, None, make_timestamp(2, 10)),
    ]
    append_to_inbox(make_live_df(spark, initial_rows * 2), inbox)
    with stopped_after(OutputTable, "append"):
        run_stream()
    run_stream()
    late_rows = [
        (3, 106.0, make_timestamp(1, 9), make_timestamp(20)),
        (4, math.nan, make_timestamp(1, 9, 30), make_timestamp(20)),
    ]
    append_to_inbox(make_live_df(spark, initial_rows + late_rows), inbox)
    with stopped_after(OutputTable, "replace_partitions"):
        run_stream()
    append_to_inbox(make_live_df(spark, late_rows), inbox)
    run_stream()

    predictions = collect_sorted(
        read_output(spark, f"{output}/verdicts"), "conn_id", "predicted_class"
    )
    assert predictions == [(1, "normal"), (2, "flood"), (3, "flood"), (4, None)]
    assert collect_sorted(
        read_output(spark, f"{output}/alerts").drop("traffic_date")
    ) == [
        (1, make_timestamp(1, 9), 3, 1, 1, 5.0),
        (1, make_timestamp(2, 10), 1, 0, 1, 1.0),
    ]


def test_compaction_of_past_date_partitions_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_WRITES_PER_PAST_DATE", 1)
    table = batches.DeduplicatedTable(spark, str(tmp_path))
    rows = [
        (conn_id, 1.0, None, make_timestamp(day))
        for conn_id, day in enumerate([1, 1, 2, 2])
    ]
    for batch_id in range(len(rows)):
        table.add(make_live_df(spark, rows[: batch_id + 1]), batch_id)

    assert table.writes() == {"2025-03-01": [4], "2025-03-02": [3, 5]}
    assert collect_sorted(table.read(), "conn_id") == [(0,), (1,), (2,), (3,)]
    assert collect_sorted(table.read_last_write(), "conn_id") == [(3,)]


def test_profile_does_not_double_count_replayed_batch(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"
    output = f"{tmp_path}/out"

    def run_stream(rows: list[tuple], label: str) -> None:
        append_to_inbox(
            make_live_df(spark, rows).selectExpr("*", f"'{label}' as label"), inbox
        )
        start_profile(
            stream_labelled_feed(spark, inbox, LAYOUT), MODEL, output
        ).awaitTermination()

    with stopped_after(OutputTable, "replace"):
        run_stream([(1, 1.0, make_timestamp(5), make_timestamp(5))], "a.")
    run_stream(
        [
            (2, 2.0, make_timestamp(1), make_timestamp(6)),
            (3, 3.0, None, make_timestamp(6)),
        ],
        "b.",
    )

    assert collect_sorted(read_output(spark, f"{output}/profile")) == [
        (0, "a", 1, make_timestamp(5), make_timestamp(5), 2),
        (0, "b", 2, make_timestamp(1), make_timestamp(1), 1),
    ]


def test_confusion_matrix_joins_late_connections_and_uses_latest_review(
    spark, tmp_path
):
    def run_stream(connections: list[tuple], reviews: list[tuple]) -> list[tuple]:
        live_inbox = append_to_inbox(
            make_live_df(spark, connections), f"{tmp_path}/live"
        )
        reviews_inbox = append_to_inbox(
            make_reviews_df(spark, reviews), f"{tmp_path}/reviews"
        )
        streams = stream_live_feed(spark, live_inbox, LAYOUT), stream_reviews(
            spark, reviews_inbox
        )
        start_confusion(*streams, CLASSIFIER, str(tmp_path)).awaitTermination()
        return collect_sorted(read_output(spark, f"{tmp_path}/confusion"))

    normal_row = (1, 1.0, make_timestamp(1), make_timestamp(1))
    flood_row = (2**62 + 1, 100.0, make_timestamp(1), make_timestamp(9))
    with stopped_after(OutputTable, "replace"):
        run_stream(
            [normal_row],
            [
                (1, normal_row[0], make_timestamp(2), "normal."),
                (2, flood_row[0], make_timestamp(3), "flood."),
            ],
        )
    assert run_stream([normal_row, flood_row], []) == [
        ("flood", "flood", 1),
        ("normal", "normal", 1),
    ]
    additional_reviews = [
        (3, normal_row[0], make_timestamp(4), "scan."),
        (4, flood_row[0], make_timestamp(2), "outdated."),
    ]
    assert run_stream([], additional_reviews) == [
        ("flood", "flood", 1),
        ("scan", "normal", 1),
    ]


def test_centre_updates_apply_once_per_date_with_out_of_order_rows(spark, tmp_path):
    initial_model = WeightedModel.from_history(
        MODEL, make_live_df(spark, [(0, 1.0, make_timestamp(1), make_timestamp(1))])
    )

    def run_stream(*rows: tuple) -> DailyCentreUpdater:
        inbox = append_to_inbox(make_live_df(spark, rows), f"{tmp_path}/inbox")
        updater = DailyCentreUpdater(spark, initial_model, str(tmp_path))
        updater.start(stream_live_feed(spark, inbox, LAYOUT)).awaitTermination()
        return updater

    with stopped_after(ModelStore, "save"):
        run_stream(
            (1, 3.0, None, make_timestamp(1)), (2, 55.0, None, make_timestamp(2))
        )
    model, weights = run_stream((1, 3.0, None, make_timestamp(1))).close_day()
    assert (list(model.centres[:, 0]), list(weights)) == ([2, 55], [2, 1])

    # This late row shifts the first centre enough that the next day's row is reassigned to it.
    model, weights = run_stream((3, 41.0, None, make_timestamp(1, 5))).close_day()
    assert (list(model.centres[:, 0]), list(weights)) == ([approx(25), 101], [4, 0])
    assert ModelStore(spark, f"{tmp_path}/models").names() == [
        "2-2025-03-01",
        "2-2025-03-02",
    ]
