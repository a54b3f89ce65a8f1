"""Queries that run the streaming jobs over archived tables.

Each table is replayed in three batches. The stream stops after each batch and restarts from its
checkpoint for the next. Results are read from the stream's output table.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from flowsieve.frames import aggregate, create_local_df
from flowsieve.functions.labels import NORMAL
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder
from flowsieve.sources.feeds import (
    stream_labelled_feed,
    stream_live_feed,
    stream_reviews,
)
from flowsieve.sources.outputs import read_output
from flowsieve.sources.replay import (
    append_to_inbox,
    split_into_batches,
    write_replay_files,
    with_file_id,
)
from flowsieve.streaming.centres import DailyCentreUpdater, WeightedModel
from flowsieve.streaming.confusion import start_confusion
from flowsieve.streaming.ingest import read_ingested, start_ingest
from flowsieve.streaming.profile import start_profile
from flowsieve.streaming.verdicts import start_alerts, start_scoring


def _replay_live_feed(tables: TrafficTables, output_dir: str) -> Iterator[DataFrame]:
    """Replay the live feed, yielding a streaming DataFrame after each batch is written."""
    for (batch_df,) in split_into_batches([(tables.live, "received_at")]):
        yield stream_live_feed(
            tables.spark, append_to_inbox(batch_df, f"{output_dir}/live"), tables.layout
        )


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest data files incrementally and summarise the accepted and rejected rows per file."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-ingest")
    names_path = tables.lay_out_names(output_dir)
    for (batch_df,) in split_into_batches(
        [(tables.read("connection_lines"), "file_id")]
    ):
        start_ingest(
            spark, names_path, write_replay_files(batch_df, output_dir), output_dir
        ).awaitTermination()
    return aggregate(
        with_file_id(read_ingested(spark, names_path, output_dir)),
        ["file_id"],
        n_accepted="count_if(outcome = 'accepted')",
        n_rejected="count_if(outcome = 'rejected')",
        n_attack=f"count_if(outcome = 'accepted' and class_name != '{NORMAL}')",
        total_bytes_out="sum(if(outcome = 'accepted', bytes_out, 0))",
    )


def stream_score_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one prediction per live connection, even with late or duplicate records."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-verdicts")
    for live_stream in _replay_live_feed(tables, output_dir):
        start_scoring(live_stream, tables.classifier, output_dir).awaitTermination()
    return read_output(spark, f"{output_dir}/verdicts").select(
        "conn_id", "sensor_id", "cluster_no", "distance", "predicted_class", "is_attack"
    )


def stream_sensor_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count suspected attacks per sensor and hour, updating past hours when late data arrives."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-alerts")
    for live_stream in _replay_live_feed(tables, output_dir):
        start_alerts(live_stream, tables.classifier, output_dir).awaitTermination()
    return read_output(spark, f"{output_dir}/alerts").drop("traffic_date")


def stream_cluster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running class counts per cluster as labelled connections arrive."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-profile")
    for (batch_df,) in split_into_batches([(tables.connections, "conn_id")]):
        labelled_stream = stream_labelled_feed(
            spark, append_to_inbox(batch_df, f"{output_dir}/labelled"), tables.layout
        )
        start_profile(labelled_stream, tables.model, output_dir).awaitTermination()
    return read_output(spark, f"{output_dir}/profile")


def stream_review_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running confusion matrix of live predictions against analyst reviews."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-confusion")
    for live_df, reviews_df in split_into_batches(
        [(tables.live, "received_at"), (tables.reviews, "reviewed_at")]
    ):
        live_stream = stream_live_feed(
            spark, append_to_inbox(live_df, f"{output_dir}/live"), tables.layout
        )
        review_stream = stream_reviews(
            spark, append_to_inbox(reviews_df, f"{output_dir}/reviews")
        )
        start_confusion(
            live_stream, review_stream, tables.classifier, output_dir
        ).awaitTermination()
    return read_output(spark, f"{output_dir}/confusion")


def stream_centre_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the saved cluster centres daily from the live feed and return them with weights."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "stream-centres")
    initial_model = WeightedModel.from_history(tables.model, tables.connections)
    updater = DailyCentreUpdater(spark, initial_model, output_dir)
    for live_stream in _replay_live_feed(tables, output_dir):
        updater.start(live_stream).awaitTermination()
    model, weights = updater.close_day()
    rows = zip(
        range(len(weights)), model.centres, weights, weights - initial_model.weights
    )
    schema = "cluster_no bigint, centre array<double>, weight bigint, n_live bigint"
    return create_local_df(spark, rows, schema)
