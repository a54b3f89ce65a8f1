"""Maintain a running confusion matrix of live predictions against analyst reviews.

A stream-stream join cannot retract a match when a later review replaces an earlier one, and since
reviews may arrive at any time, its state could never expire. The stream is therefore stateless.
Each connection's prediction and latest review are stored in a table; a batch looks up its IDs there
and moves the counts of changed connections from their old matrix cell to the new one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsieve.frames import aggregate, cached, materialize
from flowsieve.operators.classifier import Classifier
from flowsieve.operators.labels import REVIEW_STRUCT, with_class
from flowsieve.sources.by_connection import ConnectionUpsertTable
from flowsieve.sources.outputs import OutputTable
from flowsieve.streaming.batches import is_batch_committed, start


def _build_confusion_deltas(labels_df: DataFrame, sign: int) -> DataFrame:
    deltas_df = labels_df.selectExpr(
        "review.class_name", "predicted_class", f"{sign}L as n_connections"
    )
    return deltas_df.dropna()


def start_confusion(
    live_df: DataFrame,
    reviews_df: DataFrame,
    classifier: Classifier,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain connection counts per reviewed and predicted class in ``<output>/confusion``."""
    matrix_table = OutputTable(live_df.sparkSession, f"{output}/confusion")
    labels_table = ConnectionUpsertTable(live_df.sparkSession, f"{output}/opinions")
    predictions_df = (
        classifier.verdicts(live_df, ["conn_id"])
        .select("conn_id", "predicted_class")
        .dropna()
    )
    combined_df = predictions_df.unionByName(
        with_class(reviews_df).selectExpr("conn_id", f"{REVIEW_STRUCT} as review"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = materialize(labels_table.look_up(batch_df))
            changed_df = materialize(labels_table.changes(batch_df, existing_df))
        # Commit the matrix first: once the labels are upserted, a retried batch finds no changes.
        if not is_batch_committed(matrix_table, batch_id):
            counts_df = _build_confusion_deltas(changed_df, 1).union(
                _build_confusion_deltas(
                    existing_df.join(changed_df, "conn_id", "semi"), -1
                )
            )
            if matrix_table.latest() is not None:
                counts_df = counts_df.union(matrix_table.read())
            group_cols = ["class_name", "predicted_class"]
            totals_df = aggregate(
                counts_df, group_cols, n_connections="sum(n_connections)"
            )
            matrix_table.replace(
                totals_df.where("n_connections > 0"), batch_id=batch_id
            )
        labels_table.add(changed_df)

    return start(combined_df.writeStream.foreachBatch(process_batch), output, every)
