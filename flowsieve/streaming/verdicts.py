"""Score the live feed and count suspected attacks per sensor and hour."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsieve.frames import aggregate, collect_at_most
from flowsieve.functions.times import traffic_hour
from flowsieve.operators.classifier import Classifier
from flowsieve.sources.outputs import OutputTable
from flowsieve.streaming.batches import (
    MAX_DATES,
    DeduplicatedTable,
    is_batch_committed,
    start,
)


def _score_connections(live_df: DataFrame, classifier: Classifier) -> DataFrame:
    with_hour_df = live_df.withColumn("hour_start", traffic_hour())
    return classifier.verdicts(
        with_hour_df, ["conn_id", "sensor_id", "received_at", "hour_start"]
    )


def start_scoring(
    live_df: DataFrame, classifier: Classifier, output: str, every: str | None = None
) -> StreamingQuery:
    """Write one prediction per live connection to ``<output>/verdicts``."""
    predictions_table = DeduplicatedTable(live_df.sparkSession, f"{output}/verdicts")
    return start(
        _score_connections(live_df, classifier).writeStream.foreachBatch(
            predictions_table.add
        ),
        output,
        every,
    )


def _update_alert_counts(
    alerts_table: OutputTable, new_predictions_df: DataFrame, batch_id: int
) -> None:
    counts_df = new_predictions_df.selectExpr(
        "sensor_id",
        "hour_start",
        "cast(hour_start as date) as traffic_date",
        "1L as n_connections",
        "if(cluster_no is null, 1L, 0L) as n_unscored",
        "if(is_attack, 1L, 0L) as n_alerts",
        "distance as max_distance",
    )
    if alerts_table.latest() is not None:
        dates_df = counts_df.select("traffic_date").distinct()
        date_rows = collect_at_most(dates_df, MAX_DATES, "dates in one batch")
        counts_df = counts_df.unionByName(
            alerts_table.read(row.traffic_date for row in date_rows)
        )
    totals_df = aggregate(
        counts_df,
        ["sensor_id", "hour_start", "traffic_date"],
        n_connections="sum(n_connections)",
        n_unscored="sum(n_unscored)",
        n_alerts="sum(n_alerts)",
        max_distance="max(max_distance)",
    )
    alerts_table.replace_partitions(totals_df, batch_id=batch_id)


def start_alerts(
    live_df: DataFrame, classifier: Classifier, output: str, every: str | None = None
) -> StreamingQuery:
    """Score like :func:`start_scoring` and maintain hourly sensor counts in ``<output>/alerts``.

    Each batch's new predictions are aggregated into their date partitions, however late they
    arrive. Other partitions are not read or written.
    """
    predictions_table = DeduplicatedTable(live_df.sparkSession, f"{output}/verdicts")
    alerts_table = OutputTable(live_df.sparkSession, f"{output}/alerts", "traffic_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.add(batch_df, batch_id)
        if not is_batch_committed(alerts_table, batch_id):
            _update_alert_counts(
                alerts_table, predictions_table.read_last_write(), batch_id
            )

    return start(
        _score_connections(live_df, classifier).writeStream.foreachBatch(process_batch),
        output,
        every,
    )
