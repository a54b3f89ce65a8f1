"""Maintain per-cluster class counts from a stream of labelled connections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowsieve.frames import aggregate
from flowsieve.models import ClusterModel
from flowsieve.operators.assignment import assign_valid_rows
from flowsieve.operators.labels import with_class
from flowsieve.operators.profiles import build_contingency_table, with_class_rank
from flowsieve.sources.outputs import OutputTable
from flowsieve.streaming.batches import start


def start_profile(
    connections_df: DataFrame,
    model: ClusterModel,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the running totals per cluster and class into ``<output>/profile``.

    State is bounded to one entry per cluster and class, so it needs no watermark and includes
    late rows.
    """
    profile_table = OutputTable(connections_df.sparkSession, f"{output}/profile")
    totals_df = build_contingency_table(
        assign_valid_rows(
            with_class(connections_df), model, ["class_name", "started_at"]
        ),
        first_started_at="min(started_at)",
        last_started_at="max(started_at)",
    )

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        if profile_table.latest() is not None:
            updates_df = updates_df.unionByName(profile_table.read().drop("rank_no"))
        # Totals only increase, so the maximum is the latest value and batch retries are idempotent.
        merged_df = aggregate(
            updates_df,
            ["cluster_no", "class_name"],
            n_rows="max(n_rows)",
            first_started_at="min(first_started_at)",
            last_started_at="max(last_started_at)",
        )
        profile_table.replace(with_class_rank(merged_df), batch_id=batch_id)

    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert), output, every
    )
