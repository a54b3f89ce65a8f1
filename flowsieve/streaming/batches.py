"""Shared streaming utilities: triggers, exactly-once writes and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowsieve.frames import aggregate, cached, collect_at_most
from flowsieve.sources.outputs import OutputTable

MAX_DATES = 100_000
MAX_WRITES_PER_PAST_DATE = 16


def start(writer: DataStreamWriter, output: str, every: str | None) -> StreamingQuery:
    """Start a streaming query, or resume it from ``<output>/checkpoint``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without one, the query processes
    all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def is_batch_committed(table: OutputTable, batch_id: int) -> bool:
    """Return whether a batch is already committed, as Spark retries interrupted batches."""
    return table.note("batch_id", -1) >= batch_id


class DeduplicatedTable(OutputTable):
    """A table that stores each live connection once, even if it is late or redelivered.

    A watermark would drop late rows, and deduplicating without one would keep every ID ever seen
    in the state store. A redelivered row has the same ``received_at`` as the original, so each
    batch is only checked against stored rows in its own time range.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="received_date")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and append the connections that are not stored yet."""
        if is_batch_committed(self, batch_id):
            return
        self._compact_past_dates()
        with_date_df = batch_df.selectExpr(
            "*", "cast(received_at as date) as received_date"
        )
        with cached(with_date_df) as rows:
            new_df = rows.dropDuplicates(["conn_id"])
            if self.latest() is not None:
                new_df = new_df.join(self._ids_received_with(rows), "conn_id", "anti")
            self.append(new_df, batch_id=batch_id)

    def _compact_past_dates(self) -> None:
        """Compact past date partitions so the folder count grows with days rather than batches."""
        past_partitions = list(self.writes().items())[:-1]
        if fragmented_dates := [
            date
            for date, versions in past_partitions
            if len(versions) > MAX_WRITES_PER_PAST_DATE
        ]:
            self.compact(fragmented_dates)

    def _ids_received_with(self, rows: DataFrame) -> DataFrame:
        ranges_df = aggregate(
            rows,
            ["received_date"],
            earliest="string(min(received_at))",
            latest="string(max(received_at))",
        )
        daily_ranges = sorted(
            collect_at_most(ranges_df, MAX_DATES, "dates in one batch")
        )
        existing_df = self.read(row.received_date for row in daily_ranges)
        if daily_ranges:
            existing_df = existing_df.where(
                f"received_at >= timestamp_ntz'{daily_ranges[0].earliest}' "
                f"and received_at <= timestamp_ntz'{daily_ranges[-1].latest}'"
            )
        return existing_df.select("conn_id")
