"""A persistent table of per-connection state, upserted in small batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, prepare_lookup
from flowsieve.sources.outputs import OutputTable

MAX_WRITES_PER_RANGE = 16

# Adjacent IDs arrive together, so assign ranges of 2^24 IDs round-robin to 1024 partitions.
_ID_RANGE_BUCKET = "pmod(shiftright(conn_id, 24), 1024)"


def _aggregate_max_per_connection(rows: DataFrame) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in ("conn_id", "id_range")]
    return rows.groupBy("conn_id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )


class ConnectionUpsertTable:
    """A table keyed by ``conn_id`` that merges rows by taking the maximum of each column.

    Upserts are therefore idempotent and order-independent. Each batch reads only its own ID ranges
    and appends only changed rows. A partition is compacted once it accumulates too many appends.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = OutputTable(spark, path, partition_by="id_range")

    def read(self) -> DataFrame:
        """Return the current row for each connection."""
        return _aggregate_max_per_connection(self.table.read())

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the IDs in ``batch_df``, which must have the table schema."""
        if self.table.latest() is None:
            return batch_df.limit(0)
        ids_df = prepare_lookup(batch_df.select("conn_id").distinct())
        bucketed_df = ids_df.selectExpr("conn_id", f"{_ID_RANGE_BUCKET} as id_range")
        id_ranges = aggregate(
            bucketed_df, ["id_range"], low="min(conn_id)", high="max(conn_id)"
        ).collect()
        id_bounds = [bound for row in id_ranges for bound in (row.low, row.high)] or [0]
        candidates_df = self.table.read(row.id_range for row in id_ranges).where(
            F.col("conn_id").between(min(id_bounds), max(id_bounds))
        )
        return _aggregate_max_per_connection(
            candidates_df.join(ids_df, "conn_id", "semi")
        )

    @staticmethod
    def changes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Merge ``batch_df`` with ``existing_df`` and return only the new or updated rows."""
        return _aggregate_max_per_connection(
            existing_df.unionByName(batch_df)
        ).subtract(existing_df)

    def add(self, changes_df: DataFrame) -> None:
        """Compact any fragmented partitions, then append the changed rows atomically."""
        writes = self.table.writes()
        if fragmented_partitions := [
            part for part in writes if len(writes[part]) > MAX_WRITES_PER_RANGE
        ]:
            compacted_df = _aggregate_max_per_connection(
                self.table.read(fragmented_partitions)
            )
            self.table.replace_partitions(
                compacted_df.withColumn("id_range", F.expr(_ID_RANGE_BUCKET))
            )
        self.table.append(changes_df.withColumn("id_range", F.expr(_ID_RANGE_BUCKET)))
