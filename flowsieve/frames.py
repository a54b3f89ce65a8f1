"""Size-aware DataFrame helpers for collecting, broadcasting, caching and repartitioning."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from flowsieve.errors import TooLargeError
from flowsieve.session import get_checkpoint_folder

SMALL_ROWS = 100_000
BROADCAST_THRESHOLD_BYTES = 16 << 20

_FIXED_WIDTH_TYPES = (BooleanType, NumericType)

# At this many rows per core, a single fit saturates the cluster.
_BUSY_ROWS_PER_CORE = 1_000_000

T = TypeVar("T")


def aggregate(frame: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as ``alias="SQL expression"``."""
    agg_exprs = [F.expr(f"{sql} as {name}") for name, sql in aggregates.items()]
    return frame.groupBy(*keys).agg(*agg_exprs)


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert a small collection of rows to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame whose size is known to the optimizer."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(
            f"There are more than {limit:,} {description}, too many to hold in memory."
        )
    return rows


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def _estimate_size(frame: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes, computed on the executors."""
    frame = frame.toDF(*(f"column_{i}" for i in range(len(frame.columns))))
    row_bytes = F.lit(8 * (len(frame.columns) + 1))
    for field in frame.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(frame[field.name].cast("string")), F.lit(0)
            )
    n_rows, n_bytes = frame.agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return n_rows, n_bytes or 0


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its estimated size is within the threshold."""
    return (
        F.broadcast(table)
        if _estimate_size(table)[1] <= BROADCAST_THRESHOLD_BYTES
        else table
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse: as a local relation if small, otherwise as a checkpoint.

    It is computed once in either case, and its size is checked before any rows are collected.
    """
    if frame.isLocal():
        return frame
    with cached(frame):
        n_rows, n_bytes = _estimate_size(frame)
        if n_rows > SMALL_ROWS or n_bytes > BROADCAST_THRESHOLD_BYTES:
            return checkpoint_df(frame)
        return frame.sparkSession.createDataFrame(
            frame.toArrow().combine_chunks(), frame.schema
        )


def prepare_lookup(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if it is small enough.

    Larger lookups use a shuffle join, where adaptive query execution splits skewed partitions.
    That requires both join sides to come directly from a shuffle, which the checkpoint ensures.
    """
    lookup_df = materialize(frame)
    return F.broadcast(lookup_df) if lookup_df.isLocal() else lookup_df


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context, unless it is already cached.

    Lineage is preserved, so lost blocks are recomputed.
    """
    current_level = frame.storageLevel
    if current_level.useMemory or current_level.useDisk:
        yield frame
        return
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def estimate_num_partitions(scan: DataFrame) -> int:
    """Return a partition count for heavy work on a scan: one per split, at least one per core."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether an input would leave at least half of the cores idle.

    Spark creates about one split per core once there are a few megabytes per core, and then
    increases the split size. Only a split count well below the core count indicates a small input.
    """
    return (
        2 * scan.rdd.getNumPartitions()
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition an input with few splits evenly across cores. Large inputs are not shuffled."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(n_cores) if has_few_splits(scan) else scan


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently to keep the cluster busy while one is waiting."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def max_concurrent_fits(spark: SparkSession, n_rows: int, at_most: int = 4) -> int:
    """Return how many Spark ML fits to run concurrently. Each caches its own copy of the data."""
    saturation_rows = _BUSY_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(at_most, saturation_rows // max(n_rows, 1)))
