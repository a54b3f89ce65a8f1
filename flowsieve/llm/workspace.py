"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import broadcast_if_small
from flowsieve.session import new_run_folder
from flowsieve.sources.storage import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 2 MB, regardless of row width.

    Several copies of each batch are held off-heap, in buffers that outlive the task.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_SETTING, "2m")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a result into a new table under ``spark.checkpoint.dir``, which stays there."""
    return _write_and_read(df, new_run_folder(df.sparkSession, purpose))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID and making null text empty."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


class Workspace:
    """A temporary directory for one job's tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._scratch = scratch_folder(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> Self:
        self._folder = self._scratch.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self._scratch.__exit__(*exc_info)

    def new_path(self) -> str:
        """Return an unused table path in the workspace."""
        return f"{self._folder}/table-{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the workspace, truncating its lineage."""
        return _write_and_read(df, self.new_path())

    def store_in_waves(
        self,
        df: DataFrame,
        key: Column,
        transform: Callable[[DataFrame], DataFrame],
        wave_rows: int,
    ) -> DataFrame:
        """Apply ``transform`` in batches of about ``wave_rows`` rows and materialize the result.

        Batching limits the size of each shuffle. Rows with the same ``key`` share a batch.
        """
        paths = [self.new_path() for _ in range(max(1, ceil(df.count() / wave_rows)))]
        batch_col = F.pmod(F.xxhash64(key), F.lit(len(paths)))
        for batch_no, path in enumerate(paths):
            schema = _write_and_read(
                transform(df.where(batch_col == batch_no)), path
            ).schema
        return df.sparkSession.read.schema(schema).parquet(*paths)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Materialize one side of a join, broadcasting it to avoid a shuffle if it is small."""
        return broadcast_if_small(self.store(df))
