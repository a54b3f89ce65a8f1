"""Replay stored tables, unchanged, as the files and feeds they were ingested from.

Use this to reprocess an archive through the file and streaming jobs, for a backfill or after
a model change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_replay_files(lines_df: DataFrame, folder: str) -> str:
    """Write stored data lines into ``folder`` and return the path of the data files.

    The output is partitioned by ``file_id``, so multiple tasks can write a large file in parallel.
    """
    path = f"{folder}/data"
    sorted_df = lines_df.sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line_text"
    )
    sorted_df.write.mode("append").partitionBy("file_id").text(path)
    return path


def with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``source_file`` path of replayed rows with the ``file_id`` parsed from it."""
    file_id = F.substring_index(
        F.substring_index("source_file", "file_id=", -1), "/", 1
    )
    parsed_df = df.withColumn("source_file", file_id.cast("bigint"))
    return parsed_df.withColumnRenamed("source_file", "file_id")


def split_into_batches(
    feeds: Sequence[tuple[DataFrame, str]], num_batches: int = 3
) -> list[list[DataFrame]]:
    """Split feeds into batches by equal-width, ascending ranges of a non-null column in each.

    Every row belongs to exactly one batch. All feeds share the same range boundaries.
    """
    bounds = [
        bound
        for df, order_col in feeds
        for bound in df.agg(F.min(order_col), F.max(order_col)).first()
    ]
    bounds = [bound for bound in bounds if bound is not None]
    if not bounds:
        return [[df for df, _ in feeds]]
    min_value, max_value = min(bounds), max(bounds)
    upper_bounds = [
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches + 1)
    ]

    def filter_batch(df: DataFrame, order_col: str, batch_index: int) -> DataFrame:
        def get_upper_bound(index: int):
            return F.lit(str(upper_bounds[index])).cast(df.schema[order_col].dataType)

        bounded_df = df.where(F.col(order_col) <= get_upper_bound(batch_index))
        return (
            bounded_df.where(F.col(order_col) > get_upper_bound(batch_index - 1))
            if batch_index
            else bounded_df
        )

    return [
        [filter_batch(df, order_col, i) for df, order_col in feeds]
        for i in range(num_batches)
    ]


def append_to_inbox(df: DataFrame, inbox_path: str) -> str:
    """Append rows to an inbox folder as Parquet files and return its path."""
    df.write.mode("append").parquet(inbox_path)
    return inbox_path
