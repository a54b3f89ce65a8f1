"""Ingest data files as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsieve.frames import create_local_df
from flowsieve.sources.data_files import classify_lines, stream_lines
from flowsieve.sources.names import read_names
from flowsieve.streaming.batches import start


def start_ingest(
    spark: SparkSession,
    names_path: str,
    data_folder: str,
    output: str,
    every: str | None = None,
    **source_options,
) -> StreamingQuery:
    """Append each new file's lines to ``<output>/lines``, as ``accepted`` or ``rejected``.

    Parsed and quarantined rows go to two partitions of one file sink. Its log commits both
    atomically, so an interruption cannot lose or duplicate a line, and each line is parsed once.
    """
    layout = read_names(spark, names_path)
    lines_df = classify_lines(
        stream_lines(spark, data_folder, **source_options), layout
    )
    writer = lines_df.writeStream.format("parquet").partitionBy("outcome")
    return start(writer.option("path", f"{output}/lines"), output, every)


def read_ingested(spark: SparkSession, names_path: str, output: str) -> DataFrame:
    """Read all committed lines with their ``outcome``. The result may be empty."""
    empty_df = create_local_df(spark, [], "source_file string, line_text string")
    schema = classify_lines(empty_df, read_names(spark, names_path)).schema
    return spark.read.schema(schema).parquet(f"{output}/lines")
