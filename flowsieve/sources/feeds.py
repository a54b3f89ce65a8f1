"""Streaming Parquet file sources with explicit schemas.

``options`` are passed to Spark's file source. Unless they set another limit, each micro-batch reads
files up to ``BATCH_BYTES``; any remaining backlog is processed in later micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve.layout import LABEL, FeatureLayout
from flowsieve.sources import storage

_CONNECTION_DDL = "conn_id bigint, sensor_id bigint, started_at timestamp_ntz"
_REVIEW_DDL = (
    f"review_id bigint, conn_id bigint, reviewed_at timestamp_ntz, {LABEL} string"
)

BATCH_BYTES = 1 << 30


def with_batch_limit(options: dict) -> dict:
    """Return the file source options with a default micro-batch size limit if none is set."""
    has_file_limit = "maxFilesPerTrigger" in options
    return options if has_file_limit else {"maxBytesPerTrigger": BATCH_BYTES, **options}


def _stream(
    spark: SparkSession, folder: str, schema: StructType | str, options: dict
) -> DataFrame:
    storage.require_path(spark, folder, "the feed")
    return (
        spark.readStream.schema(schema)
        .options(**with_batch_limit(options))
        .parquet(folder)
    )


def _build_feed_schema(base_ddl: str, layout: FeatureLayout) -> StructType:
    return StructType([*StructType.fromDDL(base_ddl), *layout.feature_schema()])


def stream_live_feed(
    spark: SparkSession, folder: str, layout: FeatureLayout, **options
) -> DataFrame:
    """Stream unlabelled connections, each with the time the collector first received it."""
    schema = _build_feed_schema(f"{_CONNECTION_DDL}, received_at timestamp_ntz", layout)
    return _stream(spark, folder, schema, options)


def stream_labelled_feed(
    spark: SparkSession, folder: str, layout: FeatureLayout, **options
) -> DataFrame:
    """Stream labelled connections."""
    schema = _build_feed_schema(f"{_CONNECTION_DDL}, {LABEL} string", layout)
    return _stream(spark, folder, schema, options)


def stream_reviews(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream the labels that analysts assigned to connections on review."""
    return _stream(spark, folder, _REVIEW_DDL, options)
