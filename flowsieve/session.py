"""Spark session setup and checkpoint folder helpers. The library works with any session."""

import logging
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from flowsieve.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_SETTINGS = {
    # Keep streaming state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen can produce for wide datasets.
    METHOD_LIMIT_SETTING: "8000",
    # Capturing the Python call site adds milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

log = logging.getLogger(__name__)


def build_session(
    app_name: str = "flowsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and checkpoint folder via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set the recommended codegen method size limit unless one is already configured."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, RECOMMENDED_SETTINGS[METHOD_LIMIT_SETTING])


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be on shared storage that survives executor loss.

    If none is configured, local sessions use a temporary folder and others raise ``InputError``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="flowsieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_run_folder` path and log it so users can find reports and models."""
    folder = new_run_folder(spark, prefix)
    log.info("Writing %s to %s", prefix, folder)
    return folder
