"""Utilities for small files and folders on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from flowsieve.errors import InputError, TooLargeError
from flowsieve.session import new_run_folder

MAX_SMALL_BYTES = 256 << 20


def _resolve_path(spark: SparkSession, path: str):
    context = spark.sparkContext
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def require_path(spark: SparkSession, pattern: str, description: str) -> None:
    """Fail fast with ``InputError`` if a path or glob pattern matches nothing."""
    file_system, path = _resolve_path(spark, pattern)
    if not file_system.globStatus(path):
        raise InputError(f"Cannot find {description}: there is nothing at {pattern}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(entries[i].getPath().getName() for i in range(len(entries)))


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its fully qualified URI. Fail if it is not empty."""
    if list_names(spark, folder):
        raise InputError(f"{folder} is not empty. Choose a new folder.")
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder inside the shared folder and delete it on exit."""
    folder = new_run_folder(spark, purpose)
    create_empty_folder(spark, folder)
    try:
        yield folder
    finally:
        file_system, path = _resolve_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces ``location`` if the block exits without an error.

    Use this for outputs that other programs read from a fixed path. The previous output is moved
    to the sibling ``_superseded`` folder.
    """
    folder, _, name = location.rstrip("/").rpartition("/")
    unique_name = f"{name}-{uuid.uuid4().hex}"
    yield f"{folder}/_drafts/{unique_name}"
    if exists(spark, location):
        _move(spark, location, f"{folder}/_superseded/{unique_name}")
    _move(spark, f"{folder}/_drafts/{unique_name}", location)


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _resolve_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], path):
        raise OSError(f"Cannot move {source} to {target}")


def read_bytes(spark: SparkSession, file: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _resolve_path(spark, file)
    status = file_system.getFileStatus(path)
    if status.isDirectory() or status.getLen() > MAX_SMALL_BYTES:
        raise InputError(f"{file} should be one small file.")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Atomically create a small file. Fail if it already exists."""
    file_system, path = _resolve_path(spark, file)
    _, staging_path = _resolve_path(
        spark, f"{file.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(staging_path, path):
        raise FileExistsError(
            f"{file} has been written by another job in the meantime."
        )


def read_small_table(spark: SparkSession, path: str) -> pa.Table:
    """Read a size-limited Parquet file or folder, such as a model artifact, without a Spark job."""
    file_system, location = _resolve_path(spark, path)
    if file_system.getContentSummary(location).getLength() > MAX_SMALL_BYTES:
        raise TooLargeError(f"{path} is too large to hold in memory.")
    files = [path]
    if file_system.getFileStatus(location).isDirectory():
        files = [
            f"{path}/{name}" for name in list_names(spark, path) if name[0] not in "._"
        ]
    tables = [
        pq.ParquetFile(pa.BufferReader(read_bytes(spark, file))).read()
        for file in files
    ]
    return pa.concat_tables(tables, promote_options="default")


def write_small_table(spark: SparkSession, table: pa.Table, file: str) -> None:
    """Write an in-memory Arrow table to a single new Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    create_file(spark, file, buffer.getvalue().to_pybytes())
