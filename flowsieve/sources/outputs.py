"""Versioned outputs with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists, and its append mode may
publish the files of a failed attempt. Here every write goes to a new folder and becomes visible
only once a small commit file references it. A rerun replaces what readers see, an interrupted write
has no effect, and nothing is ever deleted: :meth:`VersionedOutput.superseded` lists what a
retention job may remove. Each output supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve.errors import InputError
from flowsieve.sources import storage

# Deliberately not key=value: Spark's partition discovery would treat that as a partition, and a
# plain read would return the rows of all versions. With this prefix, such a read fails instead.
_VERSION_PREFIX = "version-"


@dataclass
class Commit:
    """A completed write: its folder, job metadata and, for tables, the schema and data paths."""

    number: int
    folder: str
    notes: dict
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)


class VersionedOutput:
    """A folder of output versions, where readers see the latest committed one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed.

        Commit numbers are contiguous, so an exponential search finds the latest without listing
        the many thousands that a long-running stream creates.
        """

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_file(version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        last = bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        if last == 0:
            return None
        return Commit(
            **json.loads(storage.read_bytes(self.spark, self._commit_file(last)))
        )

    def note(self, key: str, default=None):
        """Return the latest commit's metadata value for ``key``, or ``default`` if absent."""
        commit = self.latest()
        return commit.notes.get(key, default) if commit else default

    def path_of(self, commit: Commit) -> str:
        """Return the path of a commit's version folder."""
        return f"{self.path}/{commit.folder}"

    @contextmanager
    def next_version(self, **notes) -> Iterator[Commit]:
        """Start a new version and commit it if the block exits without an error."""
        previous = self.latest()
        version = previous.number + 1 if previous else 1
        commit = Commit(
            version, f"{_VERSION_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}", notes
        )
        commit.parts = previous.parts if previous else []
        yield commit
        content = json.dumps(asdict(commit)).encode()
        storage.create_file(self.spark, self._commit_file(version), content)

    def superseded(self) -> list[str]:
        """List the folders of replaced or aborted writes that the latest commit does not reference.

        An in-progress write has a higher version number than the latest commit and is not listed.
        """
        commit = self._require_commit()
        in_use = {commit.folder, *(part.partition("/")[0] for part in commit.parts)}
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
            and name not in in_use
            and _parse_version_number(name) <= commit.number
        ]

    def _require_commit(self) -> Commit:
        commit = self.latest()
        if commit is None:
            raise InputError(f"Nothing has been written to {self.path}")
        return commit

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"


def _parse_version_number(folder: str) -> int:
    return int(folder.removeprefix(_VERSION_PREFIX).partition("-")[0])


def _parse_partition_value(part: str) -> str:
    return part.partition("/")[2].partition("=")[2]


class OutputTable(VersionedOutput):
    """A versioned Parquet table, optionally partitioned by one column of short ASCII values."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, notes, lambda part, written_partitions: False)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, notes, lambda part, written_partitions: True)

    def replace_partitions(self, rows: DataFrame, **notes) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(
            rows,
            notes,
            lambda part, written_partitions: _parse_partition_value(part)
            not in written_partitions,
        )

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Compact the small files left by appends, preserving rows and latest commit metadata."""
        self.replace_partitions(self.read(partitions), **self._require_commit().notes)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the others."""
        commit = self._require_commit()
        if partitions is None:
            return self._load(commit, commit.parts)
        requested = set(map(str, partitions))
        return self._load(
            commit,
            [
                part
                for part in commit.parts
                if _parse_partition_value(part) in requested
            ],
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        commit = self._require_commit()
        return self._load(
            commit, [part for part in commit.parts if part.startswith(commit.folder)]
        )

    def writes(self) -> dict[str, list[int]]:
        """Map each partition value, in ascending order, to the versions that contain its rows."""
        commit, versions_by_partition = self.latest(), {}
        for part in sorted(commit.parts if commit else [], key=_parse_partition_value):
            versions_by_partition.setdefault(_parse_partition_value(part), []).append(
                _parse_version_number(part)
            )
        return versions_by_partition

    def _write(
        self,
        rows: DataFrame,
        notes: dict,
        should_retain: Callable[[str, set[str]], bool],
    ) -> None:
        with self.next_version(**notes) as commit:
            path = self.path_of(commit)
            rows.write.parquet(path, partitionBy=self.partition_by)
            new_parts = [commit.folder]
            if self.partition_by:
                names = storage.list_names(self.spark, path)
                new_parts = [f"{commit.folder}/{name}" for name in names if "=" in name]
            written_partitions = set(map(_parse_partition_value, new_parts))
            commit.parts = [
                part for part in commit.parts if should_retain(part, written_partitions)
            ] + new_parts
            commit.schema = rows.schema.jsonValue()

    def _load(self, commit: Commit, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        # ignoreInvalidPartitionPaths allows partitions to span multiple version folders.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*(f"{self.path}/{part}" for part in parts)).to(
            schema.toNullable()
        )


def publish(
    rows: DataFrame, path: str, partition_by: str | None = None, **notes
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    table = OutputTable(rows.sparkSession, path, partition_by)
    table.replace(rows, **notes)
    return table.read()


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table written by this library."""
    return OutputTable(spark, path).read()
