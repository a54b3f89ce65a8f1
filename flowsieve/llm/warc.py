"""Write WARC files and read them in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
tasks only report candidates, each with the offset of its successor. The real records are those
on the chain from byte 0, which pointer jumping finds in a logarithmic number of rounds: first
within each range, then across ranges. Only offsets are shuffled, never payloads.

Tasks access files through ``pyarrow.fs``, which supports local and shared disks, HDFS and common
object stores.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowsieve.errors import InputError
from flowsieve.llm.warc_format import WarcReader, WarcRecord, digest, encode_record
from flowsieve.llm.workspace import Workspace, materialize_to_parquet
from flowsieve.sources import storage

RANGE_BYTES = 4 << 20

_RANGES_PER_TASK = 16
_BATCH_BYTES = 4 << 20
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a ``response`` and the others as ``revisit`` records that refer to it. The id
    is stored in the ``Page-ID`` field. Null html becomes an empty payload, a null URL or id omits
    the field, and whitespace in a URL is percent-encoded. A page with a null id is always a
    response; duplicate rows are each written.

    The folder must be new or empty. Each partition is written to a temporary file and renamed on
    completion, so a retried task leaves no partial or duplicate output file.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    can_deduplicate = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(can_deduplicate)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = storage.create_empty_folder(spark, folder)
    write = partial(_write_partition, folder=uri, date=date, compress=compress)
    with Workspace(spark, "warc-writer") as workspace:
        records = hashed_pages.join(workspace.lookup(originals), "content", "left")
        return records.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['content'].hex()}/{date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original_id = page["original_id"]
    is_revisit = original_id is not None and page["page_id"] not in (None, original_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = make_record_id(original_id)
    block = _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    return encode_record(fields, block, compress)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, date, compress))
            n_records += 1
    filename = f"part-{TaskContext.get().partitionId():05d}.warc"
    fs.move(temp_path, f"{path}/{filename}.gz" if compress else f"{path}/{filename}")
    yield pa.record_batch({"n": [n_records]})


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    allow_damaged: bool = False,
) -> DataFrame:
    """Read records from plain or gzipped WARC files, given a file, folder or glob pattern.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    all header ``fields`` keyed by lowercase name, the ``payload`` as stored, and a recomputed
    ``payload_digest``. Empty files and folders yield no records. If a file's record chain breaks
    early, raise ``InputError``, or with ``allow_damaged`` return the records before the break.
    """
    files = spark.read.format("binaryFile").load(path)
    files = files.select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("size")
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.where("size > 0").withColumn("start", F.explode(starts))
    with Workspace(spark, "warc-reader") as workspace:
        ranges = workspace.store(ranges)
        n_ranges, last_start = ranges.agg(F.count("*"), F.max("start")).first()
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = max(1, min(n_ranges, parallelism), n_ranges // _RANGES_PER_TASK)
        candidates = workspace.store(
            ranges.repartition(n_tasks).mapInArrow(
                partial(_find_candidate_offsets, range_bytes=range_bytes),
                "path string, offset long, successor long, exit long",
            )
        )
        n_rounds = ((last_start or 0) // range_bytes).bit_length()
        splits = materialize_to_parquet(
            _resolve_range_starts(candidates, n_rounds, workspace), "warc-boundaries"
        )
        if not allow_damaged:
            _validate_record_chains(ranges.where("start = 0"), splits)
    return splits.repartition(n_tasks).mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, taken from the referenced record for revisits and
    from the record itself otherwise. It is null if the referenced record is missing."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", F.struct(*columns))
    targets = originals.select(F.col("record_id").alias("refers_to"), "original")
    revisits = records.where(is_revisit).drop("original")
    resolved = revisits.join(
        materialize_to_parquet(targets.dropDuplicates(["refers_to"]), "warc-originals"),
        "refers_to",
        "left",
    )
    return originals.unionByName(resolved)


@contextmanager
def _open_archive(uri: str) -> Iterator[WarcReader]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), 1 << 18) as stream:
        yield WarcReader(stream)


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate record offsets in each byte range. ``exit`` is the offset at which a
    candidate's chain leaves the range or breaks."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_archive(row["path"]) as archive:
            candidates = list(
                archive.candidates(row["start"], row["start"] + range_bytes)
            )
        if candidates:
            offsets, successors = np.array(candidates).T
            is_last = ~np.isin(successors, offsets)
            pointers = np.where(
                is_last,
                np.arange(len(candidates)),
                np.searchsorted(offsets, successors),
            )
            for _ in range(len(candidates).bit_length()):
                pointers = pointers[pointers]
            yield pa.record_batch(
                [
                    pa.repeat(row["path"], len(candidates)),
                    offsets,
                    successors,
                    successors[pointers],
                ],
                ["path", "offset", "successor", "exit"],
            )


def _resolve_range_starts(
    candidates: DataFrame, n_rounds: int, workspace: Workspace
) -> DataFrame:
    """Return (path, offset, exit) for the first real record in each range.

    In round i, ``jumps`` point 2^i ranges ahead, and the number of reachable offsets doubles.
    """
    join_keys = ["path", "offset"]
    reachable = candidates.where("offset = 0").select(join_keys)
    entry_offsets = reachable.union(candidates.select("path", "exit")).distinct()
    jumps = candidate_splits = workspace.store(
        candidates.drop("successor").join(entry_offsets, join_keys, "left_semi")
    )
    for round_no in range(n_rounds):
        if round_no:
            next_jumps = jumps.toDF("path", "exit", "farther")
            doubled_jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
                *join_keys, "farther as exit"
            )
            jumps = workspace.store(doubled_jumps)
        endpoints = F.explode(F.array_compact(F.array("offset", "exit"))).alias(
            "offset"
        )
        reachable = reachable.join(jumps, join_keys, "left").select("path", endpoints)
    return candidate_splits.join(reachable, join_keys, "left_semi")


def _validate_record_chains(files: DataFrame, splits: DataFrame) -> None:
    chain_ends = splits.groupBy("path").agg(F.max("exit").alias("end"))
    damaged = (
        files.join(chain_ends, "path", "left")
        .fillna({"end": 0})
        .where("end != size")
        .first()
    )
    if damaged:
        raise InputError(
            f"{damaged.path} is damaged: no record begins at byte {damaged.end}."
        )


def _record_to_row(path: str, offset: int, record: WarcRecord) -> tuple:
    fields, payload = record.fields, record.payload()
    field_names = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    return path, offset, *map(fields.get, field_names), fields, payload, digest(payload)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open_archive(split["path"]) as archive:
            for offset, record in archive.records(split["offset"], split["exit"]):
                rows.append(_record_to_row(split["path"], offset, record))
                n_bytes += len(record.block) + sum(map(len, record.fields.values()))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
