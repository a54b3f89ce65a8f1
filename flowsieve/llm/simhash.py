"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Fingerprints are deduplicated before any comparison, then assigned to the buckets of
:mod:`flowsieve.llm.golay`, where candidate pairs are verified by Hamming distance. An oversized
bucket is split into tiles that together cover all its pairs. Each tile emits only a spanning
forest, which preserves connectivity and keeps the output linear in the size of a group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import broadcast_if_small
from flowsieve.llm.arrays import (
    concat_ranges,
    run_starts,
    text_slices,
    rebatch_by_group,
)
from flowsieve.llm.components import connected_components, union_sets
from flowsieve.llm.golay import MAX_DISTANCE, GolayHash, is_first_collision
from flowsieve.llm.shingles import hash_shingles
from flowsieve.llm.workspace import (
    Workspace,
    select_id_and_text,
    materialize_to_parquet,
)

SHINGLE_WORDS = 3
SEED = 42
SLICE_ROWS = 2048

_TEXT_BATCH_BYTES = 1 << 19
_LOWEST_BITS = 0x0101010101010101
_VOTES_PER_BYTE = 255
_FINGERPRINTS_AT_ONCE = 4096
_FINGERPRINTS_PER_TASK = 100_000
# Buckets up to this size are compared in one vectorized pass per batch rather than one by one.
_SMALL_BUCKET_ROWS = 32
_BATCH_ROWS = 256


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    A text with too few words forms a single shingle; null or blank text yields zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        as_bytes = texts.cast(pa.large_binary()).fill_null(b"")
        values = np.zeros(len(texts), "i8")
        for rows in text_slices(as_bytes, _TEXT_BATCH_BYTES):
            hashes, counts = hash_shingles(
                as_bytes[rows].to_pylist(), shingle_words, SEED
            )
            values[rows] = _majority_bits(hashes, counts)
        return pa.array(values)

    return fingerprint(text)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each consecutive group of hashes, sized by ``counts``."""
    # Each addition updates eight one-byte counters; the block size keeps them from overflowing.
    n_blocks = -(-counts // _VOTES_PER_BYTE)
    starts = (counts.cumsum() - counts).repeat(
        n_blocks
    ) + _VOTES_PER_BYTE * concat_ranges(n_blocks)
    sums = [
        np.add.reduceat(hashes >> bit & _LOWEST_BITS, starts).view("u1")
        for bit in range(8)
    ]
    totals = np.pad(np.stack(sums, axis=1).reshape(-1, 64), [(1, 0), (0, 0)]).cumsum(
        0, np.int64
    )
    votes = np.diff(totals[np.append(0, n_blocks.cumsum())], axis=0)
    return np.packbits(2 * votes > counts[:, None], bitorder="little").view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Null and blank texts have fingerprint zero and are matched like any other text.
    Rows with a null id are dropped, and duplicate rows are preserved in the result.
    """
    fingerprints = select_id_and_text(docs).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group: the one with the smallest id.

    Rows with a null id are dropped. When rows share an id, the one with the smallest text is kept,
    ignoring near duplicates of a smaller id. Only these rows are aggregated; the rest are filtered.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = F.col("doc_id") == F.col("component_id")
    is_unique_canonical = (F.count("*") == 1) & F.bool_and(is_canonical)
    keep_flags = groups.groupBy("doc_id").agg(is_unique_canonical.alias("stays"))
    duplicate_ids = broadcast_if_small(
        materialize_to_parquet(
            keep_flags.where("not stays").drop("stays"), "doubtful-ids"
        )
    )
    canonical_keys = (
        groups.where(is_canonical).join(duplicate_ids, "doc_id", "left_semi").distinct()
    )
    canonical_keys = broadcast_if_small(
        materialize_to_parquet(canonical_keys, "repeated-firsts")
    )

    rows = docs.where("doc_id is not null").select("doc_id", F.struct("*").alias("row"))
    sort_key = F.struct("row.text", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        rows.join(canonical_keys, "doc_id", "left_semi")
        .withColumn("fingerprint", simhash("row.text", shingle_words))
        .join(canonical_keys, ["doc_id", "fingerprint"])
        .groupBy("doc_id")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to (doc_id, fingerprint).

    Fingerprints within Hamming distance ``max_distance`` are connected. A tile compares at most two
    slices of about ``slice_rows`` fingerprints; that size does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find all pairs only up to {MAX_DISTANCE} differing bits."
        )
    with Workspace(fingerprints.sparkSession, "simhash") as workspace:
        fingerprints = workspace.store(fingerprints.select("doc_id", "fingerprint"))
        distinct_df = workspace.store(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("n")
            )
        )
        edges = (
            _assign_tiles(distinct_df, slice_rows, workspace)
            .repartition("key", "tile")
            .sortWithinPartitions("key", "tile")
            .mapInArrow(
                partial(_spanning_edges, max_distance=max_distance), "a long, b long"
            )
        )
        components = connected_components(edges, workspace).withColumnRenamed(
            "node", "fingerprint"
        )
        duplicates = workspace.store(
            distinct_df.join(workspace.store(components), "fingerprint", "left")
            .where("n > 1 or component is not null")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        component_ids = duplicates.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labeled = duplicates.join(workspace.lookup(component_ids), "component")
        groups = fingerprints.join(
            workspace.lookup(labeled.select("fingerprint", "component_id")),
            "fingerprint",
            "left",
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        return materialize_to_parquet(
            groups.select("doc_id", "fingerprint", component_id), "near-duplicates"
        )


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    golay = GolayHash()
    for batch in batches:
        for start in range(0, batch.num_rows, _FINGERPRINTS_AT_ONCE):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINTS_AT_ONCE).to_numpy()
            )
            row_indices, keys = golay.keys(fingerprints)
            yield pa.record_batch(
                {"key": keys, "fingerprint": fingerprints[row_indices]}
            )


def _assign_tiles(
    distinct_df: DataFrame, slice_rows: int, workspace: Workspace
) -> DataFrame:
    """Return (key, tile, fingerprint), with one tile per bucket, or per slice pair if oversized."""
    # Keys take 100x the space of fingerprints, so a whole file split is too large for one task.
    n_partitions = distinct_df.count() // _FINGERPRINTS_PER_TASK + 1
    repartitioned = distinct_df.select("fingerprint").repartition(n_partitions)
    keyed = repartitioned.mapInArrow(
        _generate_bucket_keys, "key long, fingerprint long"
    )
    oversized_buckets = (
        keyed.groupBy("key")
        .agg(F.ceil(F.count("*") / slice_rows).alias("n_slices"))
        .where("n_slices > 1")
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    own_slice = F.pmod(F.xxhash64("fingerprint"), n_slices)
    other_slice = F.col("other")
    tile = F.least(own_slice, other_slice) * n_slices + F.greatest(
        own_slice, other_slice
    )
    return (
        keyed.join(workspace.lookup(oversized_buckets), "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .where((n_slices == 1) | (own_slice != other_slice))
        .select("key", tile.alias("tile"), "fingerprint")
    )


def _find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs within ``max_distance`` in each tile. Tiles begin at ``starts``."""
    sizes = np.diff(starts, append=len(fingerprints))
    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET_ROWS, sizes))
    for step in range(1, _SMALL_BUCKET_ROWS):
        rows = rows[rows + step < ends[rows]]
        distances = np.bitwise_count(
            _to_unsigned(fingerprints[rows] ^ fingerprints[rows + step])
        )
        yield rows[distances <= max_distance], rows[distances <= max_distance] + step
    for start in starts[sizes > _SMALL_BUCKET_ROWS]:
        for batch_start in range(start, ends[start], _BATCH_ROWS):
            rest = _to_unsigned(fingerprints[batch_start : ends[start]])
            a, b = np.nonzero(
                np.bitwise_count(rest[:_BATCH_ROWS, None] ^ rest) <= max_distance
            )
            yield batch_start + a[a < b], batch_start + b[a < b]


def _to_unsigned(values: np.ndarray) -> np.ndarray:
    """Reinterpret as uint64, since NumPy counts the bits of a negative number's absolute value."""
    return values.view(np.uint64)


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["key", "tile"]):
        keys, tiles, fingerprints = (column.to_numpy() for column in batch.columns)
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for a, b in _find_close_pairs(
            fingerprints, run_starts(keys, tiles), max_distance
        ):
            if len(a):
                is_first = is_first_collision(
                    keys[a], fingerprints[a] ^ fingerprints[b]
                )
                union_sets(roots, node_indices[a[is_first]], node_indices[b[is_first]])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
