"""Process blocks of rows as matrices of scaled feature vectors inside Spark tasks.

This module needs only NumPy and Arrow and is pickled by value with the tasks, so the library does
not have to be installed on the executors.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# An encoded row holds raw numeric features and each categorical feature's one-hot index, if any.
NUMERIC_COL = "_numbers"
ONE_HOT_INDICES_COL = "_hot_slots"
NO_INDEX = -1
# Number of identical rows an encoded row represents, if duplicates have been aggregated.
WEIGHT_COL = "weight"
# Index of a row's target output for supervised training.
TARGET_COL = "_target"

_BLOCK_ENTRIES = 1 << 19
_ORDERED_BYTES = 64 << 20
_ORDERED_BATCH_ROWS = 4096


class VectorBlock(NamedTuple):
    """A block of rows: passthrough columns, feature vectors and a mask of the valid vectors."""

    columns: pa.RecordBatch
    vectors: np.ndarray
    complete: np.ndarray

    def weights(self) -> np.ndarray:
        """Return row weights: ``WEIGHT_COL`` if present, otherwise 1. Incomplete rows get 0."""
        has_weights = WEIGHT_COL in self.columns.column_names
        return self.complete * (
            self.columns[WEIGHT_COL].to_numpy() if has_weights else 1.0
        )

    def as_lists(self) -> pa.ListArray:
        """Return the dense vectors as an Arrow list array, with nulls for incomplete rows."""
        n_rows, n_features = self.vectors.shape
        return _to_list_array(
            np.full(n_rows, n_features), self.vectors.ravel(), self.complete
        )


class CompactBlock(NamedTuple):
    """A block of vectors restricted to the feature indices (``slots``) active in any of them.

    ``entries`` has one row per slot and one column per vector. Incomplete input rows have weight 0.
    """

    slots: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    targets: np.ndarray


def _to_list_array(
    lengths: np.ndarray, values: np.ndarray, complete: np.ndarray
) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("i4")
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~complete))


def _to_matrix(column: pa.Array, dtype: str, n_rows: int) -> np.ndarray:
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy(zero_copy_only=False)
        return values.reshape(n_rows, len(values) // n_rows)
    values = _decompress_array(column[0], dtype)
    return values.reshape(len(values) // n_rows, n_rows).T


def _decompress_array(cell: pa.Scalar, dtype: str) -> np.ndarray:
    buffer = cell.as_buffer()
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "lz4"), dtype
    )


def _compressed(matrix: np.ndarray) -> bytes:
    """Compress a matrix with LZ4, prefixed with its uncompressed size in eight bytes.

    Column-major order is used because most values repeat within a column.
    """
    return matrix.nbytes.to_bytes(8) + pa.compress(
        matrix.tobytes("F"), "lz4", asbytes=True
    )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into one row of binary columns that Spark treats as opaque."""
    for batch in batches:
        if n_rows := batch.num_rows:
            packed = {
                "n_rows": [n_rows],
                NUMERIC_COL: [
                    _compressed(_to_matrix(batch[NUMERIC_COL], "f8", n_rows))
                ],
                ONE_HOT_INDICES_COL: [
                    _compressed(_to_matrix(batch[ONE_HOT_INDICES_COL], "i4", n_rows))
                ],
            }
            for name in batch.drop_columns(
                [NUMERIC_COL, ONE_HOT_INDICES_COL]
            ).column_names:
                packed[name] = [_compressed(batch[name].to_numpy())]
            yield pa.record_batch(packed)


def _split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        if not pa.types.is_list(batch[NUMERIC_COL].type):
            for offset, n_rows in enumerate(batch["n_rows"].to_pylist()):
                yield batch.slice(offset, 1), n_rows
        elif batch.num_rows:
            yield batch, batch.num_rows


def read_blocks(
    batches: Iterable[pa.RecordBatch], std_devs: np.ndarray, nonzero_only: bool = False
) -> Iterator[VectorBlock]:
    """Decode packed or unpacked rows into scaled dense vectors, in blocks of a few megabytes."""
    divisors = np.where(std_devs > 0, std_devs, np.inf)
    block_rows = max(1, _BLOCK_ENTRIES // len(divisors))
    for batch, n_rows in _split_batches(batches):
        numeric = _to_matrix(batch[NUMERIC_COL], "f8", n_rows)
        one_hot_indices = _to_matrix(batch[ONE_HOT_INDICES_COL], "i4", n_rows)
        columns = batch.drop_columns([NUMERIC_COL, ONE_HOT_INDICES_COL])
        if WEIGHT_COL in columns.column_names and not pa.types.is_list(
            batch[NUMERIC_COL].type
        ):
            columns = pa.record_batch(
                {WEIGHT_COL: _to_matrix(batch[WEIGHT_COL], "f8", n_rows).ravel()}
            )
        for start in range(0, n_rows, block_rows):
            rows = slice(start, start + block_rows)
            vectors, complete = _to_dense_vectors(
                numeric[rows], one_hot_indices[rows], divisors
            )
            if nonzero_only:
                complete &= vectors.any(axis=1)
            yield VectorBlock(columns[rows], vectors, complete)


def sort_within_chunks(
    batches: Iterable[pa.RecordBatch], sort_col: str
) -> Iterator[pa.RecordBatch]:
    """Sort rows by ``sort_col`` within chunks of bounded size to avoid spilling."""
    batches = iter(batches)
    for first_batch in batches:
        chunk, n_bytes = [first_batch], first_batch.nbytes
        while n_bytes < _ORDERED_BYTES and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            n_bytes += batch.nbytes
        chunk = pa.Table.from_batches(chunk).combine_chunks()
        order = pc.sort_indices(chunk[sort_col])
        for start in range(0, len(order), _ORDERED_BATCH_ROWS):
            yield from chunk.take(order.slice(start, _ORDERED_BATCH_ROWS)).to_batches()


def _to_dense_vectors(
    numeric: np.ndarray, one_hot_indices: np.ndarray, divisors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_rows, n_numeric = numeric.shape
    complete = np.isfinite(numeric).all(axis=1)
    vectors = np.zeros((n_rows, len(divisors)))
    np.divide(
        numeric,
        divisors[:n_numeric],
        out=vectors[:, :n_numeric],
        where=complete[:, None],
    )
    for slots in one_hot_indices.T:
        rows = np.flatnonzero(slots != NO_INDEX)
        vectors[rows, slots[rows]] = 1 / divisors[slots[rows]]
    return vectors, complete


def read_narrow_blocks(
    batches: Iterable[pa.RecordBatch],
    std_devs: np.ndarray,
    nonzero_only: bool,
    block_rows: int,
) -> Iterator[CompactBlock]:
    """Decode packed rows with weights and targets into scaled compact blocks.

    Full-width vectors are never built.
    """
    divisors = np.where(std_devs > 0, std_devs, np.inf)
    dtypes = {
        NUMERIC_COL: "f8",
        ONE_HOT_INDICES_COL: "i4",
        WEIGHT_COL: "f8",
        TARGET_COL: "i4",
    }
    for batch, n_rows in _split_batches(batches):
        columns = [
            _to_matrix(batch[name], dtype, n_rows).T for name, dtype in dtypes.items()
        ]
        for start in range(0, n_rows, block_rows):
            slices = (column[:, start : start + block_rows] for column in columns)
            numeric, one_hot_indices, (weights,), (targets,) = slices
            slots, entries = _to_compact_entries(numeric, one_hot_indices)
            complete = np.isfinite(entries).all(axis=0)
            entries[:, ~complete] = 0
            entries /= divisors[slots, None]
            if nonzero_only:
                complete &= entries.any(axis=0)
            yield CompactBlock(slots, entries, complete * weights, targets)


def _to_compact_entries(
    numeric: np.ndarray, one_hot_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    active_slots = np.flatnonzero((numeric != 0).any(axis=1))
    slots = [active_slots]
    entries = [numeric[active_slots]]
    for category_indices in one_hot_indices:
        (active_slots,) = np.bincount(category_indices - NO_INDEX)[1:].nonzero()
        slots.append(active_slots)
        entries.append(category_indices == active_slots.astype("i4")[:, None])
    return np.concatenate(slots), np.concatenate(entries)


def _serialized_dtypes(precision: str) -> tuple[str, ...]:
    return "i8", precision, "f8", "i4"


def serialize_blocks(
    blocks: Iterable[CompactBlock], precision: str = "f4"
) -> Iterator[pa.RecordBatch]:
    """Serialize each compact block into one binary row, with float32 entries by default."""
    dtypes = _serialized_dtypes(precision)
    for block in blocks:
        cells = [
            [_compressed(array.astype(dtype).T)] for array, dtype in zip(block, dtypes)
        ]
        yield pa.record_batch(cells, names=CompactBlock._fields)


def deserialize_blocks(
    batches: Iterable[pa.RecordBatch], precision: str = "f4"
) -> Iterator[CompactBlock]:
    """Deserialize compact blocks written by :func:`serialize_blocks`."""
    for batch in batches:
        for cells in zip(*batch.columns):
            slots, entries, weights, targets = map(
                _decompress_array, cells, _serialized_dtypes(precision)
            )
            yield CompactBlock(
                slots, entries.reshape(len(slots), len(weights)), weights, targets
            )


def sparse_lists(
    batch: pa.RecordBatch, std_devs: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the indices and values of each scaled vector's non-zero entries.

    Both are null if a numeric feature is missing or non-finite. No dense vector is built, so the
    cost does not depend on the number of categories.
    """
    numeric = _to_matrix(batch[NUMERIC_COL], "f8", batch.num_rows)
    one_hot_indices = np.sort(
        _to_matrix(batch[ONE_HOT_INDICES_COL], "i4", batch.num_rows), axis=1
    )
    numeric_indices = np.broadcast_to(
        np.arange(numeric.shape[1], dtype="i4"), numeric.shape
    )
    slots = np.hstack([numeric_indices, one_hot_indices])
    complete = np.isfinite(numeric).all(axis=1)
    values = np.where(
        complete[:, None], np.hstack([numeric, one_hot_indices != NO_INDEX]), 0
    )
    values /= np.where(std_devs > 0, std_devs, np.inf)[slots]
    nonzero = values != 0
    lengths = np.count_nonzero(nonzero, axis=1)
    return _to_list_array(lengths, slots[nonzero], complete), _to_list_array(
        lengths, values[nonzero], complete
    )


def ml_vectors(batch: pa.RecordBatch, std_devs: np.ndarray) -> tuple[pa.StructArray]:
    """Return the scaled vectors in Spark ML's sparse ``VectorUDT`` struct layout."""
    fields = [
        np.zeros(batch.num_rows, "i1"),
        np.full(batch.num_rows, len(std_devs), "i4"),
    ]
    names = ["type", "size", "indices", "values"]
    return (
        pa.StructArray.from_arrays([*fields, *sparse_lists(batch, std_devs)], names),
    )


def read_sparse_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[CompactBlock]:
    """Convert the ``indices`` and ``values`` of weighted sparse vectors into compact blocks."""
    for batch in batches:
        for rows in (
            batch[i : i + block_rows] for i in range(0, len(batch), block_rows)
        ):
            indices, values = (
                rows[name].flatten().to_numpy() for name in ("indices", "values")
            )
            is_active = np.bincount(indices) > 0
            slots = np.flatnonzero(is_active)
            positions = is_active.cumsum() - 1
            entries = np.zeros((len(slots), len(rows)))
            entries[
                positions[indices], rows["indices"].value_parent_indices().to_numpy()
            ] = values
            yield CompactBlock(
                slots, entries, rows[WEIGHT_COL].to_numpy(), np.zeros(len(rows), "i4")
            )


def sum_to_batches(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the element-wise sum of the arrays as one binary row, or nothing for empty input."""
    total = sum(np.ravel(array).astype("f8") for array in arrays)
    if np.ndim(total):
        yield pa.record_batch({"total": [total.tobytes()]})


def read_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize the partial sums produced by :func:`sum_to_batches`."""
    return (
        np.frombuffer(total.as_py()) for batch in batches for total in batch["total"]
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
