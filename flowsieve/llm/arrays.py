"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed.nonzero()[0]


def run_lengths(starts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the length of each run, given the start indices."""
    return np.concatenate([starts[1:], [n_rows]]) - starts


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. On hashes, two unstable sorts outperform NumPy's stable sort."""
    order = values.argsort()
    sorted_values = values[order]
    changed = sorted_values[1:] != sorted_values[:-1]
    if changed.all():
        return order
    order[1:] |= changed.cumsum() << 32
    order.sort()
    return order & 0xFFFFFFFF


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def rank_in_run(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return concat_ranges(np.diff(run_starts(values), append=len(values)))


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a (start, exclusive end) row for each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def interval_coverage(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the ``[start, end)`` intervals that cover each index below ``length``."""
    start_counts = np.bincount(starts, minlength=length)[:length]
    return np.cumsum(start_counts - np.bincount(ends, minlength=length)[:length])


def text_slices(texts: pa.Array, target_bytes: int = 1 << 21) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of roughly ``target_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [*run_starts(np.cumsum(sizes) // target_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def release_memory() -> None:
    """Release freed NumPy and Arrow memory that the worker would otherwise retain across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[
                -1
            ]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending
