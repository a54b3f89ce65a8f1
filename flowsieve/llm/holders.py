"""Candidate pair generation within min-hash buckets, used by :mod:`flowsieve.llm.passages` tasks.

A holder is one occurrence of a min-hash in a document. It is shuffled as its context: the word
hashes within two runs of the min-hash. Each holder with unmarked words is compared with earlier
holders until all its words are marked or no candidates remain. Holders with too little overlap,
such as a single boilerplate line, are pruned without generating pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flowsieve.llm import compact_windows as cw
from flowsieve.llm.alignment import (
    find_unmatched_windows,
    mark_more,
    count_prior_occurrences,
    totals,
    candidate_word_mask,
)
from flowsieve.llm.arrays import GOLDEN_RATIO_64, run_lengths, run_starts

# Padding hash for positions before or after the text. Word hashes are always odd.
_OUTSIDE = 0
# Posting list offset of a shingle that is not indexed: it is outside the text or occurs only once.
_UNLISTED = -1
_CONTEXTS_AT_ONCE, _PAIRS_AT_ONCE = 2048, 512


def contexts(
    word_hashes: list[np.ndarray],
    unmarked: list[np.ndarray],
    text_indices: np.ndarray,
    centres: np.ndarray,
    width: int,
    shingle_words: int,
) -> Iterator[tuple[slice, pa.Array, pa.Array]]:
    """Yield batches of (row slice, context of each centre, bitmap of its ``unmarked`` words).

    ``word_hashes`` holds one array per text, and ``text_indices`` maps each centre to its text.
    """

    def build_windows(arrays: list[np.ndarray]) -> np.ndarray:
        padding = np.zeros(2 * width, arrays[0].dtype)
        padded = np.concatenate(
            [padding, *(part for array in arrays for part in (array, padding))]
        )
        return sliding_window_view(padded, 4 * width + shingle_words)

    if not len(centres):
        return
    hashes = build_windows([array.astype(np.uint32) | 1 for array in word_hashes])
    flags = build_windows(unmarked)
    offsets = (
        totals(np.array([len(array) + 2 * width for array in word_hashes]))[
            text_indices
        ]
        + centres
    )
    for start in range(0, len(offsets), _CONTEXTS_AT_ONCE):
        rows = slice(start, start + _CONTEXTS_AT_ONCE)
        yield rows, _to_binary_column(hashes[offsets[rows]]), _to_binary_column(
            np.packbits(flags[offsets[rows]], axis=1)
        )


def _to_binary_column(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def _to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _group_consecutive_rows(*matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive rows that are equal in all matrices; return group starts and group ids."""
    is_group_start = np.zeros(len(matrices[0]), bool)
    is_group_start[:1] = True
    for matrix in matrices:
        is_group_start[1:] |= (matrix[1:] != matrix[:-1]).any(axis=1)
    return is_group_start.nonzero()[0], is_group_start.cumsum() - 1


class _OpenWindow(NamedTuple):
    """A holder with unmarked words, ``count_prior_occurrences`` of its shingles, its earlier
    candidate holders, and a mask of the shingles shared with each candidate."""

    row: int
    seen: np.ndarray
    others: np.ndarray
    shared: np.ndarray


class Tiles:
    """A batch of complete tiles of holders, sorted by ``min_hash``, ``tile`` and ``doc_id``."""

    def __init__(
        self, batch: pa.RecordBatch, width: int, shingle_words: int, similarity: float
    ):
        self.width = width
        self.tail = shingle_words - 1
        self.similarity = similarity
        self.middle = 2 * width
        self.length = 4 * width + 1
        n_words = self.length + self.tail
        self.words = np.arange(n_words, dtype=np.min_scalar_type(n_words))
        # The runs containing the min-hash. A run may have twice the edit rate of its passage.
        self.core = slice(width + 1, 3 * width)
        self.least_share = 2 * similarity - 1
        # The fraction of shared shingles at which two equal-length spans count as similar.
        self.likely_share = 2 * similarity / (1 + similarity)
        self.doc_ids = batch["doc_id"].to_numpy()
        self.centres = batch["centre"].to_numpy()
        hashes = _to_matrix(batch["context"], np.uint32)
        bitmaps = _to_matrix(
            batch["unmarked"].fill_null(bytes(-(-hashes.shape[1] // 8))), np.uint8
        )
        self.unmarked = np.unpackbits(bitmaps, axis=1, count=hashes.shape[1]).view(bool)
        self.inside = (hashes[:, : self.length] != _OUTSIDE) & (
            hashes[:, self.tail :] != _OUTSIDE
        )
        self.shingles = np.zeros(self.inside.shape, np.uint64)
        for offset in range(shingle_words):
            self.shingles += hashes[:, offset : offset + self.length]
            self.shingles *= GOLDEN_RATIO_64
        tile_starts = run_starts(batch["min_hash"].to_numpy(), batch["tile"].to_numpy())
        self.tiles = tile_starts.repeat(run_lengths(tile_starts, len(hashes))).astype(
            np.uint64
        )
        self._index()

    def _index(self) -> None:
        """Build an inverted index from (tile, shingle) to sorted rows. Each posting list starts at
        ``heads`` in ``listed``, and its first ``n_before`` entries are from earlier documents.
        """
        shape = self.shingles.shape
        n_bits = self.shingles.size.bit_length()
        keys = self.shingles + self.tiles[:, None] * GOLDEN_RATIO_64
        keys &= ~np.uint64((1 << n_bits) - 1)
        keys |= np.arange(keys.size, dtype=np.uint32).reshape(shape)
        keys = keys[self.inside]
        keys.sort()
        is_duplicate = np.concatenate(
            [[False], (keys[1:] ^ keys[:-1]) < 1 << n_bits, [False]]
        )
        keys = keys[np.flatnonzero(is_duplicate[1:] | is_duplicate[:-1])]
        positions, keys = (keys & (1 << n_bits) - 1).astype(np.int32), keys >> n_bits
        rows = positions // self.length
        is_first = np.zeros(len(keys), bool)
        is_first[run_starts(keys, rows)] = True
        self.listed, posting_indices = (
            rows[is_first],
            np.cumsum(is_first, dtype=np.int32) - 1,
        )
        heads, doc_heads = (
            posting_indices[starts].repeat(run_lengths(starts, len(keys)))
            for starts in (run_starts(keys), run_starts(keys, self.doc_ids[rows]))
        )
        self.heads, self.n_before = np.full(shape, _UNLISTED, np.int32), np.zeros(
            shape, np.int32
        )
        self.heads.ravel()[positions], self.n_before.ravel()[positions] = (
            heads,
            doc_heads - heads,
        )
        self.repeats = np.zeros(shape, bool)
        self.repeats.ravel()[positions[~is_first]] = True
        # Maps a posting list head to its shingle's position in the current row, else ``length``.
        self.slots = np.full(
            len(self.listed) + 1, self.length, np.min_scalar_type(self.length)
        )

    def links(self) -> Iterator[np.ndarray]:
        """Yield batches of candidate pairs that may mark more words, with one column (doc_id,
        source_id, shift, first run, end run) per pair."""
        rows = np.flatnonzero(self.unmarked.any(axis=1))
        # Repetitive text has many duplicate windows. Search the first and reuse its sources.
        dedup_keys = (
            self.tiles[:, None],
            self.doc_ids[:, None],
            self.shingles,
            self.unmarked,
        )
        group_starts, group_ids = _group_consecutive_rows(
            *(key[rows] for key in dedup_keys)
        )
        next_duplicate = np.full(len(self.doc_ids), -1)
        next_duplicate[rows[:-1]] = np.where(
            group_ids[1:] == group_ids[:-1], rows[1:], -1
        )
        for windows in self._windows(rows[group_starts]):
            linked_rows, candidates = self._pairs(windows)
            while len(linked_rows):
                yield self._links(linked_rows, candidates)
                linked_rows = next_duplicate[linked_rows]
                linked_rows, candidates = (
                    linked_rows[linked_rows >= 0],
                    candidates[linked_rows >= 0],
                )

    def _links(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        n_left = (
            self.inside[rows, : self.middle] & self.inside[sources, : self.middle]
        ).sum(axis=1)
        centres = self.centres[rows]
        ids = [self.doc_ids[rows], self.doc_ids[sources]]
        shifts = self.centres[sources] - centres
        return np.array(
            [*ids, shifts, centres - n_left, centres + self.width + 2], np.int64
        )

    def _windows(self, rows: np.ndarray) -> Iterator[list[_OpenWindow]]:
        """Yield batches of windows for the ``rows`` that overlap enough with an earlier holder."""
        seen_sums = totals(
            (self.n_before[rows, self.core] > 0) | self.repeats[rows, self.core]
        )
        max_overlap = (seen_sums[:, self.width :] - seen_sums[:, : self.width]).max(
            axis=1
        )
        rows = rows[max_overlap >= self.least_share * self.width]
        rows = rows[self._spans(self.n_before[rows] > 0, self.unmarked[rows])[0]]
        windows, n_pairs = [], 0
        for row, counts in zip(rows.tolist(), self._beyond_zones(rows)):
            if counts.any() and (
                window := self._sharing(row, self._earlier(row, counts))
            ):
                windows.append(window)
                n_pairs += len(window.others)
            if n_pairs >= _PAIRS_AT_ONCE:
                yield windows
                windows, n_pairs = [], 0
        if windows:
            yield windows

    def _spans(
        self, shared: np.ndarray, unmarked: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each row's span of ``shared`` shingles around the min-hash covers a full
        run and an unmarked word, and whether it may extend past each end of the context.
        """
        width = self.width
        middle = self.middle
        positions = self.words[: self.length]
        gaps = find_unmatched_windows(shared, width)
        gap_starts = positions[: self.length - width + 1]
        low = (gaps[:, :middle] * gap_starts[:middle]).max(axis=1, keepdims=True)
        right_trim = gaps[:, middle + 1 :] * (self.length - gap_starts[middle + 1 :])
        in_span = (
            shared
            & (low <= positions)
            & (positions < self.length - right_trim.max(axis=1)[:, None])
        )
        start = positions[in_span.argmax(axis=1)]
        end = self.length - positions[in_span[:, ::-1].argmax(axis=1)]
        markable = (
            unmarked
            & (start[:, None] <= self.words)
            & (self.words < end[:, None] + self.tail)
        )
        may_extend = np.stack([start, self.length - end], axis=1) < width
        return (end - start >= width) & markable.any(axis=1), may_extend

    def _beyond_zones(self, rows: np.ndarray) -> np.ndarray:
        """Return ``n_before``, zeroed in a range that cannot mark new words on its own: one shorter
        than a run, or one already marked. Each row uses the range with the most postings.
        """
        counts = self.n_before[rows]
        middle = self.middle
        short_len = self.width - 1
        prefix_sums = totals(counts)
        starts = np.arange(middle - short_len, middle + 1)
        short_counts = prefix_sums[:, starts + short_len] - prefix_sums[:, starts]
        start = starts[short_counts.argmax(axis=1)]
        unmarked = self.unmarked[rows]
        low = (unmarked[:, :middle] * self.words[1 : middle + 1]).max(axis=1)
        high = np.where(unmarked[:, middle:], self.words[middle:], len(self.words)).min(
            axis=1
        )
        high = np.maximum(high.astype(int) - self.tail, low)
        row_idx = np.arange(len(rows))
        use_short = (
            short_counts.max(axis=1)
            >= prefix_sums[row_idx, high] - prefix_sums[row_idx, low]
        )
        low, high = np.where(use_short, [start, start + short_len], [low, high])[
            :, :, None
        ]
        positions = self.words[: self.length]
        return counts * ((positions < low) | (high <= positions))

    def _earlier(self, row: int, counts: np.ndarray) -> np.ndarray:
        """Return the distinct holders in the first ``counts`` postings of the row's shingles."""
        positions = counts.nonzero()[0]
        if self.repeats[row].any():
            positions = positions[
                np.unique(self.heads[row, positions], return_index=True)[1]
            ]
        heads = self.heads[row, positions]
        counts = counts[positions]
        ends = counts.cumsum()
        is_candidate = np.zeros(row, bool)
        is_candidate[
            self.listed[(heads + counts - ends).repeat(counts) + np.arange(ends[-1])]
        ] = True
        return is_candidate.nonzero()[0]

    def _sharing(self, row: int, candidates: np.ndarray) -> _OpenWindow | None:
        """Keep ``candidates`` sharing enough of a run containing the min-hash; None if none do."""
        heads = self.heads[row]
        width = self.width
        in_text = self.inside[row, self.core]
        positions = self.n_before[row].nonzero()[0]
        self.slots[heads[positions]] = positions
        has_shingle = np.zeros((len(candidates), self.length + 1), bool)
        offsets = np.arange(0, has_shingle.size, self.length + 1)[:, None]
        has_shingle.ravel()[self.slots.take(self.heads[candidates]) + offsets] = True
        has_shingle[:, self.length] = False
        shared = has_shingle.take(self.slots[heads], axis=1)
        self.slots[heads] = self.length
        group_starts, group_ids = _group_consecutive_rows(shared[:, self.core])
        if self.repeats[row].any():
            runs = cw.ShingleRuns(self.shingles[row], width)
            positions = np.arange(self.length)[self.core, None]
            starts = positions[:width, 0]
            is_first = (
                (runs.previous[positions] < starts)
                & (starts <= positions)
                & (positions < starts + width)
            )
            n_shared = np.einsum(
                "op,pr->or",
                shared[group_starts, self.core],
                is_first.astype(np.float32),
            )
            prior_counts = count_prior_occurrences(runs)
            n_distinct = is_first.sum(axis=0)
        else:
            prefix_sums = totals(shared[group_starts, self.core])
            n_shared = prefix_sums[:, width:] - prefix_sums[:, :width]
            prior_counts = np.zeros(self.length, np.int8)
            n_distinct = width
        is_full_run = in_text[:width] & in_text[width - 1 :]
        has_overlap = (is_full_run & (n_shared >= self.least_share * n_distinct)).any(
            axis=1
        )[group_ids]
        return (
            _OpenWindow(row, prior_counts, candidates[has_overlap], shared[has_overlap])
            if has_overlap.any()
            else None
        )

    def _pairs(self, windows: list[_OpenWindow]) -> tuple[np.ndarray, np.ndarray]:
        """Pair each window's row with the candidates that mark words in its context, and with
        those that may mark the remaining words, which requires a full-text comparison.
        """
        rows, prior_counts, candidates, shared = zip(*windows)
        rows, prior_counts, sizes = (
            np.array(rows),
            np.array(prior_counts),
            np.array(list(map(len, candidates))),
        )
        candidates, shared, offsets = (
            np.concatenate(candidates),
            np.concatenate(shared),
            totals(sizes),
        )
        # The union of all earlier holders is an upper bound on the likely matches of any one.
        likely_words = self._reach(
            self.n_before[rows] > 0, prior_counts, self.likely_share
        )
        is_linked = np.zeros(len(candidates), bool)
        for i in (likely_words & self.unmarked[rows]).any(axis=1).nonzero()[0]:
            for candidate_idx in self._marking(windows[i], likely_words[i]):
                is_linked[offsets[i] + candidate_idx] = True
        is_unresolved = self.unmarked[rows].any(axis=1).repeat(sizes) & ~is_linked
        rows, prior_counts = rows.repeat(sizes), prior_counts.repeat(sizes, axis=0)
        pairs = (
            column[is_unresolved] for column in (rows, prior_counts, candidates, shared)
        )
        is_linked[is_unresolved] = self._may_mark(*pairs)
        return rows[is_linked], candidates[is_linked]

    def _reach(
        self, shared: np.ndarray, prior_counts: np.ndarray, threshold: float
    ) -> np.ndarray:
        prior_counts = np.broadcast_to(prior_counts, shared.shape)
        starts, group_ids = _group_consecutive_rows(shared, prior_counts)
        return candidate_word_mask(
            shared[starts], prior_counts[starts], self.width, self.tail, threshold
        )[group_ids]

    def _marking(self, window: _OpenWindow, likely_words: np.ndarray) -> Iterator[int]:
        """Mark matching context words and yield the indices of the ``others`` that marked any.
        Batch sizes grow geometrically, since the first few candidates are often enough.
        """
        unmarked = self.unmarked[window.row]
        start = 0
        batch_size = 64
        while start < len(window.others) and (likely_words & unmarked).any():
            candidates = window.others[start:][:batch_size]
            shared = window.shared[start:][:batch_size]
            word_masks = self._reach(shared, window.seen, self.likely_share)
            # Try one holder per document; the rest are left to the full-text comparison.
            eligible = np.flatnonzero((word_masks & unmarked).any(axis=1))
            for i in eligible[run_starts(self.doc_ids[candidates[eligible]])].tolist():
                if (word_masks[i] & unmarked).any() and self._mark(
                    window.row, candidates[i]
                ):
                    yield start + i
            start = start + batch_size
            batch_size = 4 * batch_size

    def _may_mark(
        self,
        rows: np.ndarray,
        prior_counts: np.ndarray,
        candidates: np.ndarray,
        shared: np.ndarray,
    ) -> np.ndarray:
        """Return whether a full-text comparison of each pair could mark additional words."""
        unmarked = self.unmarked[rows]
        reaches_edge = self.inside[:, :: self.length - 1]
        starts, group_ids = _group_consecutive_rows(rows[:, None], shared)
        may_mark, may_extend = (
            mask[group_ids] for mask in self._spans(shared[starts], unmarked[starts])
        )
        may_extend &= reaches_edge[rows] & reaches_edge[candidates]
        if (is_bounded := may_mark & ~may_extend.any(axis=1)).any():
            word_masks = self._reach(
                shared[is_bounded], prior_counts[is_bounded], self.similarity
            )
            may_mark[is_bounded] = (word_masks & unmarked[is_bounded]).any(axis=1)
        return may_mark

    def _mark(self, row: int, candidate: int) -> bool:
        """Mark the words of ``row`` that near-match ``candidate``; return whether any were new."""
        target, source = (self.shingles[i][self.inside[i]] for i in (row, candidate))
        start = self.inside[row].argmax()
        shifts = [start - self.inside[candidate].argmax()]
        unmarked = self.unmarked[row, start : start + len(target) + self.tail]
        return bool(
            list(
                mark_more(target, source, shifts, unmarked, self.width, self.similarity)
            )
        )
