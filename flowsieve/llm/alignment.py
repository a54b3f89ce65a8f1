"""Find similar spans of any length between two sequences of shingle hashes.

A multi-word edit can push every short window that overlaps it below the similarity threshold while
barely affecting the enclosing span. Spans start and end with a shared shingle, so they exclude
adjacent unmatched words.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_128_intdigest

from flowsieve.llm.arrays import run_lengths, run_starts, find_true_runs
from flowsieve.llm.compact_windows import ShingleRuns, sliding_reduce

# Prevents rounding errors from pruning a span that is exactly at the threshold.
_TOLERANCE = 1e-3


def totals(values: np.ndarray) -> np.ndarray:
    """Return prefix sums along the last axis, starting with 0 and ending with the total."""
    sums = np.zeros(
        (*values.shape[:-1], values.shape[-1] + 1), np.result_type(values, np.int32)
    )
    values.cumsum(axis=-1, dtype=sums.dtype, out=sums[..., 1:])
    return sums


def count_prior_occurrences(text: ShingleRuns) -> np.ndarray:
    """Count the prior occurrences of each shingle, capped at 2."""
    is_repeat = (text.previous >= 0).view(np.int8)
    return is_repeat + (is_repeat & is_repeat[text.previous])


def find_unmatched_windows(shared: np.ndarray, width: int) -> np.ndarray:
    """For each row, flag the windows of ``width`` shingles that contain no ``shared`` shingle."""
    return ~sliding_reduce(np.logical_or, shared.T, width).T


def candidate_word_mask(
    shared: np.ndarray, seen: np.ndarray, width: int, tail: int, share: float
) -> np.ndarray:
    """For each row, flag a superset of the words in spans whose fraction of ``shared`` shingles
    is at least ``share``.

    ``seen`` is the output of :func:`count_prior_occurrences`, either common to all rows or per row.
    ``tail`` is the number of words per shingle minus one.
    """
    length = shared.shape[1]
    weights = (shared - share) * (seen == 0)
    weights[:, : length - width + 1][find_unmatched_windows(shared, width)] = (
        -2 * length
    )
    n_repeated = (shared & (seen == 1)).sum(axis=1, keepdims=True)
    scores = totals(weights)
    starts = np.where(shared, scores[:, :-1], np.inf)[:, : length - width + 1]
    ends = np.where(shared, scores[:, 1:], -np.inf)[:, width - 1 :]
    ends += (1 - share) * n_repeated + _TOLERANCE
    lowest = np.full((len(shared), length + tail), np.inf)
    highest = -lowest
    np.copyto(lowest[:, : starts.shape[1]], starts, where=starts <= _suffix_max(ends))
    np.copyto(
        highest[:, -ends.shape[1] :],
        ends,
        where=ends >= np.minimum.accumulate(starts, 1),
    )
    return np.minimum.accumulate(lowest, axis=1) <= _suffix_max(highest)


def _suffix_max(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(values[..., ::-1], axis=-1)[..., ::-1]


def mark_more(
    own: np.ndarray,
    source: np.ndarray,
    shifts: Sequence[int],
    unmarked: np.ndarray,
    width: int,
    similarity: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield (start word, end word, similarity) for windows and spans that match the source at the
    given ``shifts`` and contain ``unmarked`` words. Clears those words in ``unmarked`` in place.
    """
    tail = len(unmarked) - len(own)
    margin = int(len(source) * (1 / similarity - 1)) + width
    start = max(-max(shifts) - margin, 0)
    stop = max(len(source) - min(shifts) + margin, 0)
    own, unmarked = own[start:stop], unmarked[start : stop + tail]
    if len(own) < width or not len(source) or not unmarked.any():
        return
    runs = ShingleRuns(own, width)
    source_runs = ShingleRuns(source, width)
    matches, pending = _ShingleMatches(runs, source_runs, similarity), unmarked.copy()
    # If no shared shingle is repeated in the source, every shift gives the same alignment.
    if needs_realignment := len(matches.ambiguous) and len(shifts) > 1:
        pending &= candidate_word_mask(
            matches.shared[None], count_prior_occurrences(runs), width, tail, similarity
        )[0]

    def has_pending(first: int, end: int) -> bool:
        return pending[first : end + tail].any()

    if not len(matches.places) or not has_pending(
        matches.places[0], matches.places[-1] + 1
    ):
        return
    candidate_windows = sliding_reduce(np.logical_or, pending, width + tail)
    candidate_windows &= (
        runs.highest_similarity(source_runs, matches.shared) >= similarity
    )
    seen_alignments, seen_chains = set(), set()

    def search_shift(shift: int) -> Iterator[tuple[int, int, float]]:
        low = max(-shift, 0)
        high = min(len(source_runs) - shift, len(runs))
        if (
            low < high
            and candidate_windows[low:high].any()
            and has_pending(low, high + width - 1)
        ):
            _, scores = runs.compare(slice(low, high), source_runs, shift)
            for a, b in find_true_runs(scores >= similarity).tolist():
                yield low + a, low + b + width - 1, scores[a:b].min()
        if (needs_realignment or shift == start + shifts[0]) and pending.any():
            blocks = matches.equal_pieces(shift)
            for chain in (
                _chains(blocks, width) if _add_if_new(blocks, seen_alignments) else []
            ):
                if has_pending(chain[0, 0], chain[-1, 1]) and _add_if_new(
                    chain, seen_chains
                ):
                    yield from search_chain(chain)

    def search_chain(chain: np.ndarray) -> Iterator[tuple[int, int, float]]:
        starts = chain[:, 0]
        limits = matches.farthest_ends(chain)
        if limits.any():
            words = pending[starts[0] : limits.max() + tail].nonzero()[0] + starts[0]
            if (
                (words.searchsorted(starts) < words.searchsorted(limits + tail))
                * limits
            ).any():
                yield from _find_similar_spans(
                    own, source, chain, limits, width, similarity
                )

    for shift in shifts:
        for first, end, score in search_shift(start + shift):
            if has_pending(first, end):
                unmarked[first : end + tail] = pending[first : end + tail] = False
                candidate_windows[first : end - width + 1] = False
                yield start + first, start + end + tail, score
        if not (pending.any() and (needs_realignment or candidate_windows.any())):
            return


def _add_if_new(pieces: np.ndarray, seen_hashes: set[int]) -> bool:
    """Add the hash of ``pieces`` to ``seen_hashes`` and return whether it was new."""
    n_seen = len(seen_hashes)
    seen_hashes.add(xxh3_128_intdigest(pieces.tobytes()))
    return len(seen_hashes) > n_seen


class _ShingleMatches:
    """Source positions of a text's ``shared`` shingles, looked up once for all shifts."""

    def __init__(self, own: ShingleRuns, source: ShingleRuns, similarity: float):
        self.own = own
        self.source = source
        self.similarity = similarity
        ranks = np.empty(len(own.shingles), np.int64)
        ranks[own.order] = source.ordered.searchsorted(own.ordered)
        self.shared = source.ordered.take(ranks, mode="clip") == own.shingles
        self.places, self.ranks = self.shared.nonzero()[0], ranks[self.shared]
        has_duplicate = np.concatenate(
            [source.ordered[1:] == source.ordered[:-1], [False]]
        )
        self.ambiguous = has_duplicate[self.ranks].nonzero()[0]

    @cached_property
    def _choices(self) -> tuple[np.ndarray, ...]:
        """Sorted keys that pack (shingle rank, source position), and the start and end of each
        ambiguous shingle's key range."""
        starts = run_starts(self.source.ordered)
        lengths = run_lengths(starts, len(self.source.ordered))
        low = self.ranks[self.ambiguous]
        keys = starts.repeat(lengths) << 32 | self.source.order
        return keys, low, low + lengths.repeat(lengths)[low]

    def equal_pieces(self, shift: int) -> np.ndarray:
        """Return the matching blocks, pairing repeated shingles at the offset nearest ``shift``."""
        indices, order = self.places, self.source.order
        matches = order[self.ranks]
        if len(self.ambiguous):
            (keys, low, high), target = self._choices, np.maximum(
                indices[self.ambiguous] + shift, 0
            )
            after = keys.searchsorted(low << 32 | target)
            left = order[np.maximum(after - 1, low)]
            right = order[np.minimum(after, high - 1)]
            matches[self.ambiguous] = np.where(
                target - left <= right - target, left, right
            )
        if (matches[1:] == matches[:-1]).any():
            distances = abs(matches - indices - shift) << 32 | np.arange(len(indices))
            nearest = np.minimum.reduceat(distances, run_starts(matches)) & 0xFFFFFFFF
            indices = indices[nearest]
            matches = matches[nearest]
        starts = run_starts(indices - np.arange(len(indices)), matches - indices)
        lengths = run_lengths(starts, len(indices))
        indices = indices[starts]
        matches = matches[starts]
        return np.array([indices, indices + lengths, matches, matches + lengths]).T

    @cached_property
    def _balances(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for each text that give an upper bound on a span's score: the maximum gain
        from shared shingles minus the minimum penalty for the rest. Summed over both texts, the
        bound is non-negative for any similar span."""
        own_only = ~self.shared & (self.own.previous < 0)
        source_only = self.source.previous < 0
        source_only[self.source.order[self.ranks]] = False
        gains = (1 - self.similarity) * totals(self.shared)
        return gains - self.similarity * totals(own_only), -self.similarity * totals(
            source_only
        )

    def farthest_ends(self, chain: np.ndarray) -> np.ndarray:
        """Return an upper bound on the end of a similar span starting at each matching block, or 0
        if the span would be shorter than one window."""
        own_scores, source_scores = self._balances
        before, after = (own_scores[chain[:, :2]] + source_scores[chain[:, 2:]]).T
        limits = chain[
            (-_suffix_max(after)).searchsorted(_TOLERANCE - before, side="right") - 1, 1
        ]
        return limits * (limits >= chain[:, 0] + self.own.width)


def _chains(pieces: np.ndarray, width: int) -> list[np.ndarray]:
    """Chain matching blocks into alignments that span at least ``width`` shingles of the text.

    Each chain has one row (own start, own end, source start, source end) per block. Blocks are in
    order in both texts, with gaps smaller than ``width``; a wider gap counts as a separate passage.
    """
    chains, active_chains = [], []
    for block in pieces.tolist():
        active_chains = [
            chain for chain in active_chains if block[0] - chain[-1][1] < width
        ]
        for chain in active_chains:
            source_end = chain[-1][3]
            if block[2] - width < source_end < block[3]:
                overlap = max(source_end - block[2], 0)
                chain.append(
                    [block[0] + overlap, block[1], block[2] + overlap, block[3]]
                )
                break
        else:
            chains.append([block])
            active_chains.append(chains[-1])
    return [np.array(chain) for chain in chains if chain[-1][1] - chain[0][0] >= width]


def _find_similar_spans(
    own: np.ndarray,
    source: np.ndarray,
    chain: np.ndarray,
    limits: np.ndarray,
    width: int,
    similarity: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, Jaccard similarity) for the longest similar span from each chain block.

    A span must have at least ``width`` shingles and end after all previous spans. ``limits`` holds
    an upper bound on each span's end.
    """
    boundaries = chain[:, :2].ravel(), chain[:, 2:].ravel()
    texts = [
        text[offsets[0] : offsets[-1]]
        for text, offsets in zip((own, source), boundaries)
    ]
    parts = [
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for offsets in boundaries
    ]
    occurrences = [
        *map(_last_seen, texts, parts),
        _last_seen(*map(np.concatenate, (texts, parts))),
    ]
    last_end = 0
    for i in limits.nonzero()[0].tolist():
        if limits[i] <= last_end:
            continue
        start = int(chain[i, 0])
        n_own, n_source, n_union = (
            np.bincount(
                part[(prev_part < 2 * i) & (2 * i <= part)], minlength=2 * len(chain)
            ).cumsum()[2 * i :: 2]
            for part, prev_part in occurrences
        )
        scores = (n_own + n_source - n_union) / n_union
        ends = chain[i:, 1]
        valid = np.flatnonzero(
            (scores >= similarity) & (ends >= start + width) & (ends > last_end)
        )
        if len(valid):
            last_end = int(ends[valid[-1]])
            yield start, last_end, float(scores[valid[-1]])


def _last_seen(values: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the part index of each value and of its previous occurrence (-1 if none)."""
    order = np.lexsort((parts, values))
    prev_parts = np.roll(parts[order], 1)
    prev_parts[run_starts(values[order])] = -1
    return parts[order], prev_parts
