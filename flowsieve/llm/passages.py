"""Substring deduplication: find exact and near-duplicate passages of earlier documents.

1. For each of a few hash functions, tasks encode all runs of consecutive words as compact windows.
2. Windows with the same min-hash are linked to the earliest one. With one link per window, a
   passage shared by a million documents does not require an all-pairs join among them.
3. An interval join keeps the runs whose windows link to the same document under enough hashes.
4. Those runs, and the full aligned spans around them, are verified against that document's words.

The earliest document with a min-hash may contain only a fragment of a passage. Runs whose
min-hashes have all been seen before, but which have no exact match in step 4, are therefore also
matched against each other by run hash. This guarantees that no exact duplicate is missed.

An edited passage may not be similar to the earliest document either. Each window that still has
an unmarked word (one not yet marked as a duplicate) is therefore compared with all distinct
earlier postings (occurrences) of its min-hash, in tiles that together cover every pair. Candidates
that can mark more words also go through step 4. For a large cluster of near-duplicates, tiles and
pairs far exceed the corpus in size, so they are processed in roughly corpus-sized waves.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowsieve.llm import compact_windows as cw
from flowsieve.llm.alignment import mark_more
from flowsieve.llm.arrays import (
    interval_coverage,
    rank_in_run,
    release_memory,
    run_starts,
    text_slices,
    find_true_runs,
    rebatch_by_group,
)
from flowsieve.llm.holders import Tiles, contexts
from flowsieve.llm.text import replace_spans
from flowsieve.llm.word_hashes import hash_words
from flowsieve.llm.workspace import (
    Workspace,
    select_id_and_text,
    eager_shuffle_cleanup,
    limit_arrow_batch_size,
    materialize_to_parquet,
)

# Source documents are fetched in blocks of this many runs, never in full.
_BLOCK_RUNS = 256
# Approximate number of postings per slice of a min-hash. Each tile pairs two slices.
_SLICE_HOLDERS = 4096
# Minimum shuffle budget per wave. The budget is otherwise the total text size in bytes.
_MIN_WAVE_BYTES = 512 << 20
_ROWS_AT_ONCE = 2048
_PORTIONS_AT_ONCE = 32
_BLOCKS_AT_ONCE = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Each row is either a span similar to ``source_id``, or the ``run_hash`` of a run whose
# min-hashes have all been seen before.
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "first_word", "end_word", "start", "end"], pa.int64())
    | {"source_id": pa.int64(), "similarity": pa.float64(), "run_hash": pa.int64()}
)
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "source_id", "shift", "first", "end"], pa.int64())
)
_POSTING_SCHEMA = pa.schema(
    dict.fromkeys(["min_hash", "doc_id", "centre"], pa.int64())
    | dict.fromkeys(["context", "unmarked"], pa.binary())
)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A run of ``min_words`` words is a duplicate if its set of ``shingle_words``-word shingles has
    a Jaccard similarity of at least ``similarity`` with a run in an earlier document. The same
    applies to a longer span, unless it diverges from its source for an entire run. Both must
    have shared shingles at their ends.

    A run is first compared with a document that has the earliest occurrence of ``min_agreeing``
    of its ``n_hashes`` min-hashes. While it still has unmarked words, it is also compared with
    every earlier occurrence of any of them. With the defaults, a single run at the similarity
    threshold has a 99.8% probability of sharing a min-hash with its source.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                "A run must hold a shingle, and the similarity lie in (0, 1]."
            )
        if not 1 <= self.min_agreeing <= self.n_hashes:
            raise ValueError("min_agreeing must be between 1 and n_hashes.")

    @property
    def run_shingles(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages in ``docs`` (doc_id, text) that duplicate a document with a smaller ID.

    A passage is a maximal union of duplicate runs and spans. The output columns are ``doc_id``;
    ``start`` and ``end`` (exclusive) in code points; ``first_word`` and ``n_words``;
    ``source_doc_ids``, the matched documents; and the minimum ``similarity`` of those matches.

    Text is tokenized on ASCII whitespace, and A-Z are lowercased. Duplicates within a single
    document are ignored. Null and short texts produce no passages, rows with a null ID are
    dropped, and duplicate rows count as one document.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    wave_bytes = max(text_bytes or 0, _MIN_WAVE_BYTES)
    with (
        eager_shuffle_cleanup(spark),
        Workspace(spark, "passages") as workspace,
        ExitStack() as stack,
    ):
        windows = texts.mapInArrow(
            partial(_windows, settings=settings),
            "min_hash long, doc_id long, centre int, before int, n_runs int, rank byte",
        )
        later_windows = _non_earliest_windows(windows, workspace)
        # Limit the batch size only from this point, because windows are ranked within each batch.
        stack.enter_context(limit_arrow_batch_size(spark))
        candidates = workspace.store(
            _links_to_earliest(later_windows)
            .repartition("doc_id")
            .sortWithinPartitions("doc_id", "source_id", "shift")
            .mapInArrow(
                partial(_interval_join, settings=settings),
                from_arrow_schema(_CANDIDATE_SCHEMA),
            )
        )
        findings = workspace.store(
            _verify_candidates(candidates, texts, _find_matches, settings)
        )
        matches = findings.where("source_id is not null")
        matches = matches.unionByName(_find_exact_run_matches(findings, workspace))
        spans_agg = F.expr(
            "collect_list(array(first_word, first_word + n_words))"
        ).alias("spans")
        spans = workspace.lookup(
            _merge_overlapping_matches(matches).groupBy("doc_id").agg(spans_agg)
        )
        postings = workspace.store(
            _build_postings(later_windows, spans, texts, settings, workspace)
        )
        posting_links = _link_postings(postings, settings, workspace, wave_bytes)
        linked_ids = posting_links.select(
            F.explode(F.array("doc_id", "source_id")).alias("doc_id")
        )
        linked_texts = workspace.store(
            _lookup_texts(linked_ids, texts, workspace).join(spans, "doc_id", "left")
        )
        # Each link fetches about one source block, at roughly eight bytes per word.
        additional_matches = workspace.store_in_waves(
            posting_links,
            F.col("doc_id"),
            lambda links: _verify_candidates(
                links.distinct(), linked_texts, _find_additional_matches, settings
            ),
            wave_bytes // (8 * _BLOCK_RUNS) + 1,
        )
        return materialize_to_parquet(
            _merge_overlapping_matches(matches.unionByName(additional_matches)),
            "passages",
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the text of ``docs``, preserving all rows and other columns."""

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = [
            text and replace_spans(text, [(*span, "") for span in doc_spans or []])
            for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(cleaned_texts, texts.type)

    spans_by_doc = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("cuts")
    )
    joined = docs.select(F.struct("*").alias("row"), "doc_id").join(
        spans_by_doc, "doc_id", "left"
    )
    updated_row = F.col("row").withField("text", remove_spans("row.text", "cuts"))
    return joined.select(updated_row.alias("row")).select("row.*")


def _windows(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the compact windows of each batch, ranked within each min-hash.

    A window covers ``n_runs`` runs, the first starting at shingle ``centre - before``.
    ``rank`` is 0 for a min-hash's earliest window in the batch, 1 for the second, and 2 otherwise.
    """
    for batch in (batch for batch in batches if batch.num_rows):
        chunks = [
            chunk
            for rows in text_slices(batch["text"], 1 << 18)
            for chunk in _generate_windows(batch[rows], settings)
        ]
        windows = pa.concat_batches(chunks)
        windows = windows.sort_by(
            [(name, "ascending") for name in windows.column_names[:3]]
        )
        ranks = np.minimum(rank_in_run(windows["min_hash"].to_numpy()), 2)
        yield windows.append_column("rank", pa.array(ranks, pa.int8()))


def _hash_doc_words(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(docs["text"].cast(pa.large_binary()).to_pylist())


def _generate_windows(
    docs: pa.RecordBatch, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    words, offsets = _hash_doc_words(docs)
    words = np.insert(words, offsets[1:].repeat(settings.shingle_words), 0)
    offsets += np.arange(len(offsets)) * settings.shingle_words
    shingles = cw.shingle_hashes(words, settings.shingle_words)
    width = settings.run_shingles
    boundary_idx = offsets[1:, None] - np.arange(1, 2 * settings.shingle_words)
    boundary_idx = boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(shingles))]
    for seed in range(settings.n_hashes):
        hashes = cw.mix_hashes(shingles, seed)
        priorities = np.maximum(
            (hashes >> np.uint64(32)).astype(np.uint32), cw.BARRIER + 1
        )
        priorities[boundary_idx] = cw.BARRIER
        left, centre, right = cw.compact_windows(priorities, width)
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, right - width + 1)
        doc_idx = np.searchsorted(offsets, centre, side="right") - 1
        yield pa.record_batch(
            {
                "min_hash": hashes[centre].view(np.int64),
                "doc_id": docs["doc_id"].take(doc_idx),
                "centre": (centre - offsets[doc_idx]).astype(np.int32),
                "before": (centre - first).astype(np.int32),
                "n_runs": (last - first + 1).astype(np.int32),
            }
        )


def _non_earliest_windows(windows: DataFrame, workspace: Workspace) -> DataFrame:
    """Return all but the earliest window per min-hash, adding its position as ``earliest``.

    To limit skew, only two windows per min-hash and batch are used to find the earliest. The
    remaining windows of a hot key are partitioned by document and get the result from a join
    that Spark can split.
    """
    is_overflow = F.col("rank") == 2
    position = F.struct("doc_id", "centre")
    partition_spec = Window.partitionBy(
        "min_hash", F.when(is_overflow, F.col("doc_id"))
    )
    window_spec = partition_spec.orderBy("doc_id", "centre").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_earliest = windows.withColumn("earliest", F.first(position).over(window_spec))
    later_windows = workspace.store(
        with_earliest.where(is_overflow | (F.col("earliest") != position))
    )
    hot_keys = workspace.lookup(
        later_windows.where("rank = 1").select("min_hash", "earliest").distinct()
    )
    overflow_windows = (
        later_windows.where(is_overflow).drop("earliest").join(hot_keys, "min_hash")
    )
    return overflow_windows.unionByName(later_windows.where(~is_overflow))


def _links_to_earliest(later_windows: DataFrame) -> DataFrame:
    """Link each window's runs ``[first, end)`` to the earliest window's document (``source_id``),
    with the offset between the two windows as ``shift``."""
    return later_windows.selectExpr(
        "doc_id",
        "earliest.doc_id as source_id",
        "bigint(earliest.centre - centre) as shift",
        "centre - before as first",
        "centre - before + n_runs as end",
    )


def _interval_join(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Yield candidate runs per source, plus null-source runs with only already seen min-hashes."""
    for links in rebatch_by_group(batches, ["doc_id"]):
        by_doc, by_source, by_shift = (
            _encode_group_intervals(links, n_keys) for n_keys in (1, 2, 3)
        )
        seen_intervals = cw.intervals_with_min_coverage(*by_doc, settings.n_hashes)
        has_min_agreement = cw.overlaps(
            *by_source,
            cw.intervals_with_min_coverage(*by_source, settings.min_agreeing),
        )
        is_cross_doc = links["source_id"].to_numpy() != links["doc_id"].to_numpy()
        is_candidate = is_cross_doc & (
            has_min_agreement | cw.overlaps(*by_doc, seen_intervals)
        )
        yield _decode_group_intervals(
            links,
            cw.intervals_with_min_coverage(*by_shift[:, is_candidate], 1),
            n_keys=3,
        )
        yield _decode_group_intervals(links, seen_intervals, n_keys=1)


def _encode_group_intervals(links: pa.RecordBatch, n_keys: int) -> np.ndarray:
    """Pack each group's first row index into its intervals' high bits to keep groups disjoint."""
    starts = run_starts(*(column.to_numpy() for column in links.columns[:n_keys]))
    groups = np.repeat(starts, np.diff(starts, append=links.num_rows))
    return groups << 32 | np.array([links["first"].to_numpy(), links["end"].to_numpy()])


def _decode_group_intervals(
    links: pa.RecordBatch, intervals: cw.Intervals, n_keys: int
) -> pa.RecordBatch:
    rows = intervals[0] >> 32
    keys = [column.take(rows) for column in links.columns[:n_keys]]
    null_keys = [pa.nulls(len(rows), pa.int64())] * (3 - n_keys)
    return pa.record_batch(
        [*keys, *null_keys, *np.array(intervals) & 0xFFFFFFFF], links.column_names
    )


def _source_blocks(settings: PassageSettings) -> Column:
    """Return the indices of the source blocks needed to verify a link."""
    margin = 2 * settings.run_shingles
    low = f"first + shift - least(first + shift, {margin})"
    high = f"end - 1 + shift + {margin}"
    return F.expr(f"sequence(({low}) div {_BLOCK_RUNS}, ({high}) div {_BLOCK_RUNS})")


def _with_source_words(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return one row per document with the words and candidate runs of each source block."""
    probes = candidates.withColumn("block", F.explode_outer(_source_blocks(settings)))
    required_blocks = probes.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    first_word = (F.col("block") * _BLOCK_RUNS + 1).cast("int")
    words = F.array_join(
        F.slice("words", first_word, _BLOCK_RUNS + settings.min_words - 1), " "
    )
    sources = (
        texts.join(required_blocks, "doc_id")
        .select(
            "doc_id",
            "blocks",
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("block", F.explode("blocks"))
        .select(
            F.col("doc_id").alias("source_id"),
            "block",
            words.cast("binary").alias("words"),
        )
    )
    # Runs are smaller as JSON than as nested arrays, and faster to deserialize in Python.
    runs = F.to_json(
        F.sort_array(F.collect_list(F.array("first", "end", "shift")))
    ).alias("runs")
    runs_by_block = probes.groupBy("doc_id", "source_id", "block").agg(runs)
    # Runs without a source bypass the join, where null would be a hot key.
    return (
        runs_by_block.join(sources, ["source_id", "block"])
        .unionByName(runs_by_block.where("source_id is null"), allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_id", "block", "words", "runs"))
            )
        )
        .toDF("doc_id", "blocks")
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    findings: Callable,
    settings: PassageSettings,
) -> DataFrame:
    verify = partial(_verify, findings=partial(findings, settings=settings))
    return (
        _with_source_words(candidates, texts, settings)
        .join(texts, "doc_id")
        .mapInArrow(verify, from_arrow_schema(_MATCH_SCHEMA))
    )


def _verify(
    batches: Iterator[pa.RecordBatch], findings: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], 1 << 18):
            # Convert one document at a time, since each can have many source blocks.
            docs = (
                batch.slice(row, 1).to_pylist()[0]
                for row in range(rows.start, rows.stop)
            )
            if match_batches := [
                match_batch for doc in docs for match_batch in findings(doc)
            ]:
                yield pa.concat_batches(match_batches)
    release_memory()


def _unpack_blocks(doc: dict, settings: PassageSettings) -> np.ndarray:
    """Parse each block's ``runs``, add ``shingles`` in place, and return the document's shingles."""
    texts = [doc["text"].encode(), *(block["words"] or b"" for block in doc["blocks"])]
    shingles_by_text = []
    overlap = settings.shingle_words - 1
    for text_batch in batched(texts, _BLOCKS_AT_ONCE):
        words, offsets = hash_words(text_batch)
        shingles = cw.shingle_hashes(words, settings.shingle_words)
        shingles_by_text += [
            shingles[a : max(b - overlap, a)] for a, b in pairwise(offsets.tolist())
        ]
    for block, shingles in zip(doc["blocks"], shingles_by_text[1:]):
        block.update(runs=json.loads(block["runs"]), shingles=shingles)
    return shingles_by_text[0]


def _find_matches(doc: dict, settings: PassageSettings) -> Iterator[pa.RecordBatch]:
    """Yield spans similar to a source, then runs that have no exact match even though all their
    min-hashes have been seen before."""
    runs = cw.ShingleRuns(_unpack_blocks(doc, settings), settings.run_shingles)
    n_words, matched_spans = settings.min_words, []
    is_seen, is_exact, is_similar = np.zeros((3, len(runs)), bool)
    for block in doc["blocks"]:
        source = cw.ShingleRuns(block["shingles"], settings.run_shingles)
        checked_shifts = set()
        for first, end, shift in block["runs"]:
            if shift is None:
                is_seen[first:end] = True
                continue
            origin = block["block"] * _BLOCK_RUNS - shift
            low = max(origin, 0)
            high = max(min(origin + len(source), len(runs)), 0)
            if (
                shift in checked_shifts
                or is_exact[max(first, low) : min(end, high)].all()
            ):
                continue
            checked_shifts.add(shift)
            is_equal, similarity = runs.compare(slice(low, high), source, -origin)
            is_exact[low:high] |= is_equal
            for a, b in find_true_runs(similarity >= settings.similarity).tolist():
                is_similar[low + a : low + b] = True
                min_similarity = similarity[a:b].min()
                matched_spans.append(
                    (low + a, low + b - 1 + n_words, min_similarity, block["source_id"])
                )

    starts = np.flatnonzero(is_similar)
    unmarked = interval_coverage(starts, starts + n_words, len(runs) + n_words - 1) == 0
    matched_spans += _find_additional_spans(
        runs.shingles, doc["blocks"], unmarked, settings
    )
    yield from _spans_to_batches(doc, matched_spans)
    if len(pending := np.flatnonzero(is_seen & ~is_exact)):
        hashes = runs.hashes(pending).view(np.int64)
        yield _match_batch_with_offsets(
            doc,
            pending,
            pending + n_words,
            similarity=np.ones(len(pending)),
            run_hash=hashes,
        )


def _find_additional_matches(
    doc: dict, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    """Find spans that are similar to a source and cover words outside the document's ``spans``."""
    doc_shingles = _unpack_blocks(doc, settings)
    unmarked = _unmarked_word_mask(
        doc["spans"], len(doc_shingles) + settings.shingle_words - 1
    )
    return _spans_to_batches(
        doc,
        list(_find_additional_spans(doc_shingles, doc["blocks"], unmarked, settings)),
    )


def _unmarked_word_mask(spans: list[list[int]] | None, n_words: int) -> np.ndarray:
    unmarked = np.ones(n_words, bool)
    for first, end in spans or []:
        unmarked[first:end] = False
    return unmarked


def _find_additional_spans(
    doc_shingles: np.ndarray,
    blocks: list[dict],
    unmarked: np.ndarray,
    settings: PassageSettings,
) -> Iterator[tuple[int, int, float, int]]:
    """Yield (first_word, end_word, similarity, source_id) for matches with ``unmarked`` words.
    Consecutive blocks of a source are concatenated before comparison."""
    thresholds = settings.run_shingles, settings.similarity
    indexed_blocks = enumerate(
        block for block in blocks if block["source_id"] is not None
    )
    for _, group in groupby(
        indexed_blocks, lambda item: (item[1]["source_id"], item[1]["block"] - item[0])
    ):
        adjacent_blocks = [block for _, block in group]
        prefixes = [block["shingles"][:_BLOCK_RUNS] for block in adjacent_blocks[:-1]]
        source = np.concatenate([*prefixes, adjacent_blocks[-1]["shingles"]])
        start = adjacent_blocks[0]["block"] * _BLOCK_RUNS
        shifts = sorted(
            {shift - start for block in adjacent_blocks for *_, shift in block["runs"]}
        )
        for span in mark_more(doc_shingles, source, shifts, unmarked, *thresholds):
            yield *span, adjacent_blocks[0]["source_id"]


def _spans_to_batches(
    doc: dict, matched_spans: list[tuple]
) -> Iterator[pa.RecordBatch]:
    if matched_spans:
        starts, ends, similarities, source_ids = map(np.array, zip(*matched_spans))
        yield _match_batch_with_offsets(
            doc, starts, ends, source_id=source_ids, similarity=similarities
        )


def _match_batch_with_offsets(
    doc: dict,
    first_words: np.ndarray,
    end_words: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    code_points = np.frombuffer(doc["text"].encode("utf-32-le"), np.uint32)
    starts, ends = find_true_runs(
        (code_points != 32) & ((code_points < 9) | (code_points > 13))
    ).T
    offsets = {
        "end_word": end_words,
        "start": starts[first_words],
        "end": ends[end_words - 1],
    }
    return _build_match_batch(doc, first_words, **offsets, **extra_columns)


def _build_match_batch(
    doc: dict, first_words: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    n = len(first_words)
    columns = {field.name: pa.nulls(n, field.type) for field in _MATCH_SCHEMA}
    columns |= {
        "doc_id": np.full(n, doc["doc_id"]),
        "first_word": first_words,
        **extra_columns,
    }
    return pa.record_batch(list(columns.values()), schema=_MATCH_SCHEMA)


def _lookup_texts(df: DataFrame, texts: DataFrame, workspace: Workspace) -> DataFrame:
    return texts.join(
        workspace.lookup(df.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _build_postings(
    later_windows: DataFrame,
    spans: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
    workspace: Workspace,
) -> DataFrame:
    """Build postings, with context, for open windows (those with a word outside ``spans``) and
    for all earlier occurrences of their min-hashes."""
    first = F.col("centre") - F.col("before")
    end = first + F.col("n_runs") + settings.min_words - 1
    is_marked = F.exists("spans", lambda span: (span[0] <= first) & (end <= span[1]))
    windows = (
        later_windows.join(spans, "doc_id", "left")
        .withColumn(
            "is_open", F.expr("earliest.doc_id < doc_id") & ~is_marked.eqNullSafe(True)
        )
        .select("min_hash", "doc_id", "centre", "is_open", "earliest")
    )
    open_hashes = workspace.lookup(
        windows.where("is_open")
        .groupBy("min_hash", "earliest")
        .agg(F.max("doc_id").alias("last_open_id"))
    )
    positions = workspace.store(
        windows.join(open_hashes, "min_hash")
        .where("is_open or doc_id < last_open_id")
        .select("min_hash", "doc_id", "centre", "is_open")
        .union(
            open_hashes.selectExpr(
                "min_hash", "earliest.doc_id", "earliest.centre", "false"
            )
        )
    )
    return (
        positions.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(array(min_hash, centre, int(is_open)))").alias(
                "windows"
            )
        )
        .join(spans, "doc_id", "left")
        .join(_lookup_texts(positions, texts, workspace), "doc_id")
        .mapInArrow(
            partial(_extract_contexts, settings=settings),
            from_arrow_schema(_POSTING_SCHEMA),
        )
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    sizes = settings.run_shingles, settings.shingle_words
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], 1 << 18)
    ):
        hashes, offsets = _hash_doc_words(docs)
        words = np.split(hashes, offsets[1:-1])
        n_words = np.diff(offsets)
        unmarked = list(map(_unmarked_word_mask, docs["spans"].to_pylist(), n_words))
        windows = docs["windows"].flatten().flatten().to_numpy().reshape(-1, 3)
        doc_idx = np.arange(len(docs)).repeat(docs["windows"].value_lengths())
        in_bounds = windows[:, 1] + settings.shingle_words <= n_words[doc_idx]
        doc_idx, (min_hashes, centres, is_open) = (
            doc_idx[in_bounds],
            windows[in_bounds].T,
        )
        for rows, context, unmarked_bits in contexts(
            words, unmarked, doc_idx, centres, *sizes
        ):
            key_columns = (
                min_hashes[rows],
                docs["doc_id"].take(doc_idx[rows]),
                centres[rows],
            )
            unmarked_bits = pc.if_else(is_open[rows] == 1, unmarked_bits, None)
            yield pa.record_batch(
                [*key_columns, context, unmarked_bits], schema=_POSTING_SCHEMA
            )


def _posting_dedup_keys() -> tuple[Column, ...]:
    """Return the key columns used to deduplicate postings of the same min-hash."""
    unmarked = F.col("unmarked")
    return F.col("context"), unmarked, F.when(unmarked.isNotNull(), F.col("centre"))


def _deduplicate_postings(holders: DataFrame) -> DataFrame:
    return (
        holders.groupBy("min_hash", *_posting_dedup_keys())
        .agg(F.min(F.struct("doc_id", "centre")).alias("place"))
        .select("min_hash", "place.*", "context", "unmarked")
    )


def _deduplicate_links(links: DataFrame, settings: PassageSettings) -> DataFrame:
    """Merge links with the same source blocks and shift, since blocks are compared in full."""
    return (
        links.groupBy("doc_id", "source_id", "shift", _source_blocks(settings))
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .select(_CANDIDATE_SCHEMA.names)
    )


def _link_postings(
    holders: DataFrame, settings: PassageSettings, workspace: Workspace, wave_bytes: int
) -> DataFrame:
    """Materialize candidate links from open windows' runs to other postings of their min-hashes.

    Only the earliest of identical postings is kept, since the rest are exact duplicates of it.
    A min-hash with many distinct postings is split into slices, and each pair of slices forms a
    tile. The same link may be emitted once per wave of tiles.
    """
    context_bytes = 4 * (4 * settings.run_shingles + settings.shingle_words)
    store_in_waves = partial(
        workspace.store_in_waves, wave_rows=wave_bytes // context_bytes + 1
    )
    content_hash = F.xxhash64(*_posting_dedup_keys())
    hot_keys = workspace.lookup(
        holders.groupBy("min_hash")
        .agg(F.ceil(F.count_distinct(content_hash) / _SLICE_HOLDERS).alias("n_slices"))
        .where("n_slices > 1")
    )

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = _ROWS_AT_ONCE
        chunks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        tile_params = settings.run_shingles, settings.shingle_words, settings.similarity
        for rows in rebatch_by_group(chunks, ["min_hash", "tile"]):
            for link_arrays in batched(
                Tiles(rows, *tile_params).links(), _PORTIONS_AT_ONCE
            ):
                yield pa.record_batch(
                    list(np.hstack(link_arrays)), schema=_CANDIDATE_SCHEMA
                )
        release_memory()

    def link_tiles(tiles: DataFrame) -> DataFrame:
        links = (
            tiles.select(*_POSTING_SCHEMA.names, "tile")
            .repartition("min_hash", "tile")
            .sortWithinPartitions("min_hash", "tile", "doc_id", "centre")
            .mapInArrow(generate_links, from_arrow_schema(_CANDIDATE_SCHEMA))
        )
        return _deduplicate_links(links, settings)

    single_tile_links = store_in_waves(
        holders.join(hot_keys, "min_hash", "left_anti"),
        F.col("min_hash"),
        lambda wave: link_tiles(
            _deduplicate_postings(wave).withColumn("tile", F.lit(0))
        ),
    )
    if hot_keys.isEmpty():
        return single_tile_links
    n_slices = F.col("n_slices")
    slice_id = F.pmod(F.xxhash64("doc_id", "centre"), n_slices)
    other_slice_id = F.col("other")
    tiles = (
        store_in_waves(
            holders.join(hot_keys, "min_hash", "left_semi"),
            content_hash,
            _deduplicate_postings,
        )
        .join(hot_keys, "min_hash")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .where(slice_id != other_slice_id)
        .withColumn(
            "tile",
            F.least(slice_id, other_slice_id) * n_slices
            + F.greatest(slice_id, other_slice_id),
        )
    )
    return single_tile_links.union(
        store_in_waves(tiles, F.struct("min_hash", "tile"), link_tiles)
    )


def _find_exact_run_matches(findings: DataFrame, workspace: Workspace) -> DataFrame:
    runs = findings.where("run_hash is not null").drop("source_id")
    earliest = (
        runs.groupBy("run_hash")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .where("source_id < last_id")
        .drop("last_id")
    )
    return runs.join(workspace.lookup(earliest), "run_hash").where("source_id < doc_id")


def _merge_overlapping_matches(findings: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.withColumn(
            "opens", F.coalesce(F.col("first_word") > prev_max_end, F.lit(True))
        )
        .withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("first_word").alias("first_word"),
            (F.max("end_word") - F.min("first_word")).alias("n_words"),
            F.sort_array(F.collect_set("source_id")).alias("source_doc_ids"),
            F.min("similarity").alias("similarity"),
        )
        .drop("passage")
    )
