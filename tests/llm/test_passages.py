import random
import time
from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.frames import create_local_df
from flowsieve.llm import alignment, queries
from flowsieve.llm import compact_windows as cw
from flowsieve.llm.alignment import mark_more
from flowsieve.llm.holders import Tiles
from flowsieve.llm.passages import (
    PassageSettings,
    _deduplicate_links,
    _verify,
    find_duplicate_passages,
    remove_passages,
)
from flowsieve.llm.workspace import Workspace, eager_shuffle_cleanup
from tests.comparing import records, collect_sorted
from tests.llm.corpus import make_documents, random_words


def subtrees(values: list[int], low: int, high: int):
    if low <= high:
        centre = min(range(low, high + 1), key=values.__getitem__)
        yield from subtrees(values, low, centre - 1)
        if values[centre] != cw.BARRIER:
            yield low, centre, high
        yield from subtrees(values, centre + 1, high)


def find_exact_duplicates(docs, n: int) -> set[tuple[int, int]]:
    """Return the (doc_id, word position) pairs covered by n-grams seen in an earlier document."""
    first_seen, duplicates = {}, set()
    for doc_id, text in sorted(docs):
        words = text.encode().lower().split()
        for start in range(len(words) - n + 1):
            if first_seen.setdefault(tuple(words[start : start + n]), doc_id) < doc_id:
                duplicates.update((doc_id, pos) for pos in range(start, start + n))
    return duplicates


def find_near_duplicates(
    docs, n: int = 50, k: int = 5, threshold: float = 0.8
) -> set[tuple[int, int]]:
    """Return the (doc_id, word position) pairs covered by n-word windows that match a window in an
    earlier document: same first and last shingle, and Jaccard similarity >= ``threshold``.
    """
    seen_windows, duplicates = defaultdict(set), set()
    for doc_id, text in sorted(docs):
        words = text.encode().lower().split()
        shingles = [
            hash(tuple(words[start : start + k])) for start in range(len(words) - k + 1)
        ]
        windows = [
            shingles[start : start + n - k + 1] for start in range(len(words) - n + 1)
        ]
        windows = [((window[0], window[-1]), frozenset(window)) for window in windows]
        for start, (endpoints, shingle_set) in enumerate(windows):
            if any(
                len(shingle_set & other) / len(shingle_set | other) >= threshold
                for other in seen_windows[endpoints]
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + n))
        for endpoints, shingle_set in windows:
            seen_windows[endpoints].add(shingle_set)
    return duplicates


def find_similar_positions(
    copy: list[str], source: list[str], n: int = 50, k: int = 5
) -> set[int]:
    """Return the word positions in spans of at least n words with Jaccard similarity >= 0.8 to
    the same span of ``source``. The first and last shingles need not match."""
    a, b = (
        [tuple(text[i : i + k]) for i in range(len(text) - k + 1)]
        for text in (copy, source)
    )
    positions = set()
    for start in range(len(a)):
        copy_set = set()
        source_set = set()
        union = set()
        span_end = start
        for last in range(start, len(a)):
            copy_set.add(a[last])
            source_set.add(b[last])
            union.update((a[last], b[last]))
            if (
                last + k - start >= n
                and (len(copy_set) + len(source_set) - len(union)) / len(union) >= 0.8
            ):
                span_end = last + k
        positions.update(range(start, span_end))
    return positions


def make_revisions(seed: int, n_texts: int, n_words: int, n_edits: int) -> list[str]:
    """Generate a base text and revisions, each replacing ``n_edits`` words of an earlier version."""
    rng = random.Random(seed)
    revisions = [random_words(seed, n_words)]
    while len(revisions) < n_texts:
        revisions.append(list(rng.choice(revisions)))
        for pos in rng.sample(range(n_words), n_edits):
            revisions[-1][pos] = f"edit{rng.randrange(10**6)}"
    return [" ".join(words) for words in revisions]


def get_covered_positions(passages) -> set[tuple[int, int]]:
    spans = collect_sorted(passages, "doc_id", "first_word", "n_words")
    return {
        (doc_id, start + offset) for doc_id, start, n in spans for offset in range(n)
    }


@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 9))
def test_compact_windows_match_cartesian_subtrees_of_min_width(values, width):
    expected = [
        tree
        for tree in subtrees(values, 0, len(values) - 1)
        if tree[2] - tree[0] >= width - 1
    ]

    assert (
        list(zip(*cw.compact_windows(np.array(values, np.uint32), width))) == expected
    )


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), min_size=1),
    st.integers(1, 4),
)
def test_interval_join_finds_positions_with_min_coverage(intervals, min_coverage):
    starts, lengths = np.array(intervals).T
    low, high = cw.intervals_with_min_coverage(starts, starts + lengths, min_coverage)

    assert [pos for a, b in zip(low, high) for pos in range(a, b)] == [
        pos
        for pos in range(40)
        if sum(a <= pos < a + n for a, n in intervals) >= min_coverage
    ]


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5),
    st.integers(1, 5),
)
def test_sliding_jaccard_matches_set_based_jaccard(pairs, width):
    a, b = np.array(pairs).T
    sets = [
        (set(a[i : i + width]), set(b[i : i + width]))
        for i in range(len(a) - width + 1)
    ]
    _, similarity = cw.ShingleRuns(a, width).compare(
        slice(0, len(sets)), cw.ShingleRuns(b, width), 0
    )

    assert similarity.tolist() == [
        len(x & y) / len(x | y) * (a[i] in b and a[i + width - 1] in b)
        for i, (x, y) in enumerate(sets)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=5),
    st.integers(1, 5),
)
def test_pruning_keeps_all_similar_windows(pairs, width):
    a, b = np.array(pairs).T
    unmarked = np.ones(len(a), bool)
    list(mark_more(a, b, [0], unmarked, width, 0.5))

    for start in range(len(a) - width + 1):
        x = set(a[start : start + width])
        y = set(b[start : start + width])
        if (
            len(x & y) / len(x | y) >= 0.5
            and a[start] in b
            and a[start + width - 1] in b
        ):
            assert not unmarked[start : start + width].any()


def test_finds_and_removes_exact_and_edited_passages(spark):
    passage = random_words(0, 200)
    texts = {
        1: [*random_words(1, 300), *passage, *random_words(2, 30)],
        2: ["é🙂", *passage[:50], "end"],
        3: [*random_words(3, 20), *passage[:49], *random_words(4, 20)],
        4: [*passage[:40], "changed", *passage[41:80]],
        5: [*passage[100:140], "inserted", *passage[140:180]],
        6: random_words(5, 60) * 3,
        7: [word.upper() + "\n" for word in passage],
    }
    docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    passages = find_duplicate_passages(docs)
    cleaned = remove_passages(docs, passages)

    assert collect_sorted(
        passages, "doc_id", "first_word", "n_words", "source_doc_ids", "similarity"
    ) == [
        (2, 1, 50, [1], 1.0),
        (4, 0, 80, [1], pytest.approx(41 / 51)),
        (5, 0, 81, [1], pytest.approx(41 / 51)),
        (7, 0, 200, [1], 1.0),
    ]
    assert cleaned.columns == docs.columns
    assert collect_sorted(cleaned.where("doc_id in (2, 3, 4)"), "doc_id", "text") == [
        (2, "é🙂  end"),
        (3, " ".join(texts[3])),
        (4, ""),
    ]


def test_passage_spans_multi_word_edits(spark):
    short = random_words(0, 100)
    long = random_words(1, 330)
    other = random_words(2, 120)
    texts = [short, long, other]
    texts += [
        [
            *random_words(3, 30),
            *short[:49],
            "new",
            "name",
            *short[51:],
            *random_words(4, 30),
        ]
    ]
    texts += [[*long[:270], *"abc", *long[273:305], *"def", *long[308:]]]
    texts += [[*other[:40], *"abcd", *other[40:80], *other[83:]]]
    docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )

    assert collect_sorted(
        find_duplicate_passages(docs), "doc_id", "first_word", "n_words", "similarity"
    ) == [
        (3, 30, 100, pytest.approx(90 / 102)),
        (4, 0, 330, pytest.approx(312 / 340)),
        (5, 0, 121, pytest.approx(105 / 128)),
    ]


def test_multi_word_edits_against_brute_force(spark):
    rng, rows, expected = random.Random(1), [], set()
    for i in range(60):
        source = random_words(i, rng.randint(100, 600))
        copy = list(source)
        for pos in rng.sample(range(5, len(copy) - 10), len(copy) // 80):
            n_words = rng.randint(2, 5)
            copy[pos : pos + n_words] = [f"edit{rng.random()}" for _ in range(n_words)]
        rows += [(2 * i, " ".join(source)), (2 * i + 1, " ".join(copy))]
        expected |= {(2 * i + 1, pos) for pos in find_similar_positions(copy, source)}
    actual = get_covered_positions(find_duplicate_passages(make_documents(spark, rows)))

    assert len(actual & expected) / len(expected) > 0.99
    assert actual <= expected


def test_finds_exact_duplicate_despite_earlier_partial_matches(spark):
    passage = random_words(0, 60)
    fragments = [
        [*random_words(i, 70), *passage[i % 21 :][:40], *random_words(-i, 70)]
        for i in range(1, 43)
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*fragments, passage, passage])
    ]
    passages = find_duplicate_passages(make_documents(spark, rows))

    assert collect_sorted(passages, "doc_id", "n_words", "source_doc_ids") == [
        (43, 60, [42])
    ]


@pytest.mark.parametrize("slice_holders", [4096, 4])
def test_finds_near_duplicate_despite_earlier_partial_matches(
    spark, monkeypatch, slice_holders
):
    monkeypatch.setattr("flowsieve.llm.passages._SLICE_HOLDERS", slice_holders)
    short = random_words(0, 60)
    long = random_words(1000, 100)
    fragments = [
        text[start:][:40] for text in (short, long) for start in range(len(text) - 39)
    ] * 2
    texts = [
        [*random_words(i, 70), *fragment, *random_words(i + 500, 70)]
        for i, fragment in enumerate(fragments, 1)
    ]
    texts += [short, [*short[:30], "changed", *short[31:]]]
    texts += [long, [*long[:49], "new", "name", *long[51:]]]
    docs = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )

    assert collect_sorted(
        find_duplicate_passages(docs), "doc_id", "n_words", "source_doc_ids"
    ) == [
        (165, 60, [164]),
        (167, 100, [166]),
    ]


def test_similarity_one_marks_all_and_only_exact_duplicates(spark):
    rng = random.Random(1)
    source_words = random_words(0, 400, vocabulary=10**9)

    def concat_random_spans() -> str:
        spans = [(rng.randrange(380), rng.randint(3, 25)) for _ in range(8)]
        return " ".join(
            word for start, n in spans for word in source_words[start : start + n]
        )

    rows = [(doc_id, concat_random_spans()) for doc_id in range(150)]
    settings = PassageSettings(min_words=12, shingle_words=3, similarity=1.0)
    passages = find_duplicate_passages(make_documents(spark, rows), settings)

    assert get_covered_positions(passages) == find_exact_duplicates(rows, 12)


def test_finds_near_duplicates_across_chained_revisions(spark):
    rows = list(
        enumerate(
            text for seed in range(20) for text in make_revisions(seed, 25, 200, 7)
        )
    )
    actual = get_covered_positions(find_duplicate_passages(make_documents(spark, rows)))
    expected = find_near_duplicates(rows)

    assert len(actual & expected) / len(expected) > 0.99


def test_batched_execution_matches_single_pass(spark, monkeypatch):
    monkeypatch.setattr("flowsieve.llm.passages._SLICE_HOLDERS", 4)
    docs = make_documents(spark, list(enumerate(make_revisions(1, 15, 200, 7))))
    expected = collect_sorted(find_duplicate_passages(docs))
    store_in_waves = Workspace.store_in_waves

    def store_in_two_batches(workspace, rows, key, step, wave_rows):
        return store_in_waves(workspace, rows, key, step, rows.count() // 2 + 1)

    monkeypatch.setattr(Workspace, "store_in_waves", store_in_two_batches)
    assert collect_sorted(find_duplicate_passages(docs)) == expected != []


def test_batched_execution_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    df = spark.range(900).selectExpr("id % 30 as key")
    with eager_shuffle_cleanup(spark), Workspace(spark, "waves") as workspace:
        counts = workspace.store_in_waves(
            df, df.key, lambda batch: batch.groupBy("key").count(), 300
        )
        assert collect_sorted(counts) == [(key, 30) for key in range(30)]
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)

    assert list_shuffle_files() <= initial_files


def test_handles_edge_case_documents_and_empty_input(spark):
    long = " ".join(random_words(1, 40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long),
        (3, long),
        (4, long),
        (4, long),
        (None, long),
    ]
    rows += [(5, "la " * 20_000), (6, "la " * 30_000)]
    docs = make_documents(spark, rows)
    passages = find_duplicate_passages(docs)

    assert collect_sorted(passages, "doc_id", "n_words", "source_doc_ids") == [
        (4, 40_000, [3]),
        (6, 30_000, [5]),
    ]
    assert collect_sorted(
        remove_passages(docs, passages).where("doc_id < 3"), "text"
    ) == [(None,), ("",)]
    assert find_duplicate_passages(make_documents(spark, [])).isEmpty()


def test_query_marks_all_exact_duplicates_and_no_unrelated_passages(
    spark, plain_tables
):
    docs = collect_sorted(
        queries.read_table(spark, plain_tables, "documents"), "doc_id", "text"
    )
    passages = queries.repeated_passages(spark, plain_tables)
    texts = dict(docs)
    doc_ids_by_word = defaultdict(set)
    for doc_id, text in docs:
        for word in text.lower().split():
            doc_ids_by_word[word].add(doc_id)

    assert get_covered_positions(passages) >= find_exact_duplicates(docs, 50) != set()
    for row in records(passages):
        words = texts[row["doc_id"]][row["start"] : row["end"]].lower().split()
        shared_words = [
            word for word in words if doc_ids_by_word[word] & set(row["source_doc_ids"])
        ]
        assert len(words) == row["n_words"] >= 50 and len(shared_words) > 0.9 * len(
            words
        )


def test_query_recall_against_brute_force(spark, plain_tables):
    folder = str(Path(plain_tables).with_name("sf0.01"))
    docs = collect_sorted(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    actual = get_covered_positions(queries.repeated_passages(spark, folder))
    expected = find_near_duplicates(docs)

    assert len(actual & expected) / len(expected) > 0.99


def test_long_texts_are_compared_in_small_batches(spark, monkeypatch):
    def verify_with_size_limit(batches, findings):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"A batch has {batch.nbytes} bytes.")
            yield from _verify([batch], findings)

    monkeypatch.setattr("flowsieve.llm.passages._verify", verify_with_size_limit)
    text_expr = (
        f"concat('{' '.join(random_words(0, 60))} ', id, repeat('x', 200000)) as text"
    )
    docs = spark.range(0, 30, 1, 1).selectExpr("id as doc_id", text_expr)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    passages = find_duplicate_passages(docs)

    assert collect_sorted(passages, "doc_id", "n_words") == [
        (doc_id, 60) for doc_id in range(1, 30)
    ]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_merges_links_with_same_blocks_and_shift(spark):
    rows = [(2, 1, 0, start, start + 40) for start in range(200)] + [(2, 1, 3, 0, 40)]
    schema = "doc_id long, source_id long, shift long, first long, end long"
    links = create_local_df(spark, rows, schema)

    assert collect_sorted(_deduplicate_links(links, PassageSettings())) == [
        (2, 1, 0, 0, 164),
        (2, 1, 0, 125, 239),
        (2, 1, 3, 0, 40),
    ]


def test_prunes_windows_below_threshold_at_every_shift():
    target = np.arange(96)
    source = np.where((45 <= target) & (target < 51), -target, target)
    with patch.object(cw.ShingleRuns, "compare", side_effect=AssertionError):
        actual = list(
            mark_more(target, source, range(-5, 6), np.ones(100, bool), 46, 0.8)
        )

    assert actual == [(0, 100, pytest.approx(90 / 102))]


def test_prunes_dissimilar_copy_despite_repeated_line():
    positions = np.arange(600)
    target = np.where(
        (500 <= positions) & (positions < 520), positions - 500, positions
    )
    source = np.where(positions % 20 < 15, target, -positions)
    with patch.object(alignment, "_last_seen", side_effect=AssertionError):
        assert list(mark_more(target, source, [0], np.ones(604, bool), 46, 0.8)) == []


def test_shifts_with_same_alignment_are_chained_once():
    target = np.arange(200)
    source = np.append(np.where(target % 20 < 15, target, -target), 0)
    with patch.object(alignment, "_chains", wraps=alignment._chains) as mock_chains:
        assert (
            list(mark_more(target, source, range(-20, 21), np.ones(204, bool), 46, 0.8))
            == []
        )

    assert mock_chains.call_count == 1


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.none() | st.integers(0, 30)), min_size=12
    ),
    st.integers(1, 8),
    st.sampled_from([0.4, 0.6, 0.8]),
)
def test_pruning_does_not_change_similar_spans(edits, width, threshold):
    target, source = np.array(
        [(old, old if new is None else new) for old, new in edits]
    ).T

    def find_spans() -> list[tuple]:
        return list(
            mark_more(
                target, source, [-2, 0], np.ones(len(target), bool), width, threshold
            )
        )

    def get_unpruned_ends(matches, chain):
        return np.full(len(chain), chain[-1, 1])

    spans_with_pruning = find_spans()
    with patch.object(alignment._ShingleMatches, "farthest_ends", get_unpruned_ends):
        assert find_spans() == spans_with_pruning


def test_identical_windows_in_document_are_compared_once_and_all_linked():
    centres = range(100, 400)
    context = np.full(189, 7, np.uint32).tobytes()
    common_fields = {"min_hash": 1, "tile": 0, "context": context}
    rows = [{"doc_id": 1, "centre": 100, "unmarked": None}]
    rows += [
        {"doc_id": 2, "centre": centre, "unmarked": b"\xff" * 24} for centre in centres
    ]
    tiles = Tiles(
        pa.RecordBatch.from_pylist([common_fields | row for row in rows]), 46, 5, 0.8
    )
    with patch("flowsieve.llm.holders.mark_more", wraps=mark_more) as mock_mark_more:
        links = np.hstack(list(tiles.links())).T.tolist()

    assert links == [
        [2, 1, 100 - centre, centre - 92, centre + 48] for centre in centres
    ]
    assert mock_mark_more.call_count == 1
