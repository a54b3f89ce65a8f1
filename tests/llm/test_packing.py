import random
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowsieve.frames import create_local_df
from flowsieve.llm import queries
from flowsieve.llm.packing import (
    CAPACITY,
    best_fit,
    pack,
    pack_documents,
    build_sequences,
)
from flowsieve.llm.tokens import Tokenizer, _CachedTokenCounter, load_encoding
from tests.comparing import records, collect_sorted
from tests.llm.corpus import random_words, table

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"
GROUP_IDS = st.none() | st.integers(0, 4)


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


def collect_and_check_bins(layout, capacity: int) -> list[list[dict]]:
    bins = defaultdict(list)
    for chunk in records(layout, "offset"):
        assert chunk["offset"] == sum(
            prev["n_tokens"] for prev in bins[chunk["bin_id"]]
        )
        assert chunk["offset"] + chunk["n_tokens"] <= capacity
        for name in ("source", "cluster_id"):
            assert chunk[name] is None or all(
                chunk[name] != prev[name] for prev in bins[chunk["bin_id"]]
            )
        bins[chunk["bin_id"]].append(chunk)
    return list(bins.values())


@given(
    st.lists(
        st.tuples(st.integers(1, 12), GROUP_IDS, GROUP_IDS), min_size=1, max_size=60
    )
)
def test_best_fit_selects_fullest_compatible_bin(chunks):
    bins = defaultdict(list)
    for chunk, (assigned_bin, offset) in zip(
        chunks, best_fit(*zip(*chunks), capacity=12), strict=True
    ):
        bin_loads = {
            bin_id: sum(other[0] for other in bin_chunks)
            for bin_id, bin_chunks in bins.items()
            if not any(
                other[i] == chunk[i] is not None for other in bin_chunks for i in (1, 2)
            )
        }
        candidates = {
            bin_id: load for bin_id, load in bin_loads.items() if load + chunk[0] <= 12
        }

        assert offset == max(candidates.values(), default=0)
        assert (
            candidates[assigned_bin] == offset
            if candidates
            else assigned_bin not in bins
        )
        bins[assigned_bin].append(chunk)


def test_best_fit_skips_conflicting_bins():
    placements = best_fit([8, 7, 6, 2], ["a", "b", "c", "a"], [1, 2, 3, 2], capacity=10)

    assert list(placements) == [(0, 0), (1, 0), (2, 0), (2, 6)]


def test_skewed_sources_pack_efficiently_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.randint(1, 150), f"s{i % 3 and i % 20}", i // 2) for i in range(3000)
    ]
    items = table(spark, rows, ITEMS_SCHEMA)
    layout = pack(items, capacity=100, shard_pieces=1000)

    assert len(collect_and_check_bins(layout, 100)) * 100 < 1.05 * sum(
        row[1] for row in rows
    )
    assert collect_sorted(layout) == collect_sorted(
        pack(items.repartition(7), capacity=100, shard_pieces=1000)
    )


def test_handles_edge_case_items_and_empty_input(spark):
    rows = [(1, 3, None, None)] * 2 + [
        (2, 3, None, None),
        (3, 0, "a", 1),
        (4, None, "a", 1),
    ]
    layout = pack(table(spark, [*rows, (None, 3, "a", 1)], ITEMS_SCHEMA), capacity=6)

    assert collect_sorted(layout) == [
        (0, 0, 1, 0, 3, None, None),
        (0, 3, 2, 0, 3, None, None),
    ]
    assert pack(table(spark, [], ITEMS_SCHEMA)).isEmpty()


def test_per_word_token_counts_match_full_encoding(spark, tokenizer):
    rng, encoding = random.Random(1), load_encoding()
    fragments = [*"    \n\n\t\r\x1c\x85\xa0 　.1é語", "the", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    df = create_local_df(spark, enumerate(texts), "no int, text string")

    assert collect_sorted(df.select("no", tokenizer.count("text"))) == [
        (i, len(encoding.encode_ordinary(text))) for i, text in enumerate(texts)
    ]


def test_uncached_words_are_batch_encoded_once():
    encoding = load_encoding()
    texts = pa.array([" ".join(random_words(seed, 200)) for seed in range(5)])
    with patch.object(
        encoding, "encode_to_numpy", wraps=encoding.encode_to_numpy
    ) as mock_encode:
        counter = _CachedTokenCounter(encoding)
        counts = [counter.count_all(texts).tolist() for _ in range(2)]

    assert (
        counts
        == [[len(encoding.encode_ordinary(text)) for text in texts.to_pylist()]] * 2
    )
    assert mock_encode.call_count == 1


def test_sequences_contain_every_token_exactly_once(spark, tokenizer):
    texts = {
        0: None,
        1: "",
        2: "twin 🙂",
        3: "twin 🙂",
        4: " ".join(random_words(1, 20_000)),
        5: "a b c",
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    docs = table(spark, [*rows, rows[5]], "doc_id long, text string, source string")
    layout = pack_documents(docs, tokenizer, capacity=512)
    sequences = dict(
        collect_sorted(build_sequences(docs, layout, tokenizer), "bin_id", "token_ids")
    )

    collect_and_check_bins(layout, 512)
    tokens = defaultdict(list)
    for chunk in records(layout, "first_token"):
        tokens[chunk["doc_id"]] += sequences[chunk["bin_id"]][chunk["offset"] :][
            : chunk["n_tokens"]
        ]
    encode = load_encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    assert tokens == {
        doc_id: [*encode(text or ""), eot_token] for doc_id, text in texts.items()
    }


def test_query_packs_every_document(spark, plain_tables):
    bins = collect_and_check_bins(
        queries.packed_documents(spark, plain_tables), CAPACITY
    )
    chunks = [chunk for bin_chunks in bins for chunk in bin_chunks]
    docs = queries.read_table(spark, plain_tables, "documents")

    assert len({chunk["doc_id"] for chunk in chunks}) == docs.count()
    assert sum(chunk["n_tokens"] for chunk in chunks) > 0.97 * CAPACITY * len(bins)


def test_query_packs_near_duplicates_into_separate_bins(spark, tmp_path):
    text, other = (" ".join(random_words(seed, 40)) for seed in (1, 2))
    rows = [
        (1, text, "a"),
        (2, text.upper(), "b"),
        (3, text.replace(" ", "  ", 1), "c"),
    ]
    rows += [rows[1], (3, other, "d"), (4, None, "e"), (None, text, "f")]
    docs = table(spark, rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    chunks = records(queries.packed_documents(spark, str(tmp_path)), "source")

    assert len({chunk["bin_id"] for chunk in chunks[:3]}) == 3
    assert [chunk["cluster_id"] for chunk in chunks] == [1, 1, 1, 3, 4]


@pytest.mark.parametrize("slot_bits", [1, 19])
def test_token_cache_handles_slot_collisions_and_shared_prefixes(
    monkeypatch, slot_bits
):
    monkeypatch.setattr("flowsieve.llm.tokens._SLOT_BITS", slot_bits)
    words = [
        "x" * n + suffix for n in range(1, 30) for suffix in ("", "\0", "語", "7q")
    ] + ["\0" * 24]
    texts = [f"a {word} {word}" for word in words]
    counter = _CachedTokenCounter(load_encoding())
    counts = [counter.count_all(pa.array(texts)).tolist() for _ in range(2)]

    assert counts == [[len(counter.encode(text)) for text in texts]] * 2


def test_recently_cached_words_skip_per_word_lookup():
    texts = pa.array(["the quick brown fox"])
    counter = _CachedTokenCounter(load_encoding())
    counts = counter.count_all(texts).tolist()
    with patch.object(counter, "get", wraps=counter.get) as mock_get:
        assert counter.count_all(texts).tolist() == counts

    assert mock_get.call_count == 0
