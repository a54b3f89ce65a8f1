import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowsieve.frames import create_local_df
from flowsieve.llm import queries
from flowsieve.llm.components import connected_components
from flowsieve.llm.golay import GolayHash, is_first_collision
from flowsieve.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
    simhash,
)
from flowsieve.llm.shingles import hash_shingles
from flowsieve.llm.text import split_words
from flowsieve.llm.workspace import Workspace
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents, random_words, table, with_clashing_columns


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(fingerprints: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                fingerprint = fingerprints[doc_id]
                stack += [
                    k
                    for k, f in fingerprints.items()
                    if (f ^ fingerprint).bit_count() <= max_distance
                ]
    return components


def test_words_one_bit_apart_share_a_codeword_index():
    golay = GolayHash()
    words = np.random.default_rng(1).integers(0, 1 << 23, 50_000)
    indices = golay.indices(words)[:, :, None]

    assert indices.max() < 4096
    for bit in range(23):
        assert (
            ((indices == golay.indices(words ^ 1 << bit)[:, None]) & (indices >= 0))
            .any((1, 2))
            .all()
        )


@pytest.mark.parametrize("value", [0, -1, *map(hash, [(1, 2), (3, 4), (5, 6)])])
def test_pairs_within_hamming_distance_three_collide_in_verified_bucket(value):
    patterns = [
        sum(1 << b for b in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ]
    masks = np.array(patterns, np.uint64).view(np.int64)
    golay = GolayHash()
    row_indices, keys = golay.keys(masks ^ value)
    is_match = np.isin(keys, golay.keys(np.array([value]))[1]) & is_first_collision(
        keys, masks[row_indices]
    )

    assert len(np.unique(row_indices[is_match])) == len(masks)


@pytest.mark.parametrize("distance, slice_rows", [(3, 20), (2, 2048)])
def test_grouping_handles_skewed_buckets_and_long_chains(spark, distance, slice_rows):
    rng = random.Random(distance)

    def flip_bits(value: int, n_bits: int, positions: range) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    values = [rng.getrandbits(64) | 1 << 63]
    for _ in range(150):
        values.append(
            flip_bits(values[-1], rng.choice([1, 2, 3, 3, 3, 3, 4]), range(64))
        )
    values += [
        flip_bits(values[0], rng.randint(4, 8), range(0, 64, 3)) for _ in range(500)
    ]
    values += [values[40]] * 300
    fingerprints_df = table(
        spark, enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    result_df = group_fingerprints(fingerprints_df, distance, slice_rows)
    expected = groups(dict(enumerate(values)), distance)

    assert dict(collect_sorted(result_df, "doc_id", "component_id")) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1000, 1300)
    ]
    with Workspace(spark, "components") as workspace:
        components_df = connected_components(
            create_local_df(spark, edges, "a long, b long"), workspace
        )
        sizes_df = (
            components_df.groupBy("component")
            .agg(F.min("node"), F.count("*"))
            .drop("component")
        )

        assert collect_sorted(sizes_df) == [(0, 201), (1000, 300)]


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE two",
        "É é\x0bb\xa0c\x1cd",
        "a b c d",
        "x y z " * 30_000,
    ]
    result_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", simhash("text")
    )

    assert collect_sorted(result_df) == [
        (doc_id, signed(compute_fingerprint(text))) for doc_id, text in enumerate(texts)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    words = random_words(1, 5000)
    rows = [
        (1, None),
        (2, ""),
        (4, " ".join(words)),
        (3, " ".join(words[1:])),
        (None, "no id"),
    ]
    docs_df = make_documents(
        spark, [*rows, (5, "twice the same"), (5, "twice the same")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(1,), (3,), (5,)]
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force_pairwise_comparison(spark, plain_tables):
    docs = collect_sorted(
        queries.read_table(spark, plain_tables, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: compute_fingerprint(text) for doc_id, text in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in groups(fingerprints).items()
    ]

    assert collect_sorted(queries.near_duplicate_groups(spark, plain_tables)) == sorted(
        expected
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_prefers_originals_when_rows_share_an_id(spark, step):
    a, b, c, d = sorted(" ".join(random_words(seed, 80)) for seed in range(4))
    rows = [(0, a), (1, a), (1, b), (2, c), (2, d), (3, a), (3, a)]
    docs_df = with_clashing_columns(
        create_local_df(spark, rows[::step], "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [(0, a), (1, b), (2, c)]


@example(["x" * size for size in range(70)], 3)
@given(st.lists(st.text("aBÉ語🙂\0\x1c \t\n\v\f\r")), st.integers(1, 5))
def test_batched_shingle_hashes_match_individual_hashes(texts, n):
    texts = [text.encode() for text in texts]
    shingles = [
        [
            b" ".join(words[i : i + n])
            for i in range(max(len(words) - n + 1, bool(words)))
        ]
        for words in map(split_words, texts)
    ]
    hashes, counts = hash_shingles(texts, n, 42)

    assert counts.tolist() == list(map(len, shingles))
    assert hashes.tolist() == [
        xxh64_intdigest(shingle, 42)
        for doc_shingles in shingles
        for shingle in doc_shingles
    ]
