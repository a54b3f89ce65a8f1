import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flowsieve.llm import bucket_search, queries, queries_sql
from flowsieve.llm.bucket_search import Bucket
from flowsieve.llm.top_k import top_k
from tests.comparing import assert_same_rows, run_sql, collect_sorted
from tests.llm.corpus import table

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{dtype}>" for dtype in ("long", "double")
)
SMALL_VECTORS = arrays(
    np.int64, (60, 2), elements=st.integers(-9, 9), fill=st.nothing()
)


def brute_force_top_k(query_vectors, vectors, k: int) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors:
        scores = [
            (sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return sorted(rows)


@given(SMALL_VECTORS, st.integers(-9, 99))
def test_bucket_pruning_preserves_exact_results(vectors, threshold):
    hit_batches = Bucket(np.arange(60), vectors).search(
        vectors[:9], np.full(9, float(threshold)), k=3
    )
    scores = vectors[:9] @ vectors.T

    assert {hit for hits in hit_batches for hit in zip(*hits)} == {
        (row, vec_id, scores[row, vec_id])
        for row in range(9)
        for vec_id in np.argsort(-scores[row], kind="stable")[:3]
        if scores[row, vec_id] >= threshold
    }


@pytest.mark.parametrize(
    "shortest, threshold, share", [(1.0, 0.99, 0.05), (0.01, 0.3, 0.75)]
)
def test_each_pruning_strategy_reduces_dot_product_count(
    monkeypatch, shortest, threshold, share
):
    directions = np.random.default_rng(1).normal(size=(2000, 3))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    bucket = Bucket(
        np.arange(2000), directions * np.linspace(shortest, 1, 2000)[:, None]
    )
    product_counts = []
    original_products = bucket_search._products

    def count_products(query_vectors, vectors, bound):
        product_counts.append(len(query_vectors) * len(vectors))
        return original_products(query_vectors, vectors, bound)

    monkeypatch.setattr(bucket_search, "_products", count_products)
    list(bucket.search(directions[:20], np.full(20, threshold), k=5))

    assert 0 < sum(product_counts) < share * 20 * 2000


@pytest.mark.parametrize("dimensions", [2, 16])
def test_handles_skewed_norms_and_duplicates_across_tiles(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    matrix = (
        rng.normal(size=(600, dimensions)) * rng.lognormal(3, 1, (600, 1))
    ).astype(int)
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = list(enumerate(matrix.tolist()))
    df = table(spark, vectors, INTEGERS)
    result_df = top_k(
        df.where("vec_id % 10 = 0"), df, 5, True, bucket_rows=16, block_queries=25
    )

    assert collect_sorted(result_df) == brute_force_top_k(vectors[::10], vectors, 5)


def test_large_integer_scores_are_exact(spark):
    vectors = [(vec_id, [2**31, vec_id]) for vec_id in range(1, 9)]
    df = table(spark, vectors, INTEGERS)

    assert collect_sorted(top_k(df, df, 2, True, bucket_rows=3)) == brute_force_top_k(
        vectors, vectors, 2
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [-0.5]), (3, []), (4, [-1.0, -2.0, 8.0])]
    edge_case_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [math.inf]),
        (None, [9.0]),
        valid_rows[0],
    ]
    df = table(spark, valid_rows + edge_case_rows, DOUBLES)
    empty_df = table(spark, [], DOUBLES)

    assert collect_sorted(top_k(df, df, 20, exclude_self=True)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert top_k(df, empty_df, 1).isEmpty() and top_k(empty_df, df, 1).isEmpty()


def test_query_matches_reference_sql(spark, plain_tables):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, plain_tables)

    assert_same_rows(queries.nearest_embeddings(spark, plain_tables), expected)
