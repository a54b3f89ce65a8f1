"""Connected components of a graph that is too large for one machine."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.workspace import Workspace


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (a, b) pair in place; ``roots`` maps every node to the lowest node in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` in ``edges`` (a, b) with its ``component``, the id of one member node.

    In each iteration, every node merges into whichever of itself and its neighbours has the lowest
    hash. This converges in logarithmically many iterations for any graph shape (Bögeholz et al.,
    "In-database connected component analysis"). The minimum is aggregated before the shuffle, and
    the joins are broadcast or split adaptively, so high-degree nodes do not cause task skew.
    """
    edges = workspace.store(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mapping = workspace.lookup(_min_rank_neighbours(edges, iteration))
        edges = workspace.store(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings[0].toDF("node", "component")
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "component", mapping)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where("a != b").distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("old"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("new"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("old").agg(F.min_by("new", "rank").alias("new"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
