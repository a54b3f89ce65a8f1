"""Exact top-k inner product search over vectors bucketed by norm.

This follows Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product". Buckets
are numbered by descending norm and searched in rounds of increasing size. After each round, a
query's k-th best score becomes its threshold, and the query skips buckets whose norms are too
small to reach it. Each task processes one query block and one bucket; neither side is broadcast
or collected. :mod:`flowsieve.llm.bucket_search` handles pruning within a bucket.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from flowsieve.frames import create_local_df
from flowsieve.llm.bucket_search import TOLERANCE, Bucket
from flowsieve.llm.workspace import Workspace, materialize_to_parquet

BUCKET_ROWS = 4096
BLOCK_QUERIES = 2048

# Norms within a band differ by at most this factor, so doubles span at most 15,300 bands.
_BAND_RATIO = 1.1
_ZERO_BAND = -10_000
_ROUND_GROWTH = 16


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = False,
    bucket_rows: int = BUCKET_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the k ``vectors`` with the highest inner product for each row of ``queries``.

    Both inputs have the columns ``vec_id`` and ``embedding``. The result has ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``; ties are broken by the smaller id. ``exclude_self``
    excludes the vector with the same id as the query. Scores are exact longs if both inputs have
    integer embeddings, and doubles otherwise. ``bucket_rows`` and ``block_queries`` bound per-task
    memory and do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Duplicate ids
    keep the lexicographically smallest vector. Vectors with fewer dimensions are zero-padded.
    """
    if min(k, bucket_rows, block_queries) < 1:
        raise ValueError("k, bucket_rows and block_queries must be positive.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    schema = f"query_id long, vec_id long, score {numeric_type}"
    spark = vectors.sparkSession

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, vector_table, k, exclude_self)

    with Workspace(spark, "top-k") as workspace:
        vectors, bucket_end_by_band = _bucket_by_norm(
            workspace.store(_with_norms(vectors, numeric_type)), bucket_rows
        )
        queries = workspace.store(_with_norms(queries, numeric_type))
        queries = queries.withColumnRenamed("vec_id", "query_id")
        n_blocks = max(1, ceil(queries.count() / block_queries))
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )

        top_hits = _rank_top_hits(create_local_df(spark, [], schema), k)
        for start, end in _iter_bucket_ranges(
            max(bucket_end_by_band.values(), default=0)
        ):
            if start == 0:
                active_queries = queries.selectExpr(
                    "*", f"cast(null as {numeric_type}) threshold", "1L reach"
                )
            else:
                active_queries = workspace.store(
                    _with_search_bounds(
                        queries, top_hits, k, bucket_end_by_band, start, end
                    )
                )
            bucket = F.explode(F.sequence(F.lit(start), F.col("reach") - 1)).alias(
                "bucket"
            )
            blocks = active_queries.groupBy("block").agg(F.max("reach").alias("reach"))
            tile_queries = active_queries.select(
                "block", bucket, "query_id", "embedding", "threshold"
            )
            tile_vectors = vectors.join(
                workspace.lookup(blocks.select("block", bucket)), "bucket"
            )
            new_hits = (
                tile_queries.groupBy("block", "bucket")
                .cogroup(tile_vectors.groupBy("block", "bucket"))
                .applyInArrow(search, schema)
            )
            top_hits = workspace.store(
                _rank_top_hits(top_hits.drop("rank").union(new_hits), k)
            )
        return materialize_to_parquet(top_hits, "top-k")


def _with_norms(df: DataFrame, numeric_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return (
        df.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{numeric_type}>"),
        )
        .withColumn("length", F.sqrt(squared_norm))
        .where(F.col("vec_id").isNotNull() & (F.col("length") < float("inf")))
        .groupBy("vec_id")
        .agg(F.min(F.struct("embedding", "length")).alias("first"))
        .select("vec_id", "first.*")
    )


def _norm_band(norm: Column) -> Column:
    return F.coalesce(F.floor(F.log(norm) / log(_BAND_RATIO)), F.lit(_ZERO_BAND))


def _bucket_by_norm(
    vectors: DataFrame, bucket_rows: int
) -> tuple[DataFrame, dict[int, int]]:
    """Assign vectors to evenly sized buckets in order of descending norm.

    Also return, for each band, the number of buckets that cover it and all higher bands. Within a
    band, vectors are distributed by a hash of the id to avoid skew when many are identical.
    """
    banded = vectors.withColumn("band", _norm_band(F.col("length")))
    band_sizes = dict(banded.groupBy("band").count().collect())
    n_rows = sum(band_sizes.values()) or 1
    bucket_rows = ceil(n_rows / ceil(n_rows / bucket_rows))
    band_offsets = []
    bucket_end_by_band = {}
    row_offset = 0
    for band in range(max(band_sizes, default=-1), min(band_sizes, default=0) - 1, -1):
        if band in band_sizes:
            band_offsets.append((band, row_offset, band_sizes[band]))
            row_offset += band_sizes[band]
        bucket_end_by_band[band] = ceil(row_offset / bucket_rows)
    offsets_df = create_local_df(
        vectors.sparkSession, band_offsets, "band long, n_longer long, size long"
    )
    bucket_expr = (
        f"(n_longer + pmod(xxhash64(vec_id), size)) div {bucket_rows} as bucket"
    )
    with_offsets = banded.join(F.broadcast(offsets_df), "band")
    return (
        with_offsets.selectExpr(bucket_expr, "vec_id", "embedding"),
        bucket_end_by_band,
    )


def _iter_bucket_ranges(n_buckets: int) -> Iterator[tuple[int, int]]:
    """Yield geometrically growing half-open bucket ranges, starting with a single bucket."""
    start, end = 0, 1
    while start < n_buckets:
        yield start, min(end, n_buckets)
        start, end = end, end * _ROUND_GROWTH


def _with_search_bounds(
    queries: DataFrame,
    top_hits: DataFrame,
    k: int,
    bucket_end_by_band: dict[int, int],
    start: int,
    end: int,
) -> DataFrame:
    """Keep queries whose results may still improve from bucket ``start`` on. Add ``threshold`` and
    ``reach``, the first bucket whose norms are too small for the threshold, capped at ``end``.
    """
    thresholds = top_hits.where(F.col("rank") == k).selectExpr(
        "query_id", "score as threshold"
    )
    min_norm = F.try_divide(F.col("threshold") * (1 - TOLERANCE), "length")
    bounds_df = create_local_df(
        queries.sparkSession, bucket_end_by_band.items(), "band long, reach long"
    )
    return (
        queries.join(thresholds, "query_id", "left")
        .withColumn(
            "band", F.greatest(_norm_band(min_norm), F.lit(min(bucket_end_by_band)))
        )
        .join(F.broadcast(bounds_df), "band")
        .where(F.col("reach") > start)
        .withColumn("reach", F.least("reach", F.lit(end)))
    )


def _rank_top_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padding rows to a common width."""
    dims_per_table = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in tables
    ]
    column_indices = np.arange(max(dims.max(initial=1) for dims in dims_per_table))
    matrices = []
    for table, dims in zip(tables, dims_per_table):
        values = pc.list_flatten(table["embedding"]).to_numpy()
        matrices.append(np.zeros((len(dims), len(column_indices)), values.dtype))
        matrices[-1][column_indices < dims[:, None]] = values
    return matrices


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    score_type = queries.schema.field("threshold").type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    results = [schema.empty_table()]
    if queries.num_rows and vectors.num_rows:
        query_matrix, vector_matrix = _to_padded_matrices(queries, vectors)
        query_ids = queries["query_id"].to_numpy()
        thresholds = (
            queries["threshold"]
            .cast("double", safe=False)
            .fill_null(-np.inf)
            .to_numpy()
        )
        bucket = Bucket(vectors["vec_id"].to_numpy(), vector_matrix)
        for rows, vec_ids, scores in bucket.search(
            query_matrix, thresholds, k + exclude_self
        ):
            hits = pa.table(
                {"query_id": query_ids[rows], "vec_id": vec_ids, "score": scores}
            )
            results.append(
                hits.filter(query_ids[rows] != vec_ids) if exclude_self else hits
            )
    return pa.concat_tables(results).combine_chunks()
