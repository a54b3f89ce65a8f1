"""Train/validation/test splits and stratified sampling.

Every random draw is derived from the row's key, so a split is a single narrow transformation that
is deterministic across jobs and clusters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, prepare_lookup
from flowsieve.functions.draws import SEED, digest, digest_word, uniform
from flowsieve.functions.sql import array_of, quoted
from flowsieve.operators.ranks import compute_order_statistic, percentile_rank_sql

IS_TRAIN = "split = 'train'"
IS_VALIDATION = "split = 'validation'"
IS_TEST = "split = 'test'"
N_BUCKETS = 10

_MIN_CHUNK_SIZE = 1_000


def hash_bucket(key: str = "conn_id", word_index: int = 0, seed: int = SEED) -> Column:
    """Map a key to one of ten buckets using eight hex digits of its digest; the last is held out."""
    return (digest_word(key, word_index, seed) % N_BUCKETS).cast("int")


def split_by_hash(rows: DataFrame, key: str = "conn_id", seed: int = SEED) -> DataFrame:
    """Add the deterministic 90/10 ``split`` shared by all training and evaluation jobs."""
    is_test = hash_bucket(key, 0, seed) == N_BUCKETS - 1
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def hold_out_validation(
    split_df: DataFrame, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Reassign a deterministic 10% of the training rows to the ``validation`` split."""
    new_split = F.when(
        hash_bucket(key, 1, seed) == N_BUCKETS - 1, "validation"
    ).otherwise("train")
    # Reference the existing split only once so a downstream filter does not recompute its digest.
    return split_df.withColumn("split", F.replace("split", F.lit("train"), new_split))


def split_at_random(
    rows: DataFrame,
    test_share: float = 0.1,
    validation_share: float = 0.0,
    key: str = "conn_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``split``; ``validation_share`` is a fraction of the non-test rows.

    Rows are assigned independently, so every class has the same expected split proportions
    without needing a pass per class.
    """
    split = F.when(uniform(key, "test", seed) < test_share, "test")
    if validation_share:
        split = split.when(
            uniform(key, "validation", seed) < validation_share, "validation"
        )
    return rows.withColumn("split", split.otherwise("train"))


def _with_class_pivot(df: DataFrame, order_cols: list[str], rank_sql: str) -> DataFrame:
    """Add the sort key ``_order``, the class cutoff ``pivot`` and the class size ``n_class``."""
    pivots_df = compute_order_statistic(df, "class_name", order_cols, rank_sql)
    lookup_df = prepare_lookup(pivots_df).withColumnRenamed("n_rows", "n_class")
    return df.join(lookup_df, "class_name").withColumn("_order", F.struct(*order_cols))


def split_exactly(
    classed: DataFrame, train_percent: int = 90, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split`` with exactly ``train_percent`` of each class in training.

    Training counts are rounded down. Rows are ordered by their digest. Only the first test row of
    each class is looked up; the other rows are compared with it without being shuffled.
    """
    if not 0 <= train_percent < 100:
        raise ValueError("train_percent must be at least 0 and below 100")
    hashed_df = classed.withColumns(
        {"_word": digest_word(key, 0, seed), "_digest": digest(key, seed)}
    )
    first_test_rank_sql = f"n_rows * {train_percent:d} div 100 + 1"
    return _with_class_pivot(
        hashed_df, ["_word", "_digest", key], first_test_rank_sql
    ).selectExpr(
        *map(quoted, classed.columns), "if(_order < pivot, 'train', 'test') as split"
    )


def sample_each_class(
    classed: DataFrame, percent: int = 10, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``percent`` of each class, rounded up so that every class is represented.

    Adds ``n_class``, the class's row count before sampling.
    """
    randomised_df = classed.withColumn("_draw", uniform(key, "sample", seed))
    with_pivot_df = _with_class_pivot(
        randomised_df, ["_draw", key], percentile_rank_sql(percent)
    )
    return with_pivot_df.where("_order <= pivot").selectExpr(
        *map(quoted, classed.columns), "n_class"
    )


def with_stable_ids(
    rows: DataFrame, n_partitions: int, key: str = "conn_id"
) -> DataFrame:
    """Add a deterministic surrogate key for sampling, independent of row order and file layout.

    The key hashes the row's content and its index among its duplicates, so duplicates are assigned
    to splits independently. Duplicates are aggregated into counts and then expanded again: small
    groups in place, and skewed groups in chunks spread across ``n_partitions`` tasks.
    """
    columns = [quoted(name) for name in rows.columns]
    # Spark's hash skips nulls, so include a null mask in the hash.
    null_mask_sql = array_of((f"{name} is null" for name in columns), "boolean")
    counts_df = aggregate(rows, columns, _copies="count(*)").selectExpr(
        "*",
        f"xxhash64({null_mask_sql}, {', '.join(columns)}) as _content",
        f"greatest({_MIN_CHUNK_SIZE}, _copies div {n_partitions:d} + 1) as _chunk",
    )
    small_groups_df = counts_df.where(f"_copies <= {_MIN_CHUNK_SIZE}").selectExpr(
        "*", "0L as _first"
    )
    skewed_groups_df = (
        counts_df.where(f"_copies > {_MIN_CHUNK_SIZE}")
        .selectExpr("*", "explode(sequence(0L, _copies - 1, _chunk)) as _first")
        .repartition(n_partitions, "_content", "_first")
    )
    return (
        small_groups_df.union(skewed_groups_df)
        .selectExpr(
            "*",
            "explode(sequence(_first, least(_first + _chunk, _copies) - 1)) as _copy",
        )
        .selectExpr(f"xxhash64(_content, _copy) as {quoted(key)}", *columns)
    )
