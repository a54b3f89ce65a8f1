"""Ranks, running totals and order statistics that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.frames import (
    aggregate,
    cached,
    checkpoint_df,
    materialize,
    prepare_lookup,
)

SORT_LIMIT = 250_000
_SMALL_ROW_COUNT = 1_000
_BUCKETS = 4_096
_BRACKET_AGGS = {"n_inside": "count(*)", "low": "min(value)", "high": "max(value)"}


def _build_sum_aggs(amounts: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(f"sum({amount})") for name, amount in amounts.items()}


def with_running_totals(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each SQL expression in ``amounts``.

    ``df`` must be aggregated so that ``order`` is unique within each group. It is expected to be
    small enough for a plain window; larger inputs fall back to range partitioning.
    """
    df = materialize(df)
    if not df.isLocal():
        return with_running_totals_by_range(df, within, order, amounts)
    sums = _build_sum_aggs(amounts)
    group_window = Window.partitionBy(*within)
    return df.select(
        "*",
        *(
            sums[name].over(group_window.orderBy(*order)).alias(f"{name}_so_far")
            for name in sums
        ),
        *(sums[name].over(group_window).alias(f"{name}_total") for name in sums),
    )


def with_running_totals_by_range(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`with_running_totals` for inputs of any size using range partitioning.

    Each partition is summed independently, then offset by the total of the preceding partitions.
    """
    sums = _build_sum_aggs(amounts)
    # Range boundaries are sampled, so checkpoint to keep them identical across both uses.
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*within, "_range"]
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals_df = partitioned_df.groupBy(*keys).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    offsets_df = range_totals_df.select(
        *keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    range_window = Window.partitionBy(*keys).orderBy(*order)
    running_totals = {
        name: F.col(f"{name}_before") + sums[name].over(range_window) for name in sums
    }
    return partitioned_df.join(prepare_lookup(offsets_df), keys).select(
        *df.columns,
        *(running_totals[name].alias(f"{name}_so_far") for name in sums),
        *(f"{name}_total" for name in sums),
    )


def get_top_n_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank_no``.

    Spark keeps only ``n`` rows per group in each task before the shuffle, so a skewed group costs
    no more than any other.
    """
    rank_no = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("rank_no", rank_no).where(f"rank_no <= {n:d}")


def compute_order_statistic(
    df: DataFrame,
    group_col: str,
    order: Sequence[str],
    rank_sql: str,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return each group's ``n_rows`` and, as ``pivot``, its exact ``order`` values at a given rank.

    ``rank_sql`` is a SQL expression over ``n_rows`` giving a 1-based rank. The first ``order``
    column must be numeric. Each group tracks a bracket (value range) containing the target row.
    Histograms narrow the brackets by a factor of a few thousand per pass, until each holds either
    a single value, or a small part of its group and at most ``sort_limit`` rows. Only those rows
    are shuffled and sorted, with duplicates pre-aggregated into counts.
    """
    values_df = df.selectExpr(
        group_col,
        f"double({order[0]}) as value",
        f"struct({', '.join(order)}) as pivot",
    )
    with cached(values_df):
        bounds_df = aggregate(
            values_df, [group_col], n_rows="count(*)", **_BRACKET_AGGS
        )
        brackets_df = materialize(bounds_df.selectExpr("*", f"{rank_sql} as place"))
        exceeds_limit = f"n_inside > least({sort_limit:d}, greatest(n_rows div 100, {_SMALL_ROW_COUNT}))"
        while not brackets_df.where(f"{exceeds_limit} and low < high").isEmpty():
            brackets_df = materialize(
                _narrow_brackets(values_df, brackets_df, group_col)
            )
        candidates_df = _filter_to_brackets(values_df, brackets_df, group_col)
        counts_df = aggregate(
            candidates_df, [group_col, "n_rows", "place", "pivot"], n_inside="count(*)"
        )
        pivots_df = _select_bracket_at_rank(counts_df, group_col, "pivot")
        return materialize(pivots_df.select(group_col, "n_rows", "pivot"))


def percentile_rank_sql(percent: int) -> str:
    """Return SQL for the 1-based rank of a group's percentile, using the nearest-rank method."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    return f"(n_rows * {percent:d} + 99) div 100"


def _filter_to_brackets(
    values_df: DataFrame, brackets_df: DataFrame, group_col: str
) -> DataFrame:
    return values_df.join(prepare_lookup(brackets_df), group_col).where(
        "value >= low and value <= high"
    )


def _select_bracket_at_rank(
    counts_df: DataFrame, group_col: str, order: str
) -> DataFrame:
    preceding_count_sql = (
        f"sum(n_inside) over (partition by {group_col} order by {order}) - n_inside"
    )
    return counts_df.withColumn(
        "place", F.expr(f"place - ({preceding_count_sql})")
    ).where("place >= 1 and place <= n_inside")


def _narrow_brackets(
    values_df: DataFrame, brackets_df: DataFrame, group_col: str
) -> DataFrame:
    bucket_sql = f"if(value = high, {_BUCKETS} + 1, floor((value - low) / (high - low) * {_BUCKETS}))"
    bucketed_df = _filter_to_brackets(values_df, brackets_df, group_col).selectExpr(
        "*", f"{bucket_sql} as bucket"
    )
    histogram_df = aggregate(
        bucketed_df, [group_col, "n_rows", "place", "bucket"], **_BRACKET_AGGS
    )
    return _select_bracket_at_rank(histogram_df, group_col, "bucket").drop("bucket")
