"""Feature preprocessing: category indexing, missing value handling and scaling."""

import math
from collections import Counter
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.frames import aggregate, collect_at_most, materialize, create_local_df
from flowsieve.functions.blocks import ONE_HOT_INDICES_COL, NO_INDEX
from flowsieve.functions.sql import (
    array_of,
    double_literal,
    is_finite,
    quoted,
    string_array,
)
from flowsieve.layout import FeatureLayout
from flowsieve.models import MAX_SLOTS, Preprocessing, Slot
from flowsieve.operators.points import Points
from flowsieve.operators.ranks import with_running_totals


class SlotStatistics(NamedTuple):
    """The mean and sample standard deviation of one unscaled vector entry."""

    feature: str
    category: str | None
    mean_value: float
    std_dev: float


def count_categories(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute ``n_rows`` per ``feature`` and non-null ``category`` in a single pass."""
    categories_expr = array_of(map(quoted, layout.categorical), "string")
    return (
        rows.selectExpr(f"posexplode({categories_expr}) as (place, category)")
        .where("category is not null")
        .groupBy("place", "category")
        .agg(F.expr("count(*) as n_rows"))
        .selectExpr(
            f"{string_array(layout.categorical)}[place] as feature",
            "category",
            "n_rows",
        )
    )


def index_categories(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Index each feature's categories from 0 by descending count, breaking ties by code point."""
    order = [F.desc("n_rows"), F.asc("category")]
    ranked_df = with_running_totals(
        count_categories(rows, layout), ["feature"], order, {"values": "1"}
    )
    return ranked_df.selectExpr(
        "feature", "category", "n_rows", "int(values_so_far - 1) as category_index"
    )


def _collect_sorted_categories(
    category_counts: Iterable[Row], layout: FeatureLayout
) -> list[Row]:
    """Return non-null categories sorted by feature position, descending count and code point."""
    positions = {name: i for i, name in enumerate(layout.categorical)}
    categories = [row for row in category_counts if row.category is not None]
    return sorted(
        categories, key=lambda row: (positions[row.feature], -row.n_rows, row.category)
    )


def fit_one_hot(rows: DataFrame, layout: FeatureLayout) -> Preprocessing:
    """Fit only the unscaled one-hot slots, ordered as in :func:`index_categories`."""
    category_counts = collect_at_most(
        count_categories(rows, layout), MAX_SLOTS, "categories"
    )
    categories = _collect_sorted_categories(category_counts, layout)
    return Preprocessing(
        tuple(Slot(row.feature, row.category, 1.0) for row in categories)
    )


def _summarise_nonzeros(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute the count, mean and variance of non-zero entries per numeric feature and category.

    An extra entry, with a constant value of 1 and a null ``feature``, gives the total row count.
    """
    numeric_exprs = [f"double({quoted(name)})" for name in layout.numeric]
    values_expr = array_of(
        numeric_exprs + ["1D"] * (len(layout.categorical) + 1), "double"
    )
    categories_expr = array_of(map(quoted, layout.categorical), "string")
    nonzero_df = (
        rows.selectExpr(f"{values_expr} as entries", f"{categories_expr} as categories")
        .selectExpr("categories", "posexplode(entries) as (place, value)")
        .where("value != 0")
        .selectExpr(
            "place",
            f"get(categories, place - {len(numeric_exprs)}) as category",
            "value",
        )
    )
    summary_df = aggregate(
        nonzero_df,
        ["place", "category"],
        n_rows="count(*)",
        mean_value="avg(value)",
        variance="if(min(value) < max(value), var_pop(value), 0)",
    )
    features_expr = string_array(layout.numeric + layout.categorical)
    return summary_df.selectExpr("*", f"get({features_expr}, place) as feature")


def _adjust_statistics_for_zeros(nonzero_stats: Row, n_rows: int) -> SlotStatistics:
    density = nonzero_stats.n_rows / n_rows
    n_zeros = n_rows - nonzero_stats.n_rows
    sum_sq_dev = (
        nonzero_stats.n_rows * nonzero_stats.variance
        + density * n_zeros * nonzero_stats.mean_value**2
    )
    std_dev = math.sqrt(sum_sq_dev / max(n_rows - 1, 1))
    return SlotStatistics(
        nonzero_stats.feature,
        nonzero_stats.category,
        density * nonzero_stats.mean_value,
        std_dev,
    )


def compute_slot_statistics(
    rows: DataFrame, layout: FeatureLayout
) -> list[SlotStatistics]:
    """Compute per-slot statistics from complete rows in a single pass.

    Numeric features come first, then each feature's categories by descending count. The vectors
    are sparse, and the zeros' contribution to a slot's variance follows from their count, so only
    non-zero entries are aggregated.
    """
    return _compute_statistics_and_count(rows, layout)[0]


def _compute_statistics_and_count(
    rows: DataFrame, layout: FeatureLayout
) -> tuple[list[SlotStatistics], int]:
    summaries = collect_at_most(_summarise_nonzeros(rows, layout), MAX_SLOTS, "slots")
    if not summaries:
        raise InputError("There are no usable rows to fit the preprocessing on.")
    (n_rows,) = (row.n_rows for row in summaries if row.feature is None)
    numeric_stats = {
        name: SlotStatistics(name, None, 0.0, 0.0) for name in layout.numeric
    }
    for row in summaries:
        if row.feature in numeric_stats:
            numeric_stats[row.feature] = _adjust_statistics_for_zeros(row, n_rows)
    categorical_stats = [
        _adjust_statistics_for_zeros(row, n_rows)
        for row in _collect_sorted_categories(summaries, layout)
    ]
    return [*numeric_stats.values(), *categorical_stats], n_rows


def slot_moments(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute the same statistics as :func:`compute_slot_statistics`, as a DataFrame.

    Supports any number of categories, as well as empty input.
    """
    summary_df = materialize(_summarise_nonzeros(rows, layout))
    n = summary_df.where("feature is null").agg(F.sum("n_rows")).first()[0] or 1
    sum_sq_dev = (
        f"n_rows * variance + n_rows / {n}L * ({n}L - n_rows) * mean_value * mean_value"
    )
    observed_df = summary_df.where(
        f"category is not null or place < {len(layout.numeric)}"
    ).selectExpr(
        "feature",
        "category",
        f"n_rows / {n}L * mean_value as mean_value",
        f"sqrt(({sum_sq_dev}) / {max(n - 1, 1)}L) as std_dev",
    )
    schema = "feature string, category string, mean_value double, std_dev double"
    defaults_df = create_local_df(
        rows.sparkSession, [(name, None, 0, 0) for name in layout.numeric], schema
    )
    sum_exprs = {name: f"sum({name})" for name in ("mean_value", "std_dev")}
    return aggregate(
        observed_df.union(defaults_df), ["feature", "category"], **sum_exprs
    )


def build_preprocessing(statistics: list[SlotStatistics]) -> Preprocessing:
    """Build the preprocessing that scales each slot to unit standard deviation."""
    return Preprocessing(
        tuple(Slot(s.feature, s.category, s.std_dev) for s in statistics)
    )


def fit_preprocessing(rows: DataFrame, layout: FeatureLayout) -> Preprocessing:
    """Fit one-hot encoding and scaling on complete rows."""
    return build_preprocessing(compute_slot_statistics(rows, layout))


def fit_and_count(rows: DataFrame, layout: FeatureLayout) -> tuple[Preprocessing, int]:
    """Return the result of :func:`fit_preprocessing` and the row count from the same pass."""
    statistics, n_rows = _compute_statistics_and_count(rows, layout)
    return build_preprocessing(statistics), n_rows


def build_slots_table(spark: SparkSession, preprocessing: Preprocessing) -> DataFrame:
    """Build a table mapping each ``slot`` to its ``feature`` and ``category``."""
    rows = [
        (i, slot.feature, slot.category) for i, slot in enumerate(preprocessing.slots)
    ]
    return create_local_df(spark, rows, "slot bigint, feature string, category string")


def describe_scaling(
    spark: SparkSession, statistics: list[SlotStatistics]
) -> DataFrame:
    """Return one row per slot with its statistics and scale factor."""
    rows = [
        (i, *s, 1 / s.std_dev if s.std_dev else 0.0) for i, s in enumerate(statistics)
    ]
    schema = (
        "slot bigint, feature string, category string, "
        "mean_value double, std_dev double, scale_factor double"
    )
    return create_local_df(spark, rows, schema)


def one_hot_encode(points: Points, layout: FeatureLayout) -> DataFrame:
    """Return each row's category ``indices`` and its active ``hot_slots`` out of ``n_slots``.

    Null and unseen values get their feature's cardinality as their index and set no indicator.
    """
    slot_counts = Counter(slot.feature for slot in points.preprocessing.slots)
    n_numeric = offset = len(points.layout.numeric)
    index_exprs = []
    for feature in layout.categorical:
        if slot_counts[feature]:
            slot = f"{ONE_HOT_INDICES_COL}[{points.layout.categorical.index(feature)}]"
            index_exprs.append(
                f"if({slot} = {NO_INDEX}, {slot_counts[feature]}, {slot} - {offset})"
            )
        else:
            index_exprs.append("0")
        offset += slot_counts[feature]
    return points.frame.selectExpr(
        *map(quoted, points.carried),
        f"{array_of(index_exprs, 'int')} as indices",
        f"transform(array_remove({ONE_HOT_INDICES_COL}, {NO_INDEX}), slot -> slot - {n_numeric}) as hot_slots",
        f"{offset - n_numeric} as n_slots",
    )


def handle_missing_numbers(
    rows: DataFrame, layout: FeatureLayout, policy: Literal["stop", "drop", "fill"]
) -> DataFrame:
    """Ensure all numeric features are finite and add ``n_filled``, each row's imputed value count.

    ``stop`` fails the job on any null, NaN or infinite value, ``drop`` filters out such rows, and
    ``fill`` imputes the mean of the feature's finite values, or 0 if it has none.
    """
    if policy == "fill":
        return _impute_means(rows, layout)
    if policy == "drop":
        condition = layout.is_complete()
    elif policy == "stop":
        message = F.concat(
            F.lit("A number is null, NaN or infinite in "), F.to_json(F.struct("*"))
        )
        condition = F.assert_true(layout.is_complete(), message).isNull()
    else:
        raise ValueError(
            f"The policy must be 'stop', 'drop' or 'fill', not {policy!r}."
        )
    return rows.where(condition).withColumn("n_filled", F.lit(0))


def _impute_means(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    numeric_cols = [quoted(name) for name in layout.numeric]
    means = dict(
        rows.selectExpr(
            f"posexplode({array_of(numeric_cols, 'double')}) as (place, value)"
        )
        .where(is_finite("value"))
        .groupBy("place")
        .avg("value")
        .collect()
    )
    impute_exprs = {
        name: f"if({is_finite(name)}, {name}, {double_literal(means.get(i, 0))}) as {name}"
        for i, name in enumerate(numeric_cols)
    }
    missing_expr = f"filter({array_of(numeric_cols, 'double')}, value -> ({is_finite('value')}) is not true)"
    n_filled = F.when(layout.is_complete(), 0).otherwise(F.size(F.expr(missing_expr)))
    columns = [impute_exprs.get(name, name) for name in map(quoted, rows.columns)]
    return rows.withColumn("n_filled", n_filled).selectExpr(*columns, "n_filled")
