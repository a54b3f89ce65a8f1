"""Exploratory profiling of files, features and classes before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, create_local_df
from flowsieve.functions.fields import split_fields
from flowsieve.functions.labels import has_class
from flowsieve.functions.sql import array_of, is_finite, quoted, string_array
from flowsieve.layout import FeatureLayout

# 2^15 HyperLogLog registers give a standard error of 0.6% using at most 32 kB per class.
_SKETCH_BITS = 15


def table_shape(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return a one-row summary of a labelled table's size and its usable training row count."""
    flags_df = df.select(
        has_class().alias("has_class"), layout.is_complete().alias("is_complete")
    )
    return aggregate(
        flags_df,
        [],
        n_rows="count(*)",
        n_columns=f"{len(df.columns)}",
        n_features=f"{len(layout.names)}",
        n_classed="count_if(has_class)",
        n_complete="count_if(is_complete)",
        n_usable="count_if(has_class and is_complete)",
    )


def summarise_file_shapes(
    lines_df: DataFrame, layout: FeatureLayout, file_col: str = "source_file"
) -> DataFrame:
    """Summarise each file's line and field counts against the expected number of columns."""
    expected_fields = len(layout.names) + 1
    n_fields_expr = f"if(ltrim(line_text) = '', null, size({split_fields('line_text')})) as n_fields"
    return aggregate(
        lines_df.selectExpr(file_col, n_fields_expr),
        [file_col],
        n_lines="count(*)",
        n_blank="count_if(n_fields is null)",
        n_rows="count(n_fields)",
        n_columns=f"{expected_fields}",
        n_full=f"count_if(n_fields = {expected_fields})",
        min_fields="min(n_fields)",
        max_fields="max(n_fields)",
    )


def _unpivot_features(
    df: DataFrame, feature_names: tuple[str, ...], data_type: str, *key_cols: str
) -> DataFrame:
    values_expr = array_of(map(quoted, feature_names), data_type)
    return df.selectExpr(*key_cols, f"posexplode({values_expr}) as (place, value)")


def _numbers(df: DataFrame, layout: FeatureLayout, *key_cols: str) -> DataFrame:
    unpivoted_df = _unpivot_features(df, layout.numeric, "double", *key_cols)
    return unpivoted_df.selectExpr(
        "*", f"if({is_finite('value')}, double(value), null) as finite"
    )


def _with_feature_names(df: DataFrame, feature_names: tuple[str, ...]) -> DataFrame:
    return df.withColumn(
        "place", F.expr(f"{string_array(feature_names)}[place]")
    ).withColumnRenamed("place", "feature")


def profile_feature_quality(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Profile each feature for data quality issues that break vector assembly, scaling or LDA.

    Each column is read once.
    """
    numeric_stats = aggregate(
        _numbers(df, layout),
        ["place"],
        n_rows="count(*)",
        n_null="count(*) - count(value)",
        n_not_finite="count(value) - count(finite)",
        n_negative="count_if(finite < 0)",
        min_value="min(finite)",
        max_value="max(finite)",
    )
    categories_df = _unpivot_features(df, layout.categorical, "string")
    categorical_stats = aggregate(
        aggregate(categories_df, ["place", "value"], n="count(*)"),
        ["place"],
        n_rows="sum(n)",
        n_null="sum(if(value is null, n, 0))",
        n_categories="count(value)",
    )
    stats_df = _with_feature_names(numeric_stats, layout.numeric).unionByName(
        _with_feature_names(categorical_stats, layout.categorical),
        allowMissingColumns=True,
    )
    roles = [(name, "numeric") for name in layout.numeric]
    roles += [(name, "categorical") for name in layout.categorical]
    features_df = create_local_df(
        df.sparkSession, roles, "feature string, field_role string"
    )
    count_cols = ["n_rows", "n_null", "n_not_finite", "n_negative"]
    return features_df.join(stats_df, "feature", "left").selectExpr(
        "feature",
        "field_role",
        *(f"coalesce({name}, 0) as {name}" for name in count_cols),
        "min_value",
        "max_value",
        "if(field_role = 'numeric', null, coalesce(n_categories, 0)) as n_categories",
        "not coalesce(min_value < max_value, n_categories > 1, false) as is_constant",
    )


def compute_class_statistics(
    labelled_df: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric feature per class.

    Only finite values are included.
    """
    stats_df = aggregate(
        _numbers(labelled_df, layout, "class_name"),
        ["class_name", "place"],
        n_values="count(finite)",
        mean_value="avg(finite)",
        std_dev="if(count(finite) > 1 and min(finite) = max(finite), 0, stddev_samp(finite))",
        min_value="min(finite)",
        max_value="max(finite)",
    )
    return _with_feature_names(stats_df, layout.numeric)


def estimate_distinct_patterns(
    labelled_df: DataFrame, layout: FeatureLayout
) -> DataFrame:
    """Estimate the number of distinct feature rows in each class with a HyperLogLog sketch."""
    patterns_df = labelled_df.select(
        "class_name", layout.pattern_hash().alias("pattern")
    )
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(pattern, {_SKETCH_BITS}))"
    return aggregate(
        patterns_df,
        ["class_name"],
        n_rows="count(*)",
        n_patterns=f"least({estimate_expr}, count(*))",
    )


def count_label_conflicts(labelled_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Count the rows in each class whose exact feature values also occur in another class.

    Identical features get identical predictions, so even an optimal model misclassifies the
    ``n_outvoted`` rows that are not in the majority class for their feature values.
    """
    patterns_df = labelled_df.select(
        "class_name", layout.pattern_key().alias("pattern")
    )
    ranked_df = aggregate(
        patterns_df, ["pattern", "class_name"], n_rows="count(*)"
    ).selectExpr(
        "*",
        "count(*) over (partition by pattern) as n_classes",
        "row_number() over (partition by pattern order by n_rows desc, class_name) as rank_no",
    )
    return aggregate(
        ranked_df,
        ["class_name"],
        n_rows="sum(n_rows)",
        n_contested="sum(if(n_classes > 1, n_rows, 0))",
        n_outvoted="sum(if(rank_no > 1, n_rows, 0))",
    )
