"""Derived datasets: class-partitioned exports, persisted splits and downsampled raw files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.frames import aggregate, cached, collect_at_most, materialize
from flowsieve.functions.labels import class_partition_key
from flowsieve.functions.sql import quoted
from flowsieve.layout import FeatureLayout
from flowsieve.models import MAX_CLASSES
from flowsieve.operators.labels import class_dictionary, get_class_names
from flowsieve.operators.splits import sample_each_class, split_at_random
from flowsieve.sources.data_files import (
    select_accepted_rows,
    read_lines,
    classify_lines,
    write_data_files,
)
from flowsieve.sources.names import names_lines, read_names, write_names
from flowsieve.sources.outputs import VersionedOutput, publish


def export_by_class(
    labelled_df: DataFrame, output: str, rare_share: float = 0.01
) -> DataFrame:
    """Write rows to ``<output>/classes``, partitioned by class, and return the written table.

    The few common classes are written without a shuffle. Only classes with a share below
    ``rare_share`` are rebalanced, to avoid writing one small file per task.
    """
    common_classes = get_class_names(
        class_dictionary(labelled_df).where(F.col("share") >= rare_share)
    )
    is_common = F.col("class_name").isin(common_classes)
    keyed_df = labelled_df.withColumn(
        "class_folder", class_partition_key(F.col("class_name"))
    )
    rare_df = keyed_df.where(~is_common).hint("rebalance", "class_folder")
    return publish(
        keyed_df.where(is_common).union(rare_df), f"{output}/classes", "class_folder"
    )


def read_class_partition(exported_df: DataFrame, class_name: str) -> DataFrame:
    """Read one class from a class-partitioned export, pruning all other partitions."""
    class_literal = F.lit(class_name)
    partition_df = exported_df.where(
        F.col("class_folder") == class_partition_key(class_literal)
    )
    return partition_df.where(F.col("class_name") == class_literal)


def write_random_splits(
    df: DataFrame, output: str, test_share: float = 0.1, validation_share: float = 0.1
) -> DataFrame:
    """Write rows to ``<output>/splits``, partitioned into training, validation and test sets."""
    return publish(
        split_at_random(df, test_share, validation_share), f"{output}/splits", "split"
    )


class ReducedDataset(NamedTuple):
    """Paths of a downsampled dataset, with ``n_rows`` and ``n_kept`` for each class."""

    names_path: str
    data_path: str
    classes: DataFrame


def _compute_class_fingerprints(
    df: DataFrame, layout: FeatureLayout, **extra_aggs: str
) -> DataFrame:
    numeric_cols_sql = ", ".join(["0", *map(quoted, layout.numeric)])
    checksum_sql = f"sum(cast(xxhash64({numeric_cols_sql}) as decimal(28)))"
    fingerprints_df = aggregate(
        df, ["class_name"], **extra_aggs, n_kept="count(*)", checksum=checksum_sql
    )
    return materialize(fingerprints_df)


def write_reduced_dataset(
    examples_df: DataFrame, layout: FeatureLayout, output: str, percent: int = 10
) -> ReducedDataset:
    """Write ``percent`` of each class to ``<output>/reduced`` in the training input format.

    The files replace the previous version only after they have been read back and validated
    against the sample's per-class row counts and numeric checksums.
    """
    spark = examples_df.sparkSession
    versioned_output = VersionedOutput(spark, f"{output}/reduced")
    with versioned_output.next_version(percent=percent) as version:
        version_dir = versioned_output.path_of(version)
        names_path = f"{version_dir}/names.txt"
        data_path = f"{version_dir}/data"
        with cached(sample_each_class(examples_df, percent)) as sample_df:
            expected_df = _compute_class_fingerprints(
                sample_df, layout, n_rows="max(n_class)"
            )
            version.notes["n_line_breaks_replaced"] = write_data_files(
                sample_df, layout, data_path
            )
        class_rows = collect_at_most(expected_df, MAX_CLASSES, "classes")
        write_names(
            spark,
            names_path,
            names_lines(layout, sorted(row.class_name for row in class_rows)),
        )

        lines_df = classify_lines(
            read_lines(spark, data_path), read_names(spark, names_path)
        )
        actual_df = _compute_class_fingerprints(select_accepted_rows(lines_df), layout)
        if mismatch := expected_df.join(actual_df, actual_df.columns, "anti").first():
            raise InputError(
                f"Class {mismatch.class_name!r} does not read back from {data_path}"
            )
    return ReducedDataset(names_path, data_path, expected_df.drop("checksum"))
