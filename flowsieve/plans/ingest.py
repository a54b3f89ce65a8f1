"""Ingest raw files into a typed table and quarantine invalid lines."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowsieve.frames import estimate_num_partitions
from flowsieve.functions.sql import quoted
from flowsieve.layout import FeatureLayout
from flowsieve.operators.splits import split_by_hash, with_stable_ids
from flowsieve.sources.data_files import (
    select_accepted_rows,
    read_lines,
    get_rejected_rows,
    classify_lines,
)
from flowsieve.sources.names import read_names
from flowsieve.sources.outputs import publish

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The feature layout and the accepted and rejected rows of an ingestion run."""

    layout: FeatureLayout
    accepted: DataFrame
    rejected: DataFrame


def ingest_files(
    spark: SparkSession, names_path: str, data_path: str, output: str
) -> IngestResult:
    """Parse the data files once into ``<output>/lines``, replacing any previous run.

    The typed table and the quarantine are its ``accepted`` and ``rejected`` partitions, so they
    are updated atomically and every non-blank line is in exactly one of them.
    """
    layout = read_names(spark, names_path)
    lines_df = classify_lines(read_lines(spark, data_path), layout)
    published_df = publish(lines_df, f"{output}/lines", partition_by="outcome")
    return IngestResult(
        layout,
        select_accepted_rows(published_df),
        get_rejected_rows(published_df, layout),
    )


def quarantine_lines(
    lines_df: DataFrame, layout: FeatureLayout, output: str
) -> DataFrame:
    """Write only the rejected lines, with their source and reason, to ``<output>/quarantine``."""
    return publish(
        get_rejected_rows(classify_lines(lines_df, layout), layout),
        f"{output}/quarantine",
    )


def load_examples(
    spark: SparkSession, names_path: str, data_path: str, output: str
) -> tuple[FeatureLayout, DataFrame]:
    """Ingest data files and write the accepted rows with their ``split`` to ``<output>/examples``.

    The split depends only on the content of the lines, so it is identical for training and
    evaluation. The number of rejected lines is recorded in the table's metadata.
    """
    layout, accepted_df, rejected_df = ingest_files(
        spark, names_path, data_path, output
    )
    n_rejected = rejected_df.count()
    log.info("Rejected %d lines of %s; see %s/lines", n_rejected, data_path, output)
    content_df = accepted_df.selectExpr(*map(quoted, layout.names), "class_name")
    examples_df = split_by_hash(
        with_stable_ids(content_df, estimate_num_partitions(accepted_df))
    )
    return layout, publish(examples_df, f"{output}/examples", n_rejected=n_rejected)
