"""Queries that ingest and export raw data files."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.frames import aggregate
from flowsieve.operators.exploration import summarise_file_shapes
from flowsieve.plans.datasets import export_by_class, write_reduced_dataset
from flowsieve.plans.ingest import ingest_files, quarantine_lines
from flowsieve.queries.tables import TrafficTables
from flowsieve.session import new_output_folder
from flowsieve.sources.data_files import read_data_files
from flowsieve.sources.names import describe_fields, parse_names, read_names
from flowsieve.sources.replay import with_file_id


def schema_from_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fields declared in the names file, with their types and roles."""
    names_path = TrafficTables(spark, sf_dir).lay_out_names(
        new_output_folder(spark, "names")
    )
    return describe_fields(spark, read_names(spark, names_path))


def read_files_permissive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each non-blank line into a typed row, setting malformed fields to null."""
    output_dir = new_output_folder(spark, "files")
    names_path, data_path = TrafficTables(spark, sf_dir).lay_out_files(output_dir)
    return with_file_id(
        read_data_files(spark, data_path, read_names(spark, names_path))
    )


def ingest_connection_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the data files and return the stored table of typed, labelled rows."""
    output_dir = new_output_folder(spark, "ingest")
    names_path, data_path = TrafficTables(spark, sf_dir).lay_out_files(output_dir)
    return with_file_id(ingest_files(spark, names_path, data_path, output_dir).accepted)


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rejected line with its location and reason, so the source can be fixed."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "quarantine")
    layout = parse_names(tables.names_lines)
    return quarantine_lines(tables.read("connection_lines"), layout, output_dir)


def file_shape_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row and field counts per data file against the column count in the names file."""
    tables = TrafficTables(spark, sf_dir)
    return summarise_file_shapes(
        tables.read("connection_lines"), parse_names(tables.names_lines), "file_id"
    )


def export_class_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write connections partitioned by class, then read them back and summarise each class."""
    labelled_df = TrafficTables(spark, sf_dir).classed
    exported_df = export_by_class(labelled_df, new_output_folder(spark, "classes"))
    return aggregate(
        exported_df,
        ["class_name"],
        n_rows="count(*)",
        n_sensors="count(distinct sensor_id)",
        min_conn_id="min(conn_id)",
        max_conn_id="max(conn_id)",
    )


def reduced_data_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a 10% stratified sample as raw files and count the sampled lines per class."""
    tables = TrafficTables(spark, sf_dir)
    output_dir = new_output_folder(spark, "reduced")
    return write_reduced_dataset(
        tables.examples, parse_names(tables.names_lines), output_dir
    ).classes
