"""Read and write headerless CSV files of labelled connections, using the names file's schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.fields import (
    BAD_NUMBER,
    MISSING_NUMBER,
    validate_fields,
    is_simple_line,
    blank_invalid_fields,
    split_fields,
)
from flowsieve.functions.labels import parse_class_name
from flowsieve.functions.sql import inline_without_pushdown, quoted, string_array
from flowsieve.layout import LABEL, LINE_COLUMNS, FeatureLayout
from flowsieve.sources import storage
from flowsieve.sources.feeds import with_batch_limit

_LINE_COLUMNS = ("_metadata.file_path as source_file", "value as line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder tree or glob as one ``source_file``, ``line_text`` row per line."""
    storage.require_path(spark, path, "the data files")
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Streaming version of :func:`read_lines`. ``options`` are passed to Spark's file source."""
    storage.require_path(spark, folder, "the folder of data files")
    reader = spark.readStream.options(**with_batch_limit(options))
    return reader.text(folder, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def _validate_lines(lines_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Drop blank lines, then add validation columns and the sanitised line as ``_readable``."""
    numeric_mask = [name in layout.numeric for name in layout.names]
    n_expected = len(layout.names) + 1
    has_bad_number = f"array_contains(_faults, '{BAD_NUMBER}')"
    reason_expr = f"""
        case when n_fields < {n_expected} then 'too_few_fields'
             when n_fields > {n_expected} then 'too_many_fields'
             when {has_bad_number} then '{BAD_NUMBER}'
             when array_contains(_faults, '{MISSING_NUMBER}') then '{MISSING_NUMBER}'
             when btrim(get(_fields, {n_expected - 1}), '.') = '' then 'no_class'
        end"""
    validation_expr = f"""struct(
        n_fields,
        (n_fields != {n_expected} or {has_bad_number}) is true as is_damaged,
        reason,
        get({string_array(layout.names)}, int(array_position(_faults, reason)) - 1) as feature,
        coalesce({blank_invalid_fields("_fields", "_faults")}, line_text) as _readable)"""
    fields_expr = f"if({is_simple_line('line_text', numeric_mask)}, null, {split_fields('line_text')})"
    return (
        lines_df.where("ltrim(line_text) != ''")
        .selectExpr("*", f"{fields_expr} as _fields")
        .selectExpr(
            "*",
            f"coalesce(array_size(_fields), {n_expected}) as n_fields",
            f"{validate_fields('_fields', numeric_mask)} as _faults",
        )
        .selectExpr("*", f"{reason_expr} as reason")
        .selectExpr(
            *map(quoted, lines_df.columns), inline_without_pushdown(validation_expr)
        )
    )


def parse_lines(lines_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Parse ``line_text`` in a batch or streaming DataFrame, keeping every non-blank line.

    Adds the feature and label columns (null where a field is missing, empty or malformed), plus:

    * ``n_fields``: the number of fields in the line;
    * ``is_damaged``: whether the field count is wrong or a numeric field is malformed;
    * ``reason``: why the line is rejected for training, or null if it is valid;
    * ``feature``: the first numeric feature to which that reason applies.
    """
    parsed_col = F.from_csv("_readable", layout.file_schema().toDDL(), {"escape": '"'})
    parsed_df = _validate_lines(lines_df, layout).withColumn("_typed", parsed_col)
    return parsed_df.selectExpr(
        "* except (_readable, _typed)", inline_without_pushdown("_typed")
    )


def get_lineage_columns(lines_df: DataFrame) -> list[str]:
    """Return the quoted names of the lineage columns: all columns except ``line_text``."""
    return [quoted(name) for name in lines_df.columns if name != "line_text"]


def read_data_files(
    spark: SparkSession, path: str, layout: FeatureLayout, strict: bool = False
) -> DataFrame:
    """Read one typed row per non-blank line, with ``is_damaged`` and nulls for unparseable fields.

    With ``strict``, any action on the result fails on a malformed line, giving its file and text.
    """
    lines_df = read_lines(spark, path)
    parsed_df = parse_lines(lines_df, layout)
    if strict:
        message_expr = (
            "concat('Damaged line (', reason, ') in ', source_file, ': ', line_text)"
        )
        parsed_df = parsed_df.where(
            f"assert_true(not is_damaged, {message_expr}) is null"
        )
    return parsed_df.selectExpr(
        "source_file", *map(quoted, layout.names), LABEL, "is_damaged"
    )


def classify_lines(lines_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Tag non-blank lines with an ``outcome`` so valid and invalid rows can be written in one pass.

    ``accepted`` rows keep their features and ``class_name``; ``rejected`` rows keep their raw text.
    """
    return (
        parse_lines(lines_df, layout)
        .withColumn("class_name", parse_class_name())
        .selectExpr(
            *get_lineage_columns(lines_df),
            *map(quoted, layout.names),
            "class_name",
            "if(reason is null, null, line_text) as line_text",
            "n_fields",
            "reason",
            "feature",
            "if(reason is null, 'accepted', 'rejected') as outcome",
        )
    )


def select_accepted_rows(classified_df: DataFrame) -> DataFrame:
    """Return the accepted rows, typed and labelled, from the output of :func:`classify_lines`."""
    return classified_df.where("outcome = 'accepted'").drop(*LINE_COLUMNS)


def get_rejected_rows(classified_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return the rows to quarantine from :func:`classify_lines`, with lineage, text and reason."""
    return classified_df.where("outcome = 'rejected'").drop(
        *layout.names, "class_name", "outcome"
    )


def write_data_files(df: DataFrame, layout: FeatureLayout, folder: str) -> int:
    """Write rows with a ``class_name`` to a new folder as data files, one line per row.

    The format does not support line breaks inside fields, so they are replaced with spaces. Returns
    the number of rows affected by this replacement.
    """

    def build_field_expr(name: str) -> str:
        column = quoted(name)
        return (
            column if name in layout.numeric else rf"translate({column}, '\r\n', '  ')"
        )

    df.selectExpr(
        *map(build_field_expr, layout.names),
        f"concat({build_field_expr('class_name')}, '.')",
    ).write.csv(
        folder,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    string_cols = ", ".join(map(quoted, [*layout.categorical, "class_name"]))
    return df.where(rf"concat_ws('', {string_cols}) rlike '[\r\n]'").count()
