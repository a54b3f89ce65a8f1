"""Read and write the names file: a header listing classes, then a ``name: kind.`` line per feature."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsieve.errors import InputError
from flowsieve.frames import create_local_df
from flowsieve.layout import LABEL, LINE_COLUMNS, RECORD_COLUMNS, FeatureLayout
from flowsieve.sources import storage

# Type keywords: numeric features are "continuous"; all others are written as "symbolic".
NUMERIC_KIND = "continuous"
CATEGORICAL_KIND = "symbolic"


def parse_names(lines: Sequence[str]) -> FeatureLayout:
    """Parse names file lines into a layout, ignoring extra spaces, tabs, dots and empty lines."""
    feature_kinds: dict[str, str] = {}
    disallowed_names = {"", *RECORD_COLUMNS, *LINE_COLUMNS}
    for line in lines[1:]:
        name, colon, rest = line.partition(":")
        if not colon:
            continue
        name = name.strip(" \t")
        if name.lower() in disallowed_names:
            raise InputError(
                f"The names file has an empty, reserved or repeated name: {line!r}"
            )
        disallowed_names.add(name.lower())
        feature_kinds[name] = rest.partition(":")[0].strip(" \t.")
    if not feature_kinds:
        raise InputError(
            "The names file describes no feature; expected lines like 'name: kind.'"
        )
    numeric_features = tuple(
        name for name, kind in feature_kinds.items() if kind == NUMERIC_KIND
    )
    return FeatureLayout(tuple(feature_kinds), numeric_features)


def read_names(spark: SparkSession, path: str) -> FeatureLayout:
    """Read the feature layout of the data files from the names file at ``path``."""
    storage.require_path(spark, path, "the names file")
    lines = storage.read_bytes(spark, path).splitlines()
    return parse_names([line.decode(errors="replace") for line in lines])


def names_lines(layout: FeatureLayout, classes: Iterable[str]) -> list[str]:
    """Format ``classes`` and ``layout`` as the lines of a names file."""
    feature_lines = [
        f"{name}: {NUMERIC_KIND if name in layout.numeric else CATEGORICAL_KIND}."
        for name in layout.names
    ]
    return [",".join(classes) + ".", *feature_lines]


def write_names(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a new names file."""
    storage.create_file(spark, path, "".join(f"{line}\n" for line in lines).encode())


def describe_fields(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """Return one row per data file field, with its position in the line and within its role."""
    role_counts: Counter[str] = Counter()
    rows = []
    for field_no, field in enumerate(layout.file_schema()):
        if field.name == LABEL:
            role = "label"
        else:
            role = "numeric" if field.name in layout.numeric else "categorical"
        rows.append(
            (
                field_no,
                field.name,
                field.dataType.simpleString(),
                role,
                role_counts[role],
            )
        )
        role_counts[role] += 1
    schema = "field_no int, field_name string, data_type string, field_role string, role_no int"
    return create_local_df(spark, rows, schema)
