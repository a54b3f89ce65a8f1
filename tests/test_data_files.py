"""Tests for names file and data file I/O. All lines, including malformed ones, are synthetic."""

import csv
import gzip
import math
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from flowsieve.errors import InputError
from flowsieve.frames import create_local_df
from flowsieve.layout import FeatureLayout
from flowsieve.plans.datasets import (
    export_by_class,
    read_class_partition,
    write_reduced_dataset,
)
from flowsieve.plans.ingest import ingest_files, load_examples
from flowsieve.sources.data_files import parse_lines, read_data_files
from flowsieve.sources.names import parse_names, read_names
from flowsieve.sources.outputs import VersionedOutput
from tests.comparing import collect_sorted
from tests.small_data import FEATURES_SCHEMA, LAYOUT, write_lines, write_names_file

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        ".",
        "..",
        "a.",
        "#",
        "é",
        "\\",
        "null",
        "a b",
        '"a,b"',
        '"say ""hi"""',
        '""',
    ],
    *["+5", " 5 ", "\t5", "-1", "5.", ".5", "5.2E9", "1e-400", '"7"', "007", "9" * 300],
    *[
        "?",
        "12kb",
        "5d",
        "1f",
        "0x1p3",
        "NaN",
        "Inf",
        "-Infinity",
        "1e999",
        "1e",
        "1 2",
        "9" * 400,
    ],
]


def reference_parse_line(line: str) -> tuple:
    fields = next(csv.reader([line]))
    raw_values = dict(zip([*LAYOUT.names, "label"], fields + [""] * 5))
    values = {name: text or None for name, text in raw_values.items()}
    errors = {}
    for name in LAYOUT.numeric:
        is_valid = DECIMAL_PATTERN.fullmatch(raw_values[name]) and math.isfinite(
            float(raw_values[name])
        )
        values[name] = float(raw_values[name]) if is_valid else None
        if not is_valid:
            errors.setdefault(
                "bad_number" if raw_values[name] else "missing_number", name
            )
    if len(fields) != 5:
        reason = "too_few_fields" if len(fields) < 5 else "too_many_fields"
    else:
        reason = min(
            errors, default=None if raw_values["label"].strip(".") else "no_class"
        )
    is_malformed = len(fields) != 5 or "bad_number" in errors
    return *values.values(), len(fields), is_malformed, reason, errors.get(reason)


def test_parse_lines_matches_reference_parser(spark):
    rng = random.Random(1)
    lines = [
        ",".join(
            rng.choice(rng.choice([EDGE_CASE_FIELDS, ["1"], ["0.25"]]))
            for _ in range(n_fields)
        )
        for n_fields in rng.choices([1, 4, 5, 5, 5, 5, 6, 11], k=5_000)
    ]
    parsed_df = parse_lines(
        create_local_df(spark, enumerate(lines), "no int, line_text string"), LAYOUT
    )
    columns = [
        "no",
        *LAYOUT.names,
        "label",
        "n_fields",
        "is_damaged",
        "reason",
        "feature",
    ]

    expected = [
        (i, *reference_parse_line(line))
        for i, line in enumerate(lines)
        if line.strip(" ")
    ]
    assert collect_sorted(parsed_df, *columns) == expected


def test_parse_names_tolerates_irregular_formatting():
    lines = [
        "a: continuous.",
        "",
        " sent\t: continuous. ",
        "service: web,mail.",
        "no colon",
    ]
    lines += ["failures:\t.continuous..: note", "peers:continuous", "mode: Continuous."]

    assert parse_names(lines) == FeatureLayout((*LAYOUT.names, "mode"), LAYOUT.numeric)


@pytest.mark.parametrize(
    "features",
    [[], [": continuous."], ["label: symbolic."], ["Split: x"], ["a: x", "A: y"]],
)
def test_parse_names_rejects_invalid_feature_names(features):
    with pytest.raises(InputError, match="names file"):
        parse_names(["normal.", *features])


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="the names file.*absent.txt"):
        read_names(spark, f"{tmp_path}/absent.txt")
    with pytest.raises(InputError, match="the data files.*absent"):
        ingest_files(
            spark, write_names_file(tmp_path), f"{tmp_path}/absent", f"{tmp_path}/out"
        )


def test_reads_file_directory_or_glob(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["1,web,0,0,normal."])
    write_lines(tmp_path / "later" / "b.csv", ["2,web,0,0,normal.\r"])
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"3,web,0,0,normal."))

    def read_sent_values(path: str) -> list[float]:
        rows = collect_sorted(
            read_data_files(spark, f"{tmp_path}/{path}", LAYOUT), "sent", "label"
        )
        assert {label for _, label in rows} == {"normal."}
        return [sent for sent, _ in rows]

    assert (
        read_sent_values("a.csv"),
        read_sent_values(""),
        read_sent_values("*.csv*"),
    ) == ([1], [1, 2, 3], [1, 3])


def test_strict_mode_fails_on_malformed_line(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", ["1,web,0,0,normal.", "12kb,web,0,0,normal."]
    )

    with pytest.raises(SparkRuntimeException, match=r"bad_number.*a\.csv: 12kb,web"):
        read_data_files(spark, path, LAYOUT, strict=True).count()


def test_feature_names_support_special_characters(spark, tmp_path):
    names_path = write_lines(
        tmp_path / "names", ["x.", "bytes.out: continuous.", "a `b` c: symbolic."]
    )
    data_path = write_lines(tmp_path / "data", ["1,web,normal."])
    _, examples_df = load_examples(spark, names_path, data_path, f"{tmp_path}/out")

    assert collect_sorted(examples_df.drop("conn_id", "split")) == [
        (1.0, "web", "normal")
    ]


def test_ingest_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    lines = ["1,web,0,0,normal.", "1,web,0,0,normal.", "  ", "1,web", "1,web,0,0,."]
    paths = (
        write_names_file(tmp_path),
        write_lines(tmp_path / "a.csv", lines),
        f"{tmp_path}/out",
    )
    ingest_files(spark, *paths)
    _, accepted_df, rejected_df = ingest_files(spark, *paths)

    assert collect_sorted(accepted_df, "sent", "class_name") == [(1, "normal")] * 2
    assert collect_sorted(rejected_df, "line_text", "reason") == [
        ("1,web", "too_few_fields"),
        ("1,web,0,0,.", "no_class"),
    ]
    assert rejected_df.first().source_file.endswith("/a.csv")


def test_train_test_split_is_independent_of_file_layout(spark, tmp_path):
    lines = (
        [f"{i},web,0,0,normal." for i in range(300)]
        + ["9,echo,0,0,flood."] * 2_500
        + ["?"]
    )
    write_lines(tmp_path / "one" / "all.csv", lines)
    for part in range(3):
        write_lines(tmp_path / "three" / f"{part}.csv", lines[::-1][part::3])
    names_path = write_names_file(tmp_path)
    output_dir = f"{tmp_path}/out"
    single_file_rows, multi_file_rows = (
        collect_sorted(
            load_examples(spark, names_path, f"{tmp_path}/{folder}", output_dir)[1]
        )
        for folder in ("one", "three")
    )

    assert single_file_rows == multi_file_rows
    assert len({row[0] for row in single_file_rows}) == 2_800
    assert 200 < sum(row[-2:] == ("flood", "test") for row in single_file_rows) < 300
    assert VersionedOutput(spark, f"{output_dir}/examples").note("n_rejected") == 1


def test_export_partitions_by_arbitrary_class_names(spark, tmp_path):
    names = ["normal", "Normal", "normal ", "o'x", "a/b", "é", "%41", "007", "x" * 500]
    labelled_df = create_local_df(
        spark, enumerate(names), "conn_id bigint, class_name string"
    )
    export_by_class(
        labelled_df.selectExpr("conn_id", "'older' as class_name"), str(tmp_path)
    )
    exported_df = export_by_class(labelled_df, str(tmp_path))

    assert collect_sorted(exported_df, "conn_id", "class_name") == list(
        enumerate(names)
    )
    assert len(
        {file.rpartition("/")[0].lower() for file in exported_df.inputFiles()}
    ) == len(names)
    for name in ("o'x", "Normal"):
        assert collect_sorted(read_class_partition(exported_df, name), "conn_id") == [
            (names.index(name),)
        ]


def test_export_compacts_only_rare_classes(spark, tmp_path):
    labelled_df = spark.range(0, 4_000, 1, 5).selectExpr(
        "if(id % 200 = 0, 'rare', 'flood') class_name"
    )
    files = export_by_class(labelled_df, str(tmp_path)).inputFiles()

    assert [
        sum(f"={name}-" in file for file in files) for name in ("flood", "rare")
    ] == [5, 1]


def test_reduced_dataset_round_trips(spark, tmp_path):
    rows = [
        (0.1 + 0.2, 'a,"b"', 5.2e19, -1.0, "o'x, y"),
        (1e-300, " web ", 0.0, 0.0, " normal"),
        (2.0, None, 0.0, 0.0, "back\\slash"),
    ]
    rows_with_ids = [(conn_id, *row) for conn_id, row in enumerate(rows * 11)]
    examples_df = create_local_df(
        spark, rows_with_ids, f"conn_id bigint, {FEATURES_SCHEMA}, class_name string"
    )
    names_path, data_path, class_counts_df = write_reduced_dataset(
        examples_df, LAYOUT, str(tmp_path)
    )
    accepted_df = ingest_files(
        spark, names_path, data_path, f"{tmp_path}/again"
    ).accepted

    assert collect_sorted(class_counts_df, "n_rows", "n_kept") == [(11, 2)] * 3
    assert collect_sorted(accepted_df.drop("source_file")) == sorted(rows * 2)
