"""Helpers for copying a directory of traffic tables and adding synthetic edge-case rows."""

import math
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import (
    CATEGORICAL_FEATURES,
    FEATURE_NAMES,
    NUMERIC_FEATURES,
    is_complete,
)

UNCHANGED_TABLES = ("feature_names", "saved_models", "model_centres")
HISTORY_ID = 7 << 40
LIVE_ID = 8 << 40
STRANGER_ID = 9 << 40
REVIEW_ID = 5 << 40

EDGE_CASE_FEATURES = [
    {},
    {"bytes_out": None},
    {"bytes_in": math.nan},
    {"duration_s": math.inf},
    {"past_svc_refuse_rate": -math.inf},
    {"bytes_out": -1.0, "urgent_packets": -0.0},
    {"bytes_in": 5.2e9},
    {"service": None},
    {"service": ""},
    {"service": 'it\'s \\ a `"test"`, ${x}'},
    {"service": "é" * 2_000},
    {"end_state": "\U0001f642"},
    {"end_state": "Ａ"},
    dict.fromkeys(NUMERIC_FEATURES, 0.0) | dict.fromkeys(CATEGORICAL_FEATURES),
    dict.fromkeys(FEATURE_NAMES),
]
EDGE_CASE_LABELS = [
    None,
    "",
    ".",
    "..normal..",
    "Normal.",
    " normal.",
    "o'x/é.",
    "a.b.",
    "unknown.",
]


def _get_first_complete_row(table: pa.Table) -> dict:
    return next(row for row in table.to_pylist() if is_complete(row))


def _make_connections(table: pa.Table) -> list[dict]:
    base_row = _get_first_complete_row(table)
    flood_override = {
        "bytes_out": 1031.0,
        "burst_host_conns": 509.0,
        "sensor_id": 7,
        "label": "flood.",
    }
    overrides = [
        *({**features, "label": "normal."} for features in EDGE_CASE_FEATURES),
        *({"label": label, "started_at": None} for label in EDGE_CASE_LABELS),
        *[flood_override] * (table.num_rows // 2),
    ]
    rows = [
        base_row | override | {"conn_id": HISTORY_ID + i}
        for i, override in enumerate(overrides)
    ]
    return [*rows, base_row | {"conn_id": -5}]


def _make_live_connections(table: pa.Table) -> list[dict]:
    base_row = _get_first_complete_row(table)
    # The second timestamp falls in a daylight saving gap in the test time zone.
    start_times = [
        None,
        datetime(2024, 10, 6, 2, 30),
        base_row["received_at"] - timedelta(days=40),
    ]
    overrides = [
        *EDGE_CASE_FEATURES,
        *({"started_at": started_at} for started_at in start_times),
    ]
    rows = [
        base_row | override | {"conn_id": LIVE_ID + i}
        for i, override in enumerate(overrides)
    ]
    return rows * 2 + rows[:1] * (table.num_rows // 2)


def _make_label_reviews(table: pa.Table) -> list[dict]:
    base_time = table["reviewed_at"][0].as_py()
    later_time = base_time + timedelta(days=3)
    reviews = [
        (LIVE_ID, later_time, "first_of_a_tie."),
        (LIVE_ID, later_time, "second_of_a_tie."),
        (LIVE_ID, base_time, "outdated."),
        (LIVE_ID, later_time + timedelta(hours=1), None),
        (LIVE_ID + 1, base_time, "of_an_unscored_row."),
        (HISTORY_ID, base_time, "correction."),
        (HISTORY_ID + len(EDGE_CASE_FEATURES), base_time, "first_label."),
        (STRANGER_ID, base_time, "normal."),
    ]
    columns = ("review_id", "conn_id", "reviewed_at", "label")
    return [
        dict(zip(columns, (REVIEW_ID + i, *review))) for i, review in enumerate(reviews)
    ] * 2


def _make_connection_lines(table: pa.Table) -> list[dict]:
    def make_line(**overrides: str) -> str:
        fields = {
            name: "1" if name in NUMERIC_FEATURES else "x"
            for name in [*FEATURE_NAMES, "label"]
        }
        return ",".join((fields | overrides).values())

    numeric_inputs = [
        "",
        " ",
        "?",
        "NaN",
        "Inf",
        "1e999",
        "5d",
        "0x10",
        "+5",
        " 5 ",
        ".5",
        "5.",
        '"7"',
    ]
    lines_by_file = {
        900: [make_line(bytes_out=value) for value in numeric_inputs],
        901: [
            make_line(service='"a,b"'),
            make_line(service=""),
            make_line(label=".."),
            make_line() + ",",
            "#",
        ],
        902: ["", "   "],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_embeddings(table: pa.Table) -> list[dict]:
    vectors = [
        None,
        [],
        [None],
        [math.nan],
        [math.nan, -1, None, -1],
        [-math.inf],
        [1, math.inf],
    ]
    return [{"vec_id": -1 - i, "embedding": vector} for i, vector in enumerate(vectors)]


def _with_missing_category(slots: pa.Table) -> pa.Table:
    rows = slots.sort_by("slot").to_pylist()
    rows[len(NUMERIC_FEATURES)]["category"] = None
    return pa.Table.from_pylist(rows, slots.schema)


EDGE_CASE_BUILDERS = {
    "connections": _make_connections,
    "live_connections": _make_live_connections,
    "label_reviews": _make_label_reviews,
    "connection_lines": _make_connection_lines,
    "embeddings": _make_embeddings,
}


def copy_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the tables and add edge cases. One duplicated row makes up a third of each connections table."""
    for name in UNCHANGED_TABLES:
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")
    slots = pq.read_table(source / "model_slots.parquet")
    pq.write_table(_with_missing_category(slots), target / "model_slots.parquet")
    for name, make_rows in EDGE_CASE_BUILDERS.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(make_rows(table), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
