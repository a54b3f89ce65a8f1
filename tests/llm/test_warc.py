"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.llm import queries, queries_sql
from flowsieve.llm.warc import read_warc, resolve_revisits, write_warc
from flowsieve.llm.warc_format import WarcReader
from tests.comparing import assert_same_rows, run_sql, collect_sorted
from tests.llm.corpus import random_words, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, compress: bool = False) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nContent-Length: %d"
        % len(block)
    )
    record = header + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(record, compresslevel=0) if compress else record


@pytest.mark.parametrize(
    "zipped, range_bytes", [(False, 37), (True, 150), (False, 1 << 20)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, zipped, range_bytes):
    embedded_record = make_warc_record(b"inner", zipped)
    # The last embedded record ends at the same offset as its enclosing record, so a real record follows it.
    blocks = [
        b"first",
        embedded_record * 9,
        b"WARC/1.0\r\n" * 5,
        make_warc_record(b"tail")[:-4],
        b"",
    ]
    blocks += [b"x" * 40] * 9
    records = [make_warc_record(block, zipped) for block in blocks]
    warc_path = tmp_path / "a 100% odd name.warc"
    warc_path.write_bytes(b"".join(records))
    with warc_path.open("rb") as stream:
        assert len(list(WarcReader(stream).candidates(0, 1 << 20))) >= len(blocks) + 9

    actual = collect_sorted(
        read_warc(spark, str(tmp_path), range_bytes), "offset", "payload"
    )
    assert actual == list(zip(accumulate(map(len, records), initial=0), blocks))


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    long_text = " ".join(random_words(1, 200_000))
    warc_text = make_warc_record(b"inner").decode()
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: é", "same 🙂"),
        (2, None, "same 🙂"),
    ]
    rows += [
        (3, "u", None),
        (4, "u", ""),
        (5, "u", long_text),
        (6, "u", warc_text),
        (6, "u", warc_text),
    ]
    rows += [(None, "u", "same 🙂")]
    output_dir = str(tmp_path / "new folder")

    assert write_warc(table(spark, rows, PAGES_SCHEMA), output_dir, 1, compress) == len(
        rows
    )
    result_df = resolve_revisits(
        read_warc(spark, output_dir, 1 << 18), "payload"
    ).select(
        F.col("fields")["page-id"].cast("long"),
        "record_type",
        "url",
        F.col("original.payload").cast("string"),
    )
    assert collect_sorted(result_df) == [
        (None, "response", "u", "same 🙂"),
        (1, "revisit", "http://a.example/x%20y%0D%0AWARC-Type:%20é", "same 🙂"),
        *((page_id, "response", url, html or "") for page_id, url, html in rows[1:-1]),
    ]
    with pytest.raises(InputError, match="not empty"):
        write_warc(table(spark, rows, PAGES_SCHEMA), output_dir)


def test_truncated_archive_raises_unless_allowed(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(make_warc_record(b"inner") + b"rest")[:-6]
    )
    (tmp_path / "empty.warc").touch()

    with pytest.raises(
        InputError, match=f"cut.warc is damaged.* {len(make_warc_record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path))
    assert collect_sorted(
        read_warc(spark, str(tmp_path), allow_damaged=True), "payload"
    ) == [(b"whole",)]


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, plain_tables, tmp_path):
    pages_df = queries.read_table(spark, plain_tables, "pages")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "if(page_id % 3 = 0, null, html)"
    )
    pages_df.union(duplicates_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = run_sql(queries_sql.ARCHIVED_PAGES, str(tmp_path))

    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
