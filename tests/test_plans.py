"""Tests for physical plan properties that run times on small tables would not reveal."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame

from flowsieve import frames
from flowsieve.operators.assignment import assign_rows
from flowsieve.queries.tables import TrafficTables

MAX_COMPILED_METHOD_BYTES = 8_000


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def test_assignment_plan_has_no_join_shuffle_or_row_udf(spark, tables):
    history = TrafficTables(spark, tables)

    plan = get_query_plan(assign_rows(history.connections, history.model))
    assert not re.search("Join|Exchange|BatchEvalPython", plan)


def test_large_lookup_uses_sort_merge_join_with_skew_handling(spark, monkeypatch):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 10 > 0, 0, id) as key"
    )
    counts_df = skewed_df.groupBy("key").count()
    low_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_thresholds):
        assert "BroadcastHashJoin" in get_query_plan(
            skewed_df.join(frames.prepare_lookup(counts_df), "key")
        )
        monkeypatch.setattr(frames, "SMALL_ROWS", 100)
        joined_df = skewed_df.join(frames.prepare_lookup(counts_df), "key")
        assert len(joined_df.collect()) == 60_000
        assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df)


def test_input_with_many_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, 50)

    assert frames.spread(df) is df
