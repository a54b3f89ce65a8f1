"""Test every query with tasks that fail midway and are retried, as after executor loss."""

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from flowsieve.frames import run_concurrently
from flowsieve.llm import queries
from flowsieve.llm.queries import read_table
from flowsieve.session import build_session
from tests.comparing import collect_sorted

QUERIES = [
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.packed_documents,
    queries.personal_data,
]


def unreliable_table(spark, folder: str, name: str):
    """Read a table so that each task fails on its first attempt, after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This attempt is lost.")

    df = read_table(spark, folder, name).repartition(2)
    return df.mapInArrow(fail_first_attempt, df.schema)


def calm_and_disturbed(tables: str, scratch: str) -> list[tuple[list, list]]:
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{scratch}/shared",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.log.level": "OFF",
    }
    with build_session("retries", spark_conf) as spark:

        def run_query(query) -> list[tuple]:
            return collect_sorted(query(spark, tables))

        jobs = [partial(run_query, query) for query in QUERIES]
        baseline_results = run_concurrently(spark, jobs)
        # Use small batches so that rows reach a writer before the task fails.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
        with patch.object(queries, "read_table", unreliable_table):
            return list(zip(baseline_results, run_concurrently(spark, jobs)))


@pytest.fixture(scope="module")
def results(plain_tables, tmp_path_factory) -> dict:
    """Run the queries in a subprocess, because the shared session does not retry tasks."""
    scratch = str(tmp_path_factory.mktemp("retries"))
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        result_pairs = pool.submit(calm_and_disturbed, plain_tables, scratch).result()
    return dict(zip(QUERIES, result_pairs))


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_results(results, query):
    baseline_rows, retried_rows = results[query]

    assert retried_rows == baseline_rows != []
