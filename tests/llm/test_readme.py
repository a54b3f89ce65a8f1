"""Test the code example in the flowsieve.llm README."""

import re
from pathlib import Path

from flowsieve import llm
from flowsieve.llm.packing import CAPACITY
from flowsieve.llm.queries import read_table
from tests.comparing import records


def test_readme_example_runs(spark, plain_tables):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        name: read_table(spark, plain_tables, name) for name in ("labels", "benchmark")
    }
    namespace |= {"spark": spark, "docs": read_table(spark, plain_tables, "documents")}
    exec(example, namespace)
    rows = records(namespace["training_rows"])

    assert max(len(row["token_ids"]) for row in rows) == CAPACITY
    assert (
        len({doc_id for row in rows for doc_id in row["doc_ids"]})
        == namespace["docs"].count()
    )
