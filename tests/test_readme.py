"""Test that the Python example in the README runs unmodified."""

import re
from pathlib import Path

from flowsieve.queries.tables import TrafficTables

README = Path(__file__).parents[1] / "README.md"


def test_readme_example_runs(spark, plain_tables, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    tables = TrafficTables(spark, plain_tables)
    namespace = {"spark": spark, "models_folder": str(tmp_path)}
    namespace |= {"connections": tables.connections, "live": tables.live}
    exec(example, namespace)

    assert min(row.auc for row in namespace["scores"].collect()) > 0.7
    assert namespace["verdicts"].count() == tables.live.count()
