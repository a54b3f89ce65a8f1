"""Cluster profile text reports for analysts: one untruncated file per model, in cluster order."""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import materialize, run_concurrently
from flowsieve.operators.splits import IS_TRAIN
from flowsieve.sources import storage


def format_profile_lines(profiles: DataFrame) -> DataFrame:
    """Format each profile as a line such as ``train 7: [normal, 1200], [port_walk, 3]``.
    Lines are numbered per model, training split first. Line breaks in class names become spaces.
    """
    entry_expr = r"concat('[', translate(entry.class_name, '\r\n', '  '), ', ', entry.n_rows, ']')"
    entries_expr = f"array_join(transform(class_counts, entry -> {entry_expr}), ', ')"
    window_spec = f"partition by model_name order by {IS_TRAIN} desc, split, cluster_no"
    return profiles.selectExpr(
        "model_name",
        f"bigint(row_number() over ({window_spec})) as line_no",
        f"concat(split, ' ', cluster_no, ': ', {entries_expr}) as line_text",
    )


class ReportStore:
    """Stores reports in ``<output>/reports``. Size scales with clusters and classes, not rows."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = f"{output}/reports"

    def write(self, profiles: DataFrame, model_names: Sequence[str]) -> None:
        """Overwrite the reports of the given models with their ``profiles``."""
        lines = materialize(format_profile_lines(profiles))

        def write_report(name: str) -> None:
            model_lines = lines.where(F.col("model_name") == name).coalesce(1)
            with storage.replacing(self.spark, self._path(name)) as staging_path:
                model_lines.sortWithinPartitions("line_no").select(
                    "line_text"
                ).write.text(staging_path)

        run_concurrently(
            self.spark, [partial(write_report, name) for name in model_names]
        )

    def read(self, model_name: str) -> DataFrame:
        """Read a stored report as ``model_name``, ``line_no`` and ``line_text`` columns."""
        storage.require_path(
            self.spark, self._path(model_name), f"the report on {model_name!r}"
        )
        text = self.spark.read.text(self._path(model_name), wholetext=True)
        lines = text.select(
            F.posexplode(F.split("value", "\n")).alias("place", "line_text")
        )
        return lines.where("line_text != ''").select(
            F.lit(model_name).alias("model_name"),
            F.expr("place + 1L as line_no"),
            "line_text",
        )

    def lines(self, model_name: str) -> Iterator[str]:
        """Iterate over the lines of a stored report in order."""
        return (row.line_text for row in self.read(model_name).toLocalIterator())

    def _path(self, model_name: str) -> str:
        return f"{self.folder}/model-{quote(model_name, safe='')}"
