"""The table of current training labels, updated incrementally from analyst reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, materialize, prepare_lookup
from flowsieve.functions.labels import parse_class_name
from flowsieve.operators.labels import REVIEW_STRUCT, with_class
from flowsieve.sources.by_connection import ConnectionUpsertTable
from flowsieve.sources.outputs import OutputTable


class LabelTable:
    """The original labels, plus the latest review of each reviewed connection.

    A batch upserts only new or superseding reviews, so write volume does not grow with the
    history. Replaying a completed or interrupted batch writes no duplicate reviews.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.originals = OutputTable(spark, f"{folder}/originals")
        self.winners = ConnectionUpsertTable(spark, f"{folder}/winners")
        self.waiting = OutputTable(spark, f"{folder}/set_aside")

    def start(self, history: DataFrame) -> None:
        """Initialize the table with the original labels of the historical connections."""
        self.originals.replace(
            history.select("conn_id", parse_class_name().alias("class_name"))
        )

    def merge(self, reviews: DataFrame, live: DataFrame) -> None:
        """Upsert a batch of reviews. The merge is idempotent and independent of batch order."""
        labelled = with_class(reviews)
        latest = materialize(
            aggregate(labelled, ["conn_id"], review=f"max({REVIEW_STRUCT})")
        )
        lookup_rows = latest.selectExpr("*", "string(null) as origin")
        existing = materialize(self.winners.look_up(lookup_rows))
        new_ids = latest.join(existing, "conn_id", "anti").select("conn_id")
        origins = prepare_lookup(
            existing.drop("review").unionByName(self._origins(new_ids, live))
        )
        self.winners.add(
            self.winners.changes(latest.join(origins, "conn_id"), existing)
        )

        unmatched = (
            labelled.join(origins, "conn_id", "anti")
            .select(*reviews.columns)
            .distinct()
        )
        if self.waiting.latest() is not None:
            pending = self.waiting.read().join(
                reviews.select("review_id"), "review_id", "anti"
            )
            unmatched = unmatched.unionByName(pending)
        self.waiting.replace(unmatched)

    def current(self) -> DataFrame:
        """Return one row per connection with its ``class_name``, ``origin`` and ``review_id``."""
        originals = self.originals.read().selectExpr(
            "conn_id", "class_name", "'original' as origin", "bigint(null) as review_id"
        )
        if self.winners.table.latest() is None:
            return originals
        reviewed = self.winners.read().select("conn_id", "origin", "review.*")
        unchanged = originals.join(reviewed.select("conn_id"), "conn_id", "anti")
        return unchanged.unionByName(reviewed.select(*originals.columns))

    def set_aside(self) -> DataFrame:
        """Return reviews with no matching connection. Retry them once more connections arrive."""
        return self.waiting.read()

    def _origins(self, ids: DataFrame, live: DataFrame) -> DataFrame:
        """Mark each known connection in ``ids`` as updated (in history) or inserted (live only)."""
        ids = prepare_lookup(ids)
        min_id, max_id = ids.agg(F.min("conn_id"), F.max("conn_id")).first()
        history_ids = self.originals.read().selectExpr("conn_id", "true as in_history")
        all_ids = history_ids.unionByName(
            live.selectExpr("conn_id", "false as in_history")
        )
        # IDs increase over time, so this range filter lets the scans skip most files.
        in_range = all_ids.where(F.col("conn_id").between(F.lit(min_id), F.lit(max_id)))
        origin_expr = "if(bool_or(in_history), 'updated', 'inserted')"
        return aggregate(
            in_range.join(ids, "conn_id", "semi"), ["conn_id"], origin=origin_expr
        )
