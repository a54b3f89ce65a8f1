"""Incrementally update cluster centres from the live feed, once per arrival date."""

from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsieve.models import ClusterModel
from flowsieve.operators.points import Points
from flowsieve.operators.refinement import compute_centre_updates
from flowsieve.sources.model_store import ModelStore
from flowsieve.streaming.batches import DeduplicatedTable, start


class WeightedModel(NamedTuple):
    """A model with the number of rows assigned to each centre."""

    model: ClusterModel
    weights: np.ndarray

    @classmethod
    def from_history(
        cls, model: ClusterModel, history_df: DataFrame
    ) -> "WeightedModel":
        """Weight each centre by the number of historical rows assigned to it."""
        (update,) = compute_centre_updates(
            Points.of(history_df, model.preprocessing), [model]
        )
        return cls(model, update.sizes)

    def after(self, df: DataFrame, name: str) -> "WeightedModel":
        """Return a model with each centre moved to the weighted mean of itself and its new rows."""
        (update,) = compute_centre_updates(
            Points.of(df, self.model.preprocessing), [self.model]
        )
        weights = self.weights + update.sizes
        centres = self.model.grouping.centres
        new_centres = (
            centres
            + (update.targets - centres)
            * (update.sizes / np.maximum(weights, 1))[:, None]
        )
        return WeightedModel(
            replace(self.model, name=name, centres=new_centres), weights
        )


class DailyCentreUpdater:
    """Stores a feed in ``<output>/arrivals`` and a model for each date in ``<output>/models``.

    A date is processed in full once a later date arrives, so batch boundaries do not matter. Each
    model records the latest arrivals version that it covers. This lets a restarted job skip
    completed dates, and makes an out-of-order row trigger recomputation from its date onward.
    """

    def __init__(self, spark: SparkSession, origin: WeightedModel, output: str):
        self.origin = origin
        self.output = output
        self.arrivals = DeduplicatedTable(spark, f"{output}/arrivals")
        self.store = ModelStore(spark, f"{output}/models")

    def start(self, live_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the centres from a stream of live connections."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.arrivals.add(batch_df, batch_id)
            self._apply(self._dates()[:-1])

        return start(
            live_df.writeStream.foreachBatch(process_batch), self.output, every
        )

    def close_day(self) -> WeightedModel:
        """Process the latest date too and return the final model. The stream must be stopped."""
        return self._apply(self._dates()) or self._saved(self._dates())

    def _name(self, date: str) -> str:
        return f"{self.origin.model.name}-{date}"

    def _dates(self) -> list[tuple[str, int]]:
        """Return ascending dates, each with the latest version written to it or an earlier date."""
        versions_by_date = self.arrivals.writes()
        return list(
            zip(versions_by_date, accumulate(map(max, versions_by_date.values()), max))
        )

    def _saved(self, dates: list[tuple[str, int]]) -> WeightedModel:
        if not dates:
            return self.origin
        name = self._name(dates[-1][0])
        return WeightedModel(
            self.store.load(name), np.array(self.store.note(name, "weights"))
        )

    def _apply(self, dates: list[tuple[str, int]]) -> WeightedModel | None:
        """Compute the missing or stale models for these dates and return the last one, if any."""
        completed, pending = list(dates), []
        while (
            completed
            and self.store.note(self._name(completed[-1][0]), "last_write")
            != completed[-1][1]
        ):
            pending.insert(0, completed.pop())
        state = self._saved(completed) if pending else None
        for date, last_write in pending:
            state = state.after(self.arrivals.read([date]), self._name(date))
            self.store.save(
                state.model, last_write=last_write, weights=state.weights.tolist()
            )
        return state
