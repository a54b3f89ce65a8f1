"""Character-level language models of accepted and rejected URLs, using only DataFrame functions.

Each class has a variable-order Markov model: a context is used only if it meets a minimum count,
and Witten-Bell smoothing interpolates it with the next shorter context. The model is a table of
n-gram counts that grows with the input and is never collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import broadcast_if_small
from flowsieve.llm.workspace import Workspace, materialize_to_parquet

NGRAM_ORDER = 4
MIN_CONTEXT_COUNT = 2

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
# The empty context backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 256
# One in this many labelled URLs is held out of the n-gram counts for calibration.
_N_FOLDS = 5


class Calibration(NamedTuple):
    """A logistic mapping from a log-likelihood ratio to the probability of rejection."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, histogram: Sequence[tuple[float, bool, int]]) -> Self:
        """Fit Platt scaling on (difference, rejected, count) rows with balanced class weights.

        Return the default calibration if a class is missing or rejected URLs do not score higher.
        """
        class_sizes = [
            sum(n for _, rejected, n in histogram if rejected == label)
            for label in (0, 1)
        ]
        if not all(class_sizes):
            return cls()
        targets = 1 / (class_sizes[0] + 2), (class_sizes[1] + 1) / (class_sizes[1] + 2)
        slope = intercept = 0.0
        for _ in range(30):
            g0 = g1 = h01 = 0.0
            h00 = h11 = 1e-6
            for x, rejected, n in histogram:
                p = (1 + math.tanh((slope * x + intercept) / 2)) / 2
                weight = n / class_sizes[rejected]
                error = weight * (p - targets[rejected])
                curvature = weight * p * (1 - p)
                g0, g1 = g0 + error, g1 + error * x
                h00 = h00 + curvature
                h01 = h01 + curvature * x
                h11 = h11 + curvature * x * x
            determinant = h00 * h11 - h01**2
            intercept -= (h11 * g0 - h01 * g1) / determinant
            slope -= (h00 * g1 - h01 * g0) / determinant
        return cls(slope, intercept) if slope > 1e-6 else cls()

    def probability(self, log_ratio: Column) -> Column:
        """Convert a log-likelihood ratio to a calibrated probability of rejection."""
        return 1 / (1 + F.exp(-(self.slope * log_ratio + self.intercept)))


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram statistics. ``grams`` holds the count of each (context, symbol), and
    ``contexts`` holds the total count and number of distinct symbols following each context.
    """

    grams: DataFrame
    contexts: DataFrame
    order: int
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        order: int = NGRAM_ORDER,
        min_context_count: int = MIN_CONTEXT_COUNT,
    ) -> Self:
        """Fit on ``labelled_urls`` (url, rejected), using 80% for counts and 20% for calibration.

        Rows containing a null are ignored, and duplicate rows count once.
        """
        with Workspace(labelled_urls.sparkSession, "url-model") as workspace:
            urls = _assign_url_ids(labelled_urls.select("url", "rejected"), workspace)
            is_held_out = F.pmod(F.xxhash64("url"), F.lit(_N_FOLDS)) == 0
            window_counts = (
                _windows(urls.where(~is_held_out), order, "rejected")
                .groupBy("window")
                .agg(
                    F.count_if(~F.col("rejected")).alias("accepted"),
                    F.count_if("rejected").alias("rejected"),
                )
            )
            ngrams = materialize_to_parquet(
                _explode_contexts(window_counts, order)
                .groupBy("context", "symbol")
                .agg(*(F.sum(label).alias(label) for label in _CLASSES)),
                "url-grams",
            )
            contexts = ngrams.groupBy("context").agg(
                *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
                *(
                    F.count_if(F.col(label) > 0).alias(f"{label}_symbols")
                    for label in _CLASSES
                ),
            )
            is_frequent = (
                F.col("accepted_total") + F.col("rejected_total") >= min_context_count
            )
            contexts = materialize_to_parquet(
                contexts.where(is_frequent), "url-contexts"
            )

            # Per-character log-likelihoods are bounded, so this histogram is safe to collect.
            histogram = (
                cls(ngrams, contexts, order)
                ._differences(urls.where(is_held_out), workspace)
                .groupBy(F.round("difference", 2), "rejected")
                .count()
            )
            return cls(
                ngrams, contexts, order, Calibration.fit(sorted(histogram.collect()))
            )

    def score(self, urls: DataFrame) -> DataFrame:
        """Return ``difference`` and ``reject_probability`` for each distinct non-null ``url``.

        ``difference`` is the per-character log-likelihood under the rejected model minus that under
        the accepted model. An empty model gives a difference of 0 and a probability of 0.5.
        """
        with Workspace(urls.sparkSession, "url-scoring") as workspace:
            urls_with_ids = _assign_url_ids(urls.select("url"), workspace)
            probability = self.calibration.probability(F.col("difference"))
            scores = self._differences(urls_with_ids, workspace).select(
                "url", "difference", probability.alias("reject_probability")
            )
            return materialize_to_parquet(scores, "url-scores")

    def _differences(self, urls: DataFrame, workspace: Workspace) -> DataFrame:
        """Add each URL's mean log-likelihood ratio, scoring each distinct window only once."""
        windows = _windows(urls, self.order, "url_no")
        count_columns = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_symbols")
        ]
        counts_by_order = F.sort_array(
            F.collect_list(F.struct(F.length("context"), *count_columns))
        )
        log_ratio = F.log(
            _witten_bell_probability(counts_by_order, "rejected")
            / _witten_bell_probability(counts_by_order, "accepted")
        )
        window_scores = (
            _explode_contexts(windows.select("window").distinct(), self.order)
            .join(broadcast_if_small(self.contexts), "context")
            .join(broadcast_if_small(self.grams), ["context", "symbol"], "left")
            .groupBy("window")
            # Cast to decimal so that the sum does not depend on row order.
            .agg(log_ratio.cast("decimal(18, 9)").alias("ratio"))
        )
        mean_log_ratio = F.coalesce(F.sum("ratio").cast("double"), F.lit(0)) / F.count(
            "*"
        )
        url_scores = (
            windows.join(workspace.lookup(window_scores), "window", "left")
            .groupBy("url_no")
            .agg(mean_log_ratio.alias("difference"))
        )
        return urls.join(url_scores, "url_no")


def _assign_url_ids(urls: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop duplicates and rows with nulls, then add the surrogate key ``url_no``, which is cheaper
    to shuffle than a long URL."""
    distinct_urls = urls.dropna().distinct()
    return workspace.store(
        distinct_urls.withColumn("url_no", F.monotonically_increasing_id())
    )


def _windows(urls: DataFrame, order: int, passthrough_column: str) -> DataFrame:
    """Explode each URL into sliding windows: every character, including the end marker, together
    with the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), F.lower("url"), F.lit(_END))
    return (
        urls.select(passthrough_column, F.split(padded, "").alias("characters"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("characters") - order))
        )
        .select(
            passthrough_column,
            F.array_join(F.slice("characters", "first", order + 1), "").alias("window"),
        )
    )


def _explode_contexts(windows: DataFrame, order: int) -> DataFrame:
    """Explode windows into one row per ``context`` length, with the last character as ``symbol``."""
    contexts = [
        F.substring("window", order + 1 - length, length) for length in range(order + 1)
    ]
    return windows.withColumn("symbol", F.substring("window", order + 1, 1)).withColumn(
        "context", F.explode(F.array(*contexts))
    )


def _witten_bell_probability(counts_by_order: Column, label: str) -> Column:
    """Apply Witten-Bell interpolation from the empty context to the longest seen in the class."""

    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{label}_total"]
        n_symbols = counts[f"{label}_symbols"]
        interpolated = (
            F.coalesce(counts[label], F.lit(0)) + n_symbols * lower_order_prob
        ) / (total + n_symbols)
        return F.when(total > 0, interpolated).otherwise(lower_order_prob)

    return F.aggregate(counts_by_order, F.lit(1 / _ALPHABET_SIZE), interpolate)
