"""A toxicity classifier that applies a linear softmax layer to averaged subword embeddings.

Out-of-vocabulary words, such as misspelt insults, are scored through the character n-grams they
share with known words (Joulin et al., "Bag of Tricks for Efficient Text Classification").
Spark tokenizes a bounded sample into subwords and selects the most discriminative ones. The
embeddings and softmax layer are then trained jointly in NumPy, and the model scores full texts
in a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import text_slices
from flowsieve.llm.subwords import N_BUCKETS, SubwordBags
from flowsieve.llm.workspace import Workspace, select_id_and_text

THRESHOLD = 0.7

# Every average includes this many zero vectors, so that very short texts do not dominate training.
_PADDING = 200
# Texts that agree on this many lowest buckets are near-duplicates; only one is used for training.
_SIGNATURE_LENGTH = 8
# Adam learning rates. The embedding rate is large because a discriminative subword makes up only
# a tiny fraction of a text.
_EMBEDDING_STEP = 10.0
_WEIGHT_STEP = 0.01
_BIAS_STEP = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    ``max_examples`` caps the sample size: at most half that many documents are sampled from each
    class, by a hash of their id. The ``n_subwords`` most discriminative subwords get an embedding;
    all others map to zero vectors. Training holds at most ``max_examples * n_subwords`` counts.
    """

    max_examples: int = 10_000
    n_subwords: int = 4096
    dimensions: int = 16
    epochs: int = 150
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: one embedding per entry of ``buckets`` and a (clean, toxic) softmax."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Averaging commutes with the linear layer, so each embedding reduces to a scalar.
            log_odds = np.zeros(N_BUCKETS)
            log_odds[self.buckets] = self.embeddings @ (
                self.weights[:, 1] - self.weights[:, 0]
            )
            for texts in batches:
                margins = np.full(len(texts), self.bias[1] - self.bias[0])
                for rows in text_slices(texts):
                    bags = SubwordBags.of(texts[rows])
                    margins[rows] += bags.sums(log_odds) / (bags.sums() + _PADDING)
                yield pa.array(np.exp(-np.logaddexp(0, -margins)))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic) with balanced class weights.

    Labels other than 0 and 1 and rows with a null id are ignored; duplicate rows count once.
    If either class has no examples, training is skipped and every text scores 0.5.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        bags = workspace.store(
            _sample_by_class(select_id_and_text(docs), labels, settings).mapInArrow(
                _build_subword_bags, _BAG_SCHEMA
            )
        )
        deduplicated = bags.groupBy(
            "toxic", F.slice("bucket", 1, _SIGNATURE_LENGTH)
        ).agg(F.min("doc_id").alias("doc_id"))
        examples = workspace.lookup(
            deduplicated.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        doc_features = bags.join(examples, ["doc_id", "toxic"], "left_semi").select(
            "doc_id", "toxic", F.inline(F.arrays_zip("bucket", "share"))
        )
        top_features = workspace.lookup(
            _select_top_features(doc_features, settings.n_subwords)
        )
        grouped_features = doc_features.join(
            top_features, "bucket", "left_semi"
        ).groupBy("doc_id", "bucket")
        return _train(
            examples.toArrow().sort_by("doc_id"),
            top_features.toArrow().sort_by("bucket"),
            grouped_features.agg(F.max("share").alias("share")).toArrow(),
            settings,
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, with all columns unchanged."""
    return docs.where(model.score("text") < threshold)


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    matched_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .join(texts, "doc_id", "left_semi")
        .distinct()
    )
    clean_sample, toxic_sample = (
        matched_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id")
        .limit(settings.max_examples // 2)
        for label in (0, 1)
    )
    return texts.join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")


_BAG_SCHEMA = "doc_id long, toxic int, bucket array<int>, share array<float>"


def _build_subword_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"], 1 << 18):
            bags = SubwordBags.of(batch["text"][rows])
            doc_indices, buckets, counts = bags.counts()
            frequencies = counts / (bags.sums() + _PADDING)[doc_indices]
            offsets = np.searchsorted(doc_indices, np.arange(bags.n_texts + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "toxic": batch["toxic"][rows],
                    "bucket": pa.ListArray.from_arrays(
                        offsets, buckets.astype(np.int32)
                    ),
                    "share": pa.ListArray.from_arrays(
                        offsets, frequencies.astype(np.float32)
                    ),
                }
            )


def _select_top_features(doc_features: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` buckets with the highest log-likelihood ratio per containing document."""
    totals = doc_features.agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    ).first()
    base_rate = ((totals.toxic or 0) + 1) / (totals.n + 2)
    n_toxic, n_docs = F.sum("toxic"), F.count("*")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / (n_docs * expected_rate)
        )

    score = (
        llr_term(n_toxic, base_rate) + llr_term(n_docs - n_toxic, 1 - base_rate)
    ) / (n_docs + 10)
    feature_scores = doc_features.groupBy("bucket").agg(score.alias("evidence"))
    return feature_scores.orderBy(F.desc("evidence"), "bucket").limit(n)


class _AdamOptimizer:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray, step: float | np.ndarray):
        self.values, self.step = values, step
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)
        self.n = 0

    def descend(self, gradient: np.ndarray) -> None:
        self.n += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        denominator = np.sqrt(self.square / (1 - 0.99**self.n)) + 1e-11
        self.values -= self.step * self.mean / (1 - 0.9**self.n) / denominator


def _train(
    examples: pa.Table,
    top_features: pa.Table,
    doc_features: pa.Table,
    settings: ToxicitySettings,
) -> ToxicityModel:
    labels = examples["toxic"].to_numpy()
    buckets = top_features["bucket"].to_numpy()
    rng = np.random.default_rng(settings.seed)
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), settings.dimensions)),
        rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2)),
        np.zeros(2),
    )
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        return model

    doc_features = doc_features.sort_by(
        [("doc_id", "ascending"), ("bucket", "ascending")]
    )
    doc_indices = np.searchsorted(
        examples["doc_id"].to_numpy(), doc_features["doc_id"].to_numpy()
    )
    subword_indices = np.searchsorted(buckets, doc_features["bucket"].to_numpy())
    frequencies = doc_features["share"].to_numpy()

    def weighted_sum_by(
        indices: np.ndarray, rows: np.ndarray, n_groups: int
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(indices, frequencies * column, n_groups) for column in rows.T],
            axis=1,
        )

    # Scale each subword's learning rate by its feature score to limit spurious correlations.
    feature_scores = top_features["evidence"].to_numpy()[:, None]
    embedding_optimizer = _AdamOptimizer(
        model.embeddings,
        _EMBEDDING_STEP * feature_scores / feature_scores.max(initial=1e-9),
    )
    weight_optimizer = _AdamOptimizer(model.weights, _WEIGHT_STEP)
    bias_optimizer = _AdamOptimizer(model.bias, _BIAS_STEP)
    for _ in range(settings.epochs):
        subword_logits = model.embeddings @ model.weights
        logits = (
            weighted_sum_by(doc_indices, subword_logits[subword_indices], len(labels))
            + model.bias
        )
        probabilities = np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        )
        errors = (probabilities - np.eye(2)[labels]) / class_sizes[labels, None]
        subword_errors = weighted_sum_by(
            subword_indices, errors[doc_indices], len(buckets)
        )
        weight_gradient = model.embeddings.T @ subword_errors
        embedding_optimizer.descend(subword_errors @ model.weights.T)
        weight_optimizer.descend(weight_gradient)
        bias_optimizer.descend(errors.sum(axis=0))
    return model
