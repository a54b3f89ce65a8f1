"""Tests for the toxicity classifier. All insulting texts are synthetic."""

import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from flowsieve.llm import queries
from flowsieve.llm.subwords import SubwordBags
from flowsieve.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents, random_words, table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nincompoop", "blockhead", "scoundrel"]


def make_sentence(seed: int, *extra_words: str) -> str:
    return " ".join([*random_words(seed, 40, vocabulary=300), *extra_words])


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, make_sentence(doc_id, *rng.choices(INSULTS, k=2 * toxic)))
        for doc_id, toxic in labels
    ]
    edge_case_rows = [rows[0], (400, None), (401, ""), (None, "no id")]
    edge_case_labels = [labels[0], (400, 0), (401, None), (None, 1), (999, 1), (1, 7)]
    return make_documents(spark, rows + edge_case_rows), table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, ToxicitySettings(max_examples=300))


def scores(spark, model, texts) -> list[float]:
    scored_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in collect_sorted(scored_df)]


def test_subwords_include_whole_word_and_character_ngrams():
    bags = SubwordBags.of(pa.array(["Été, ... été!", None, "", "abcde"]))
    text_indices, _, counts = bags.counts()

    assert bags.sums().tolist() == [2 * (1 + 3 + 2 + 1), 0, 0, 1 + 5 + 4 + 3 + 2]
    assert counts[text_indices == 0].tolist() == [2] * 7


def test_unseen_misspelled_insults_score_as_toxic(spark, model):
    misspelled_text = make_sentence(
        1000, "Nincompooop!", "blokhead", "sc0undrel", "blockheads"
    )
    toxic_suffix_text = " ".join([make_sentence(1001)] * 2000 + INSULTS * 2000)

    assert min(scores(spark, model, [misspelled_text, toxic_suffix_text])) > 0.7
    assert max(scores(spark, model, [make_sentence(1000), "", None])) < 0.3
    # Sharing the trigram "hea" with an insult must not be enough to flag a text.
    assert scores(spark, model, ["unheard of words"])[0] < 0.5


def test_score_matches_softmax_of_averaged_embeddings(spark, model):
    text = make_sentence(1, "blockhed")
    bucket_counts = SubwordBags.of(pa.array([text])).counts()[1:]
    embeddings = dict(zip(model.buckets, model.embeddings))
    embedding_sum = sum(
        n * embeddings[bucket]
        for bucket, n in zip(*bucket_counts)
        if bucket in embeddings
    )
    exp_logits = np.exp(
        embedding_sum / (bucket_counts[1].sum() + 200) @ model.weights + model.bias
    )

    assert scores(spark, model, [text]) == pytest.approx(
        [exp_logits[1] / exp_logits.sum()]
    )


def test_fit_is_independent_of_partitioning(examples, model):
    refitted_model = fit_toxicity(
        *(df.repartition(5) for df in examples), ToxicitySettings(300)
    )

    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    clean_rows = [
        (None, make_sentence(1)),
        (1, None),
        (2, ""),
        (3, make_sentence(3)),
        (3, make_sentence(3)),
    ]
    docs_df = make_documents(spark, [*clean_rows, (4, "You blockhead.")])

    assert drop_toxic(docs_df, model).columns == docs_df.columns
    assert collect_sorted(drop_toxic(docs_df, model), "doc_id", "text") == clean_rows
    assert drop_toxic(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, examples, labels):
    neutral_model = fit_toxicity(examples[0], table(spark, labels, LABELS_SCHEMA))

    assert scores(spark, neutral_model, ["blockhead", None]) == [0.5, 0.5]


def test_query_is_accurate_on_held_out_labels(spark, plain_tables):
    data_dir = str(Path(plain_tables).with_name("sf0.01"))
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scored_df.where("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(collect_sorted(held_out_df, "predicted", "toxic")).T

    assert predicted[toxic == 1].mean() > 0.7 and predicted[toxic == 0].mean() < 0.02
    for doc_id, is_held_out, score, is_flagged in collect_sorted(scored_df):
        assert is_held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        assert 0 <= score <= 1 and is_flagged == (score >= 0.7)
