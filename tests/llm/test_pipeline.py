"""Tests for the corpus pipeline. All documents, insults and email addresses are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from flowsieve.frames import create_local_df
from flowsieve.llm.workspace import Workspace
from tests.comparing import collect_sorted
from tests.llm.corpus import random_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = " ".join(random_words(7, 20))


def text(seed: int, suffix: str = "") -> str:
    return " ".join([*random_words(seed, 60, vocabulary=300), suffix])


CLEAN_TEXTS = {doc_id: text(doc_id) for doc_id in range(60)}
TOXIC_TEXTS = {doc_id: text(doc_id, "blockhead nincompoop") for doc_id in range(60, 80)}
EDGE_CASE_TEXTS = {
    80: CLEAN_TEXTS[3].upper(),
    81: text(81, QUESTION),
    82: text(82, "jo@mail.example"),
    83: None,
    84: "",
    85: " ".join(random_words(85, 30_000, vocabulary=300)),
    None: text(86),
}
ROWS = [
    (doc_id, text, None, None, None)
    for doc_id, text in (CLEAN_TEXTS | TOXIC_TEXTS | EDGE_CASE_TEXTS).items()
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": ([*ROWS, ROWS[0]], DOCUMENTS_SCHEMA),
        "labels": (
            [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in range(80)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs_df = table(spark, [*ROWS, ROWS[0]], DOCUMENTS_SCHEMA)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, corpus).checkpoint()
        assert output_df.columns == docs_df.columns
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in set(collect_sorted(docs_df, "doc_id"))
                - set(collect_sorted(output_df, "doc_id"))
            }
        )
        docs_df = output_df

    masked_text = text(82, "[EMAIL]")
    assert dropped_ids == [set(TOXIC_TEXTS), {80, 84, None}, {81}, set()]
    assert collect_sorted(
        docs_df.where("doc_id in (0, 82, 83)"), "doc_id", "text", "n_chars"
    ) == [
        (0, CLEAN_TEXTS[0], len(CLEAN_TEXTS[0])),
        (82, masked_text, len(masked_text)),
        (83, None, None),
    ]


def test_pipeline_packs_exactly_the_retained_documents(spark, corpus):
    layout_df = corpus_pipeline.run(spark, corpus)

    assert {doc_id for (doc_id,) in collect_sorted(layout_df, "doc_id")} == {
        *CLEAN_TEXTS,
        82,
        83,
        85,
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus).isEmpty()


def test_workspace_cleans_up_only_its_own_directory(spark):
    with Workspace(spark, "outer") as outer:
        outer_df = outer.store(spark.range(3))
        with Workspace(spark, "inner") as inner:
            inner.store(spark.range(3))
            inner_dir = Path(inner.new_path()).parent
            assert inner_dir.exists()

        assert not inner_dir.exists() and outer_df.count() == 3
