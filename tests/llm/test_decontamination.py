import random
import re
from hashlib import sha256

import pytest

from flowsieve.frames import create_local_df
from flowsieve.llm import queries
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.positional_index import PositionalIndex
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents, random_words, table

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path):
    rng, slop = random.Random(1), 2
    texts = {i: rng.choices("abcde", [9, 5, 3, 2, 1], k=150) for i in range(6)}
    phrases = {i: rng.choices("abcde", k=1 + i % 6) for i in range(24)}
    phrases |= {24: ["a", "z"], 25: []}
    expected = set()
    for phrase_id, terms in phrases.items():
        for doc_id, words in texts.items():
            word_by_position = dict(enumerate(words))
            for start in range(-slop, len(words)):
                term_offsets = [
                    {
                        offset
                        for offset in range(slop + 1)
                        if word_by_position.get(start + i + offset) == term
                    }
                    for i, term in enumerate(terms)
                ]
                if all(term_offsets) and any(0 in offsets for offsets in term_offsets):
                    expected.add(
                        (
                            phrase_id,
                            doc_id,
                            start,
                            all(0 in offsets for offsets in term_offsets),
                        )
                    )

    folder = str(tmp_path / "index")
    PositionalIndex.build(
        make_documents(spark, [(i, " ".join(t)) for i, t in texts.items()]), folder
    )
    phrases_df = create_local_df(
        spark, phrases.items(), "phrase_id long, terms array<string>"
    )

    assert collect_sorted(
        PositionalIndex.open(spark, folder).search(phrases_df, slop)
    ) == sorted(expected)


def test_handles_edge_case_documents_and_items(spark):
    item = random_words(1, 14)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (2, "Écho, ÉCHO"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "lost item"), (10, " ".join(item[2:12])), (11, "the " * 10)]
    docs = [
        (0, None),
        (1, ""),
        (2, "start_" + "-".join(item).upper()),
        (3, " ".join(item[:9])),
        (4, "Écho Écho écho écho"),
        (5, " ".join([*item[:7], "inserted", *item[7:]])),
        (6, " ".join([*random_words(2, 50_000), *item])),
        (7, "a lost item"),
        (8, "the " * 300),
    ]
    docs_df = make_documents(spark, [*docs, docs[2], (None, " ".join(item))])
    report = find_contamination(docs_df, table(spark, items, ITEMS_SCHEMA))
    expected = list(brute_force_contamination(docs, items))

    assert collect_sorted(report, "doc_id", "n_words", "n_hit", "item_ids") == expected
    assert collect_sorted(report.where("contaminated"), "doc_id") == [
        (2,),
        (4,),
        (6,),
        (7,),
        (8,),
    ]
    assert collect_sorted(report.where("doc_id = 5"), "near_item_ids") == [([1, 10],)]


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_inputs(spark, docs, items):
    report = find_contamination(
        make_documents(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )

    assert collect_sorted(report) == [(1, 2, 0, False, [], [])] * len(docs)


def test_query_matches_brute_force(spark, plain_tables):
    docs = collect_sorted(
        queries.read_table(spark, plain_tables, "documents"), "doc_id", "text"
    )
    items = collect_sorted(queries.read_table(spark, plain_tables, "benchmark"))
    expected = [
        (
            *row,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            row[2] > 0,
        )
        for *row, ids in brute_force_contamination(docs, items)
    ]
    actual = collect_sorted(queries.benchmark_contamination(spark, plain_tables))

    assert any(row[-1] for row in expected)
    assert [row[:6] for row in actual] == expected
