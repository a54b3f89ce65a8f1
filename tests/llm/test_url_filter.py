"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import queries
from flowsieve.llm.url_filter import classify_urls, create_rules_df
from flowsieve.llm.url_model import Calibration, UrlModel
from tests.comparing import collect_sorted
from tests.llm.corpus import uses_python_udf, table

PAGES_SCHEMA = "page_id long, url string"


def iter_ngram_contexts(url: str, order: int):
    padded = "\x02" * order + url.lower() + "\x03"
    for pos in range(order, len(padded)):
        yield [padded[pos - n : pos] for n in range(order + 1)], padded[pos]


def mean_log_likelihood_ratio(url: str, labelled_urls, order: int) -> float:
    counts = defaultdict(Counter)
    for example, rejected in labelled_urls:
        for contexts, symbol in iter_ngram_contexts(example, order):
            for context in contexts:
                counts[rejected, context][symbol] += 1
    log_ratios = []
    for contexts, symbol in iter_ngram_contexts(url, order):
        p = {False: 1 / 256, True: 1 / 256}
        for context in contexts:
            if counts[False, context].total() + counts[True, context].total() >= 2:
                for label in p:
                    if freqs := counts[label, context]:
                        p[label] = (freqs[symbol] + len(freqs) * p[label]) / (
                            freqs.total() + len(freqs)
                        )
        log_ratios.append(math.log(p[True] / p[False]))
    return sum(log_ratios) / len(log_ratios)


def test_model_matches_reference_and_generalises(spark):
    rng = random.Random(1)
    stems = {
        True: ["casino", "pills", "bets", "win"],
        False: ["news", "library", "wiki", "garden"],
    }
    examples = [
        (f"https://{'-'.join(rng.sample(stems[rejected], 2))}.example/{i}", rejected)
        for i, rejected in enumerate(rng.choices([True, False], k=200))
    ]
    labelled_df = table(
        spark, [*examples, examples[0], (None, True)], "url string, rejected boolean"
    )
    train_rows = set(
        collect_sorted(
            labelled_df.dropna().where("pmod(xxhash64(url), 5) != 0"), "url", "rejected"
        )
    )
    unseen_urls = [
        "",
        "http://LIBRARY-garden.test/é🙂",
        "https://casino-bets-win.example/x",
    ]

    scores = collect_sorted(
        UrlModel.fit(labelled_df, order=3).score(
            table(spark, enumerate(unseen_urls), PAGES_SCHEMA)
        )
    )

    assert [row[1] for row in scores] == pytest.approx(
        [mean_log_likelihood_ratio(url, train_rows, 3) for url in unseen_urls]
    )
    assert scores[1][2] < 0.1 and scores[2][2] > 0.9


def test_calibration_recovers_a_logistic_curve():
    reject_rates = {
        x / 10: 1 / (1 + math.exp(-3 * (x / 10 - 1))) for x in range(-10, 31)
    }
    histogram = [(x, True, round(1e6 * rate)) for x, rate in reject_rates.items()]
    histogram += [
        (x, False, round(1e6 * (1 - rate))) for x, rate in reject_rates.items()
    ]

    assert Calibration.fit(histogram) == pytest.approx((3, -3), abs=0.01)
    assert Calibration.fit([(0.5, True, 3)]) == Calibration.fit([]) == Calibration()
    assert Calibration.fit([(0.5, True, 3), (0.5, False, 3)]) == Calibration()


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    expected = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "s://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x?u=http://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, None),
        "http://"
        + "a." * 20_000
        + "com/": ("a." * 20_000 + "com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = table(spark, [*enumerate(expected)] * 2, PAGES_SCHEMA)
    classified_df = classify_urls(pages_df, create_rules_df(spark, queries.URL_RULES))
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )

    actual = collect_sorted(rule_verdicts_df, "url", "host", "path", "rule", "verdict")
    assert Counter(actual) == {(url, *row): 2 for url, row in expected.items()}
    assert set(collect_sorted(classified_df, "verdict", "score")) == {
        ("allow", "?"),
        ("block", "?"),
    }
    assert not uses_python_udf(classified_df)


@pytest.mark.parametrize("rows", [[], [(None, "http://a.example/")]])
def test_allows_all_urls_without_rules(spark, rows):
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), create_rules_df(spark, [])
    )

    assert collect_sorted(classified_df, "verdict", "reject_probability") == [
        ("allow", 0.5)
    ] * len(rows)


def test_query_classifies_every_page(spark, plain_tables):
    verdicts_df = queries.url_verdicts(spark, plain_tables)
    pages_df = queries.read_table(spark, plain_tables, "pages")

    assert collect_sorted(verdicts_df, "page_id") == collect_sorted(pages_df, "page_id")
    for _, host, path, rule, verdict, _, probability in collect_sorted(verdicts_df):
        matching_rules = {
            domain + prefix: action
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == matching_rules.get(
            rule, "block" if probability >= 0.9 else "allow"
        )
