"""Rule-based URL filtering with a model fallback for URLs that match no rule.

URLs that match a rule are the training data for :class:`flowsieve.llm.url_model.UrlModel`,
which then classifies the rest. Only DataFrame functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.text import lower_ascii
from flowsieve.llm.url_model import UrlModel
from flowsieve.llm.workspace import Workspace, materialize_to_parquet

ALLOW, BLOCK = "allow", "block"
THRESHOLD = 0.9

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII
    letters lowercased."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Classify the ``url`` of each row in ``pages`` as allowed or blocked.

    ``rules`` (verdict, host, path) may be of any size. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest match takes precedence, with ties going
    to block rules; rules containing a null are ignored. An unmatched URL is blocked if its
    ``reject_probability`` under ``model`` is at least ``threshold``. By default, the model is
    fitted on the URLs that match a rule.

    Adds these columns, replacing any of the same name: ``host``, ``path``, ``rule`` (the matched
    rule's host and path, or null), ``verdict``, ``difference`` and ``reject_probability``. A null
    URL is treated as an empty string, and a URL without ``://`` has an empty host and path.
    """
    url = F.coalesce(pages.url, F.lit(""))
    with Workspace(pages.sparkSession, "url-filter") as workspace:
        urls = workspace.store(
            pages.select(url.alias("url"))
            .distinct()
            .withColumns(
                {"host": extract_host(F.col("url")), "path": path(F.col("url"))}
            )
        )
        rule_matches = workspace.store(_match_longest_rules(urls, rules, workspace))
        model = model or UrlModel.fit(
            rule_matches.withColumn("rejected", F.col("verdict") == BLOCK)
        )
        model_verdict = F.when(
            F.col("reject_probability") >= threshold, BLOCK
        ).otherwise(ALLOW)
        verdicts = materialize_to_parquet(
            urls.join(model.score(urls), "url")
            .join(rule_matches, "url", "left")
            .withColumn("verdict", F.coalesce("verdict", model_verdict)),
            "url-verdicts",
        )
    return (
        pages.drop(*verdicts.columns[1:])
        .join(verdicts, url == verdicts.url)
        .drop(verdicts.url)
    )


def _match_longest_rules(
    urls: DataFrame, rules: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (url, rule, verdict) for each URL's longest matching rule, using an equi-join of
    host suffixes with rule hosts."""
    rules = workspace.lookup(
        rules.select(
            "verdict",
            lower_ascii(F.col("host")).alias("domain"),
            F.col("path").alias("prefix"),
        ).dropna()
    )
    max_labels = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
    )
    rule = F.concat("domain", "prefix").alias("rule")
    priority = F.struct(F.length(rule), F.col("verdict") == BLOCK, rule, "verdict")
    return (
        urls.withColumn("depth", F.explode(depths))
        .withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
        .join(rules, "domain")
        .where(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _count_host_labels(column_name: str) -> Column:
    return F.regexp_count(column_name, F.lit(r"\.")) + 1
