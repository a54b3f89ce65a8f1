"""Detect training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.positional_index import PositionalIndex, words
from flowsieve.llm.text import lower_ascii
from flowsieve.llm.workspace import Workspace, materialize_to_parquet

WINDOW_WORDS = 10
SLOP = 2


def item_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each word n-gram; a shorter item yields one window."""
    items = benchmark.select(
        "item_id", words(lower_ascii(F.col("text"))).alias("words")
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))
    )
    return (
        items.where(F.size("words") > 0)
        .withColumn("first", F.explode(start_positions))
        .select("item_id", F.slice("words", "first", n).alias("terms"))
    )


def compute_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return one row per indexed document with its overlap with ``benchmark`` (item_id, text).

    ``n_hit`` counts how many of its ``n_words`` are covered by an exact window match, and
    ``contaminated`` is true if any are. ``item_ids`` lists the exactly matched items, sorted.
    ``near_item_ids`` lists additional items that match only within ``slop`` positions, for example
    after a word was inserted or two were swapped.

    Null and empty items match nothing and duplicate items count once. An item with a null id
    contributes to ``n_hit`` but is not listed.
    """
    with Workspace(benchmark.sparkSession, "contamination") as workspace:
        windows = workspace.store(item_windows(benchmark, n).distinct())
        phrases = workspace.store(
            windows.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        matches = index.search(phrases, slop)
        lengths = workspace.lookup(
            phrases.select("phrase_id", F.size("terms").alias("length"))
        )
        item_lookup = workspace.lookup(
            windows.join(phrases, "terms").select("phrase_id", "item_id")
        )

        def collect_ids(condition: Column) -> Column:
            return F.sort_array(F.collect_list(F.when(condition, F.col("item_id"))))

        matched_items = (
            matches.join(item_lookup, "phrase_id")
            .groupBy("doc_id", "item_id")
            .agg(F.max("exact").alias("exact"))
            .groupBy("doc_id")
            .agg(
                collect_ids(F.col("exact")).alias("exact"),
                collect_ids(~F.col("exact")).alias("near"),
            )
        )
        hit_counts = _count_covered_words(
            matches.where("exact").join(lengths, "phrase_id")
        )
        report = (
            index.document_lengths()
            .join(hit_counts, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .select(
                "doc_id",
                F.col("n_words").cast("long"),
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.col("n_hit").isNotNull().alias("contaminated"),
                F.coalesce("exact", F.array()).alias("item_ids"),
                F.coalesce("near", F.array()).alias("near_item_ids"),
            )
        )
        return materialize_to_parquet(report, "contamination")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Run :func:`compute_contamination` on ``docs`` (doc_id, text) using a temporary index."""
    with Workspace(docs.sparkSession, "index") as workspace:
        return compute_contamination(
            PositionalIndex.build(docs, workspace.new_path()), benchmark, n, slop
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS
) -> DataFrame:
    """Return rows with no exact match, unchanged. Null ids cannot be checked and are dropped."""
    clean_docs = find_contamination(docs, benchmark, n, slop=0).where(
        "not contaminated"
    )
    return docs.join(clean_docs, docs.doc_id == clean_docs.doc_id, "left_semi")


def _count_covered_words(matches: DataFrame) -> DataFrame:
    end = F.col("start") + F.col("length")
    window_spec = Window.partitionBy("doc_id").orderBy("start", "length")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(end - F.greatest("start", prev_max_end), F.lit(0))
    return (
        matches.select("doc_id", n_new_words.alias("n"))
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_hit"))
    )
