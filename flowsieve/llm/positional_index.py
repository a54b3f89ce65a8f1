"""A positional inverted index over a corpus, built and searched with DataFrame functions only.

The index is partitioned by document. Each task writes the postings of its own documents as a
segment clustered by term, so building needs no shuffle and frequent terms cause no skew. A search
subtracts each phrase term's offset from its positions and intersects the posting lists, rarest
first, so common terms are only looked up for the remaining candidate matches.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.text import lower_ascii
from flowsieve.llm.workspace import (
    Workspace,
    select_id_and_text,
    materialize_to_parquet,
)

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term appended after a document's last word. Its position is the word count.
_END_SENTINEL = ""
_POSTING_SCHEMA = "term string, doc_id long, position int"
# The join key includes a position block, so that long documents do not skew the join.
_BLOCK_BITS = 6
MAX_SLOP = 20


def words(text: Column | str) -> Column:
    """Split a text into words, preserving case."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting (term, doc_id, position) per word. Terms have A-Z lower-cased."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> Self:
        """Index ``docs`` (doc_id, text) into a new folder.

        Null text is treated as empty, rows with a null id are dropped, and rows that share an id
        count as one document.
        """
        tokens = F.posexplode(F.array_append(words("text"), _END_SENTINEL)).alias(
            "position", "word"
        )
        postings = (
            select_id_and_text(docs)
            .select("doc_id", tokens)
            .select(lower_ascii(F.col("word")).alias("term"), "doc_id", "position")
        )
        # A single integer sort key lets Spark use radix sort.
        postings.sortWithinPartitions(F.hash("term")).write.parquet(
            folder, compression="zstd"
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load an existing index from ``folder``."""
        return cls(spark.read.schema(_POSTING_SCHEMA).parquet(folder))

    def document_lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        sentinels = self.postings.where(F.col("term") == _END_SENTINEL)
        return sentinels.groupBy("doc_id").agg(F.max("position").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find matches (phrase_id, doc_id, start, exact) of ``phrases`` (unique phrase_id, terms).

        A phrase matches at ``start`` if, for every i, its i-th term occurs at ``start + i`` or up
        to ``slop`` positions later, and at least one term is not displaced. The match is ``exact``
        if no term is displaced. An empty phrase never matches.
        """
        if not 0 <= slop <= MAX_SLOP:
            raise ValueError(f"slop must be between 0 and {MAX_SLOP}.")
        with Workspace(phrases.sparkSession, "phrase-search") as workspace:
            plans = workspace.store(self._rarest_first(phrases, workspace))
            anchors = workspace.lookup(
                plans.select("phrase_id", F.inline(F.slice("plan", 1, 1)))
            )
            start = F.col("position") - F.col("offset")
            candidates = self.postings.join(anchors, "term").select(
                "phrase_id", "doc_id", start.alias("anchor")
            )
            for terms in (F.slice("plan", 1, 2), F.col("plan")):
                query_terms = plans.select(
                    "phrase_id", F.size(terms).alias("n_terms"), F.inline(terms)
                )
                candidates = self._intersect(
                    workspace.store(candidates), query_terms, slop, workspace
                )
            return materialize_to_parquet(
                _find_phrase_matches(candidates, slop), "phrase-matches"
            )

    def _rarest_first(self, phrases: DataFrame, workspace: Workspace) -> DataFrame:
        """Sort each phrase's (frequency, offset, term) list. Drop phrases with unindexed terms."""
        terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        frequencies = (
            self.postings.join(
                workspace.lookup(terms.select("term").distinct()), "term", "semi"
            )
            .groupBy("term")
            .agg(F.count("*").alias("frequency"))
        )
        plan = F.sort_array(F.collect_list(F.struct("frequency", "offset", "term")))
        return (
            terms.join(workspace.lookup(frequencies), "term", "left")
            .groupBy("phrase_id")
            .agg(plan.alias("plan"))
            .where(F.col("plan")[0].frequency.isNotNull())
        )

    def _intersect(
        self,
        candidates: DataFrame,
        query_terms: DataFrame,
        slop: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Keep the ``candidates`` that match all ``query_terms`` of their phrase.

        ``anchor`` is the start position implied by the rarest term. That term may itself be
        displaced, so bit b of each mask represents the start ``anchor - b``. The bit is set in
        ``near`` if all terms are within the slop, in ``tight`` if at least one term is not
        displaced, and in ``exact`` if no term is displaced.
        """
        keys = ["phrase_id", "doc_id", "anchor"]
        query_terms = workspace.lookup(query_terms)
        position = F.col("position")
        expected = F.col("anchor") + F.col("offset")
        blocks = F.sequence(
            F.shiftright(expected - slop, _BLOCK_BITS),
            F.shiftright(expected + slop, _BLOCK_BITS),
        )
        probes = (
            candidates.select(keys)
            .join(query_terms, "phrase_id")
            .withColumn("block", F.explode(blocks))
        )
        # Join on terms first: they are few, while the candidate ids may be too many to broadcast.
        candidate_postings = (
            self.postings.join(
                workspace.lookup(query_terms.select("term").distinct()), "term"
            )
            .join(workspace.lookup(candidates.select("doc_id").distinct()), "doc_id")
            .withColumn("block", F.shiftright(position, _BLOCK_BITS))
        )
        # The starts that a posting matches form a run of bits; the highest is the earliest start.
        displacement = position - expected
        exact_mask = F.when(displacement <= 0, _shift_left(1, -displacement)).otherwise(
            0
        )
        near_mask = F.shiftright(
            _shift_left((2 << slop) - 1, slop - displacement), slop
        )
        term_masks = (
            probes.join(candidate_postings, ["doc_id", "term", "block"])
            .where(F.abs(displacement) <= slop)
            .groupBy(*keys, "n_terms", "offset")
            .agg(
                F.bit_or(near_mask).alias("near"), F.bit_or(exact_mask).alias("on_time")
            )
        )
        return (
            term_masks.groupBy(*keys, "n_terms")
            .agg(
                F.count("*").alias("n_found"),
                F.bit_and("near").alias("near"),
                F.bit_or("on_time").alias("tight"),
                F.bit_and("on_time").alias("exact"),
            )
            .where((F.col("n_found") == F.col("n_terms")) & (F.col("near") != 0))
        )


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), n_bits)


def _find_phrase_matches(candidates: DataFrame, slop: int) -> DataFrame:
    def has_bit(mask: str) -> Column:
        return F.getbit(mask, "back") == 1

    return (
        candidates.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(slop))))
        .where(has_bit("near") & has_bit("tight"))
        .groupBy(
            "phrase_id", "doc_id", (F.col("anchor") - F.col("back")).alias("start")
        )
        .agg(F.max(has_bit("exact")).alias("exact"))
    )
