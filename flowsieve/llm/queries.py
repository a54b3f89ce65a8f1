"""Queries that run the operators on a folder of corpus tables, each named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import broadcast_if_small
from flowsieve.llm import toxicity
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.packing import pack_documents
from flowsieve.llm.passages import find_duplicate_passages
from flowsieve.llm.pii import pii_spans
from flowsieve.llm.pii_parsers import BASE_DETECTORS
from flowsieve.llm.simhash import find_near_duplicates, simhash
from flowsieve.llm.tokens import Tokenizer
from flowsieve.llm.top_k import top_k
from flowsieve.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from flowsieve.llm.warc import read_warc, resolve_revisits, write_warc
from flowsieve.llm.workspace import materialize_to_parquet
from flowsieve.session import new_run_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_corpus_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the corpus, holding out a third of the labels for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk. No sequence
    contains two documents from the same near-duplicate group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    component_map = F.map_from_entries(
        F.collect_set(F.struct("fingerprint", "component_id"))
    )
    is_ambiguous = F.min("component_id") < F.max("component_id")
    duplicates = (
        find_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(
            F.min("component_id").alias("lowest"),
            F.when(is_ambiguous, component_map).alias("torn"),
        )
        .where("doc_id != lowest")
    )
    # Rows that share an id can belong to different groups, so disambiguate them by fingerprint.
    fingerprint = simhash(F.when(F.col("torn").isNotNull(), F.col("text")))
    clustered_docs = docs.join(
        broadcast_if_small(materialize_to_parquet(duplicates, "copies")),
        "doc_id",
        "left",
    ).withColumn(
        "component_id",
        F.coalesce(F.try_element_at("torn", fingerprint), "lowest", "doc_id"),
    )
    return pack_documents(clustered_docs, Tokenizer(spark), cluster="component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding by dot product.

    Embeddings are first quantized in steps of 1/64, and self-matches are excluded.
    """
    embedding = F.col("embedding").cast("array<double>")
    vectors = (
        read_table(spark, folder, "embeddings")
        .where(F.forall(embedding, lambda x: F.abs(x) < float("inf")))
        .select(
            "vec_id",
            F.transform(embedding, lambda x: F.floor(64 * x)).alias("embedding"),
        )
    )
    return top_k(
        vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20, exclude_self=True
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of 50 or more words duplicated exactly or nearly from an earlier document."""
    return find_duplicate_passages(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by ``URL_RULES`` or a model trained on them."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict", "difference", "reject_probability"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base detector kinds."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs_with_spans = read_table(spark, folder, "documents").withColumn(
        "spans", pii_spans("text")
    )
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC with deduplicated payloads, and list the resulting records."""
    archive_folder = new_run_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_folder)
    records = read_warc(spark, archive_folder).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    listing = materialize_to_parquet(records, "warc-listing")
    return resolve_revisits(
        listing, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    score = fit_corpus_toxicity_model(spark, folder).score("text")
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))
    )
