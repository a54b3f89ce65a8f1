"""Convert raw documents into packed training sequences in five stages.

Each stage takes the session, the previous stage's output and the corpus table directory. Its
output is materialized before the next stage reads it, so losing an executor only recomputes tasks
from one stage. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.packing import pack_documents
from flowsieve.llm.pii import redact
from flowsieve.llm.queries import read_table, fit_corpus_toxicity_model
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.llm.tokens import Tokenizer
from flowsieve.llm.toxicity import drop_toxic
from flowsieve.llm.workspace import materialize_to_parquet
from flowsieve.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled corpus.

    Null text is scored as empty text.
    """
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each SimHash group.

    Null and empty texts form one group. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or have a null id.

    Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept; null text stays null."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences. Null or empty text yields only an end-of-text token."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence layout."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, writing each stage's output to Parquet."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder; gets a table per stage"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    docs = read_table(spark, args.tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, args.tables).write.parquet(f"{args.output}/{name}")
        docs = spark.read.parquet(f"{args.output}/{name}")
        print(f"{name}: {docs.count():,} rows")


if __name__ == "__main__":
    main()
