"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.frames import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "term position words block key tile fingerprint component_id n n_tokens shard score rank "
    "start end spans cuts row bucket content payload host verdict part number segment band"
).split()


def random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("?") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(create_local_df(spark, rows, schema).repartition(3))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
