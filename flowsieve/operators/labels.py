"""Class labels, deterministic class indexing and label corrections from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, collect_at_most, prepare_lookup
from flowsieve.functions.labels import NORMAL, parse_class_name, has_class
from flowsieve.models import MAX_CLASSES
from flowsieve.operators.ranks import with_running_totals

# Field order matters: max() picks the latest review, breaking ties by the highest review_id.
REVIEW_STRUCT = "struct(reviewed_at, review_id, class_name)"


def with_class(df: DataFrame) -> DataFrame:
    """Filter to rows whose label contains a class and add the parsed ``class_name``."""
    return df.where(has_class()).withColumn("class_name", parse_class_name())


def _with_share_and_index(counts: DataFrame) -> DataFrame:
    order = [F.desc("n_rows"), F.asc("class_name")]
    totals = with_running_totals(counts, [], order, {"classes": "1", "rows": "n_rows"})
    return totals.selectExpr(
        *counts.columns,
        "n_rows / rows_total as share",
        "int(classes_so_far - 1) as class_index",
    )


def class_dictionary(labelled_df: DataFrame) -> DataFrame:
    """Return one row per class with ``n_rows``, ``share`` and a deterministic ``class_index``.

    Classes are indexed from 0 by descending count, with ties broken by name in code point order.
    """
    return _with_share_and_index(
        aggregate(labelled_df, ["class_name"], n_rows="count(*)")
    )


def build_class_dictionary_from_counts(counts: DataFrame) -> DataFrame:
    """Like :func:`class_dictionary`, for input with pre-aggregated ``n_rows`` counts."""
    return _with_share_and_index(
        aggregate(counts, ["class_name"], n_rows="sum(n_rows)")
    )


def get_class_names(dictionary: DataFrame) -> list[str]:
    """Return the names in a class dictionary, ordered by ``class_index``."""
    rows = collect_at_most(
        dictionary.select("class_index", "class_name"), MAX_CLASSES, "classes"
    )
    return [row.class_name for row in sorted(rows)]


def compute_label_distribution(df: DataFrame, top_n: int = 23) -> DataFrame:
    """Build the class dictionary, flagging the largest classes and counting raw label variants."""
    label_counts = with_class(aggregate(df, ["label"], n_rows="count(*)"))
    counts = aggregate(
        label_counts, ["class_name"], n_rows="sum(n_rows)", n_spellings="count(*)"
    )
    return _with_share_and_index(counts).selectExpr(
        "class_name",
        "n_rows",
        "share",
        "class_index",
        f"class_index < {top_n:d} as in_top_{top_n:d}",
        f"class_name = '{NORMAL}' as is_normal",
        "n_spellings",
    )


def with_class_index(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``class_index``, which is null for classes missing from the dictionary."""
    index_lookup = prepare_lookup(dictionary.select("class_name", "class_index"))
    return df.join(index_lookup, "class_name", "left")


def encode_labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``class_name``, ``class_index``, the attack flag ``binary_label`` and an ``outcome``.

    The outcome is ``known``, ``unseen`` or ``no_class``. Unseen labels are flagged, not rejected.
    """
    return with_class_index(
        df.withColumn("class_name", parse_class_name()), dictionary
    ).selectExpr(
        "*",
        f"int(class_name != '{NORMAL}') as binary_label",
        """case when class_name is null then 'no_class'
                when class_index is null then 'unseen'
                else 'known'
           end as outcome""",
    )


def get_latest_reviews(labelled_reviews: DataFrame) -> DataFrame:
    """Return the latest review for each connection, breaking ties by the highest ``review_id``.

    Uses an aggregate instead of a window so that skewed keys are reduced before the shuffle.
    """
    latest = aggregate(labelled_reviews, ["conn_id"], latest=f"max({REVIEW_STRUCT})")
    return latest.select("conn_id", "latest.*")


def filter_reviewed_rows(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct rows that have at least one review with a class."""
    return df.distinct().join(
        with_class(reviews).select("conn_id").distinct(), "conn_id", "semi"
    )


def with_reviewed_class(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Overwrite each connection's ``class_name`` with the class from its latest review, if any."""
    latest = get_latest_reviews(with_class(reviews)).selectExpr(
        "conn_id", "class_name as _reviewed"
    )
    return (
        df.join(latest, "conn_id", "left")
        .withColumn("class_name", F.coalesce("_reviewed", "class_name"))
        .drop("_reviewed")
    )
