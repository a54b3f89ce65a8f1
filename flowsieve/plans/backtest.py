"""Walk-forward backtesting: refit a model every Monday and evaluate it on the week ahead."""

from dataclasses import replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import (
    aggregate,
    collect_at_most,
    run_concurrently,
    max_concurrent_fits,
    create_local_df,
)
from flowsieve.functions.labels import NORMAL
from flowsieve.layout import FeatureLayout
from flowsieve.models import KMeansSettings
from flowsieve.operators.assignment import assign_to_clusters
from flowsieve.operators.kmeans import fit_kmeans
from flowsieve.operators.points import get_default_partition_count
from flowsieve.operators.profiles import build_contingency_table, with_predicted_class
from flowsieve.operators.splits import IS_TEST, IS_TRAIN
from flowsieve.plans.training import prepare

MAX_WEEKS = 10_000

_WEEK_START_SQL = "date_sub(date(started_at), weekday(date(started_at)))"


def _evaluate_week(
    timed: DataFrame, layout: FeatureLayout, settings: KMeansSettings, monday: date
) -> tuple:
    # Simple timestamp predicates are pushed down to the scan, so later files are skipped.
    week_start = F.lit(str(monday)).cast(timed.schema["started_at"].dataType)
    history_df = timed.where(
        F.col("started_at") < week_start + F.expr("interval 7 days")
    )
    split = F.when(F.col("started_at") < week_start, "train").otherwise("test")
    points = prepare(history_df.withColumn("split", split), layout).carrying(
        "class_name", "split"
    )
    model = fit_kmeans(points.where(IS_TRAIN), settings)
    counts_df = with_predicted_class(
        build_contingency_table(assign_to_clusters(points, model), ["split"])
    )
    conditions = [
        IS_TRAIN,
        IS_TEST,
        f"{IS_TEST} and predicted_class = class_name",
        f"{IS_TEST} and class_name = '{NORMAL}' and predicted_class != '{NORMAL}'",
        f"{IS_TEST} and class_name != '{NORMAL}' and predicted_class = '{NORMAL}'",
    ]
    totals = counts_df.selectExpr(
        *(f"sum(if({condition}, n_rows, 0))" for condition in conditions)
    ).first()
    return monday, *totals[:2], list(model.centres), *totals[2:]


def backtest_weekly(
    labelled_df: DataFrame,
    layout: FeatureLayout,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Evaluate each non-empty week after the first using a model trained on all earlier weeks.

    ``labelled_df`` holds complete rows with ``conn_id``, ``class_name`` and ``started_at``; rows
    with a null timestamp are dropped. Preprocessing, centres and cluster labels are fitted on past
    data only.
    """
    spark = labelled_df.sparkSession
    timestamped_df = labelled_df.where("started_at is not null")
    weekly_counts_df = aggregate(
        timestamped_df.selectExpr(f"{_WEEK_START_SQL} as monday"),
        ["monday"],
        n_rows="count(*)",
    )
    weeks = sorted(collect_at_most(weekly_counts_df, MAX_WEEKS, "weeks"))
    jobs = []
    for week, n_train in zip(weeks[1:], accumulate(week.n_rows for week in weeks)):
        week_settings = replace(
            settings,
            n_partitions=settings.n_partitions or get_default_partition_count(n_train),
        )
        jobs.append(
            partial(_evaluate_week, timestamped_df, layout, week_settings, week.monday)
        )
    rows = run_concurrently(
        spark, jobs, max_concurrent_fits(spark, sum(week.n_rows for week in weeks))
    )
    schema = (
        "week_start date, n_train bigint, n_test bigint, centres array<array<double>>, "
        "n_correct bigint, n_false_alarms bigint, n_missed bigint"
    )
    return create_local_df(spark, rows, schema)
