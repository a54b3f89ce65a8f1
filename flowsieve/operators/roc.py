"""Anomaly scoring by distance from normal traffic, and ROC metrics for any score.

The metrics take one row per connection with its ``class_name`` and ``score``. They pre-aggregate
row counts per score before shuffling and never generate row pairs.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, materialize, prepare_lookup
from flowsieve.functions.labels import NORMAL
from flowsieve.functions.sql import array_of, double_literal, quoted
from flowsieve.models import ClusterModel
from flowsieve.operators.assignment import assign_to_clusters
from flowsieve.operators.points import Points
from flowsieve.operators.ranks import (
    compute_order_statistic,
    with_running_totals_by_range,
)
from flowsieve.operators.splits import IS_TEST, IS_TRAIN

_BINARY_COUNT_AGGS = {
    "n_attack": f"count_if(class_name != '{NORMAL}')",
    "n_normal": f"count_if(class_name = '{NORMAL}')",
}
_BANDS_PER_UNIT = 16
_QUANTILES = 200
_SKETCH_ACCURACY = 2_000


def score_distance_from_normal(
    points: Points, model: ClusterModel, train_filter: str = "true"
) -> DataFrame:
    """Compute each point's ``score``: its distance to the nearest majority-normal cluster centre.

    The points must include ``class_name``. Those matching ``train_filter`` determine which
    clusters are more than half normal. If there are no such clusters, the result is empty.
    """
    train_points = points.where(train_filter).carrying("class_name")
    cluster_counts_df = aggregate(
        assign_to_clusters(train_points, model), ["cluster_no"], **_BINARY_COUNT_AGGS
    )
    normal_clusters = sorted(
        row.cluster_no
        for row in cluster_counts_df.where("n_normal > n_attack").collect()
    )
    if normal_clusters:
        scored_df = assign_to_clusters(
            points, replace(model, centres=model.centres[normal_clusters])
        )
    else:
        scored_df = assign_to_clusters(points, model).where("false")
    return scored_df.selectExpr(*map(quoted, points.carried), "distance as score")


def compute_roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute true and false positive rates at each distinct score, rounded to thousandths."""
    rounded_df = scored_df.selectExpr(
        "class_name", "floor(score * 1000 + 0.5) as threshold_milli"
    )
    totals_df = with_running_totals_by_range(
        aggregate(rounded_df, ["threshold_milli"], **_BINARY_COUNT_AGGS),
        within=[],
        order=[F.desc("threshold_milli")],
        amounts={"attacks": "n_attack", "normal": "n_normal"},
    )
    return totals_df.selectExpr(
        "threshold_milli",
        "n_attack",
        "n_normal",
        "try_divide(attacks_so_far, attacks_total) as true_positive_rate",
        "try_divide(normal_so_far, normal_total) as false_positive_rate",
    )


def _aggregate_concordant_pairs(
    bins_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Roll up score bins, counting each attack as concordant with all normal rows in lower bins."""
    normal_below_sql = f"sum(n_normal) over (partition by {', '.join(keys)} order by {order_col}) - n_normal"
    return aggregate(
        bins_df.selectExpr("*", f"{normal_below_sql} as normal_below"),
        keys,
        n_attack="sum(n_attack)",
        n_normal="sum(n_normal)",
        wins="sum(wins + double(n_attack) * normal_below)",
    )


def compute_exact_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group as the fraction of concordant attack/normal pairs; ties count half.

    Scores are rounded to six decimals. They are ranked within narrow bands first, then across
    bands, so no task sorts more than 62,500 of a group's scores regardless of the group's size.
    """
    rounded_df = scored_df.selectExpr(
        *group_cols, "class_name", "round(score, 6) as score"
    )
    score_counts_df = aggregate(
        rounded_df, [*group_cols, "score"], **_BINARY_COUNT_AGGS
    ).selectExpr(
        "*",
        f"floor(score * {_BANDS_PER_UNIT}) as band",
        "double(n_attack) * n_normal / 2 as wins",
    )
    pair_counts_df = _aggregate_concordant_pairs(
        _aggregate_concordant_pairs(score_counts_df, [*group_cols, "band"], "score"),
        group_cols,
        "band",
    )
    return pair_counts_df.selectExpr(
        *group_cols,
        "n_attack",
        "n_normal",
        "try_divide(wins, double(n_attack) * n_normal) as auc",
    )


def estimate_auc_by_class(scored_df: DataFrame) -> DataFrame:
    """Estimate the ROC AUC of each attack class against all normal rows, to within 0.006.

    A single pass summarises each class, regardless of size, as 200 evenly spaced quantiles. The
    error on each side is at most half a quantile step plus the sketch's rank error.
    """
    probabilities = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    quantiles_sql = (
        f"percentile_approx(score, array({probabilities}), {_SKETCH_ACCURACY})"
    )
    quantiles_df = materialize(
        aggregate(scored_df, ["class_name"], n_rows="count(*)", scores=quantiles_sql)
    )
    normal_row = quantiles_df.where(f"class_name = '{NORMAL}'").first()
    n_normal, normal_scores = (
        (normal_row.n_rows, normal_row.scores) if normal_row else (0, [])
    )
    normal_below_sql = (
        f"aggregate({array_of(map(double_literal, normal_scores), 'double')}, 0D, "
        "(n, normal) -> n + if(normal < attack, 1D, if(normal = attack, 0.5D, 0D)))"
    )
    concordant_pairs_sql = (
        f"aggregate(scores, 0D, (total, attack) -> total + {normal_below_sql})"
    )
    return quantiles_df.where(f"class_name != '{NORMAL}'").selectExpr(
        "class_name",
        "n_rows",
        f"{n_normal}L as n_normal",
        f"try_divide({concordant_pairs_sql}, {_QUANTILES * len(normal_scores)}) as auc",
    )


def compute_detection_at_fpr(
    scored_df: DataFrame, fpr_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Compute the threshold and per-class flagged test counts for each target false positive rate.

    The input must have a ``split`` column. Each threshold is the lowest score exceeded by at most
    ``budget_percent`` of the normal training rows. If there are no such rows, the result is empty.
    """
    if not all(0 <= percent < 100 for percent in fpr_percents):
        raise ValueError("a budget must be at least 0 and below 100 percent")
    budgets_sql = (
        f"explode({array_of(map(str, fpr_percents), 'int')}) as budget_percent"
    )
    normal_train_df = scored_df.where(
        f"{IS_TRAIN} and class_name = '{NORMAL}'"
    ).selectExpr("score", budgets_sql)
    rank_sql = "n_rows - n_rows * budget_percent div 100"
    pivots_df = compute_order_statistic(
        normal_train_df, "budget_percent", ["score"], rank_sql
    )
    thresholds_df = prepare_lookup(
        pivots_df.selectExpr("budget_percent", "pivot.score as threshold")
    )
    return aggregate(
        scored_df.where(IS_TEST)
        .selectExpr("*", budgets_sql)
        .join(thresholds_df, "budget_percent"),
        ["budget_percent", "threshold", "class_name"],
        n_rows="count(*)",
        n_flagged="count_if(round(score, 6) > round(threshold, 6))",
    ).selectExpr("*", "n_flagged / n_rows as flagged_share")
