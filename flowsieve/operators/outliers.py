"""Distance-based outlier detection on rows with ``cluster_no`` and ``distance`` columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.frames import aggregate, prepare_lookup
from flowsieve.functions.blocks import VectorBlock
from flowsieve.functions.distances import normalize_for_measure
from flowsieve.models import ClusterModel
from flowsieve.operators.features import build_slots_table
from flowsieve.operators.points import Points
from flowsieve.operators.ranks import (
    compute_order_statistic,
    percentile_rank_sql,
    get_top_n_per_group,
)

_SKETCH_ACCURACY = 2_000


def get_farthest_rows(
    assigned: DataFrame, group_cols: Sequence[str], n: int = 10
) -> DataFrame:
    """Return each group's ``n`` farthest rows, breaking ties at six decimals by lowest ``conn_id``."""
    return get_top_n_per_group(
        assigned, group_cols, [F.expr("round(distance, 6)").desc(), "conn_id"], n
    )


def estimate_radii(
    assigned: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-cluster distance percentiles in one pass, with at most 0.05% rank error."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_sql = (
        f"percentile_approx(distance, array({quantiles}), {_SKETCH_ACCURACY})"
    )
    radius_exprs = [
        f"radii[{i}] as p{percentile}" for i, percentile in enumerate(percentiles)
    ]
    cluster_stats = aggregate(
        assigned, ["cluster_no"], n_rows="count(*)", radii=percentile_sql
    )
    return cluster_stats.selectExpr("cluster_no", "n_rows", *radius_exprs)


def compute_exact_radii(assigned: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute each cluster's ``radius`` as the exact nearest-rank percentile of its distances."""
    order_stats = compute_order_statistic(
        assigned, "cluster_no", ["distance"], percentile_rank_sql(percentile)
    )
    return order_stats.selectExpr("cluster_no", "pivot.distance as radius")


def filter_outside_radius(assigned: DataFrame, radii: DataFrame) -> DataFrame:
    """Return rows beyond their cluster's radius (at six decimals) or in a cluster with no radius."""
    return assigned.join(prepare_lookup(radii), "cluster_no", "left").where(
        "distance is not null and (radius is null or round(distance, 6) > round(radius, 6))"
    )


def explain_distances(points: Points, model: ClusterModel, top_n: int = 3) -> DataFrame:
    """Find the feature slots where each point deviates most from the centre of its ``cluster_no``.

    Returns one row per point and ``rank_no``, with slot metadata and the signed deviation ``gap``.
    """
    grouping = model.grouping

    def explain_block(block: VectorBlock):
        centres = grouping.centres[block.columns["cluster_no"].to_numpy()]
        deviations = normalize_for_measure(block, grouping.measure).vectors - centres
        top_slots = np.argsort(-np.abs(deviations).round(6), axis=1, kind="stable")[
            :, :top_n
        ]
        for rank_no, slots in enumerate(top_slots.T, start=1):
            yield np.full(len(deviations), rank_no, "i4"), slots, deviations[
                np.arange(len(deviations)), slots
            ]

    explanations = points.map_blocks(
        explain_block, "rank_no int, slot bigint, gap double"
    )
    return explanations.join(
        prepare_lookup(
            build_slots_table(explanations.sparkSession, model.preprocessing)
        ),
        "slot",
    )
