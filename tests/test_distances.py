"""Tests for executor-side numeric helpers, using small grids with many ties and duplicates."""

import numpy as np
from hypothesis import assume, given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from flowsieve.functions.distances import find_nearest_centres
from flowsieve.functions.moments import Moments, ClusterSummary
from tests import brute_force as bf

GRIDS = arrays(
    float, st.tuples(st.integers(1, 20), st.just(3)), elements=st.integers(-3, 3)
)
OFFSETS = st.sampled_from([0.0, 1e4, 1e9])


@given(GRIDS, GRIDS, OFFSETS)
def test_ties_resolve_to_first_centre_at_any_offset(points, centres, offset):
    assert list(find_nearest_centres(points + offset, centres + offset)) == list(
        bf.assign_clusters(points, centres)
    )


@given(GRIDS, GRIDS, OFFSETS)
def test_merged_moments_match_moments_of_combined_rows(left, right, offset):
    merged = Moments.of(left + offset).joined(Moments.of(right + offset))
    all_points = np.vstack([left, right])

    assert merged.n_rows == len(all_points)
    assert merged.mean - offset == approx(all_points.mean(axis=0), abs=1e-6)
    assert merged.scatter == approx(bf.scatter(all_points), rel=1e-5)


def test_identical_rows_have_zero_scatter():
    duplicates = np.tile([0.1, 1 / 3, 5.2e9], (1_000, 1))

    assert Moments.of(duplicates[:7]).joined(Moments.of(duplicates[7:])).scatter == 0


@given(GRIDS, st.data())
def test_silhouettes_from_moments_match_pairwise_silhouettes(points, data):
    clusters = data.draw(
        arrays(int, len(points), elements=st.sampled_from([0, 2, 3, 7]))
    )
    assume(len(set(clusters)) > 1)
    summary = ClusterSummary(
        {
            cluster_no: Moments.of(points[clusters == cluster_no])
            for cluster_no in set(clusters)
        }
    )
    scores, neighbours = summary.silhouettes(points, clusters)

    assert scores == approx(bf.silhouettes(points, clusters), abs=1e-9)
    assert (neighbours != clusters).all()
