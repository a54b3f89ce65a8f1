"""Synthetic sparse vectors, as both a dense matrix and a CompactBlock."""

import numpy as np

from flowsieve.functions.blocks import CompactBlock

WIDTH = 12


def make_narrow_rows(n_rows: int = 60) -> tuple[np.ndarray, CompactBlock]:
    rng = np.random.default_rng(1)
    active_slots = np.array([0, 3, 4, 9, 11])
    vectors = np.zeros((n_rows, WIDTH))
    vectors[:, active_slots] = rng.gamma(1, 2, (n_rows, 5)) * (
        rng.random((n_rows, 5)) < 0.6
    )
    weights, targets = rng.integers(0, 3, (2, n_rows))
    return vectors, CompactBlock(
        active_slots, vectors[:, active_slots].T, weights.astype(float), targets
    )
