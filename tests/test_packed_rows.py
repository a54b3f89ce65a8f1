"""Tests for the packed format used to cache rows across multiple passes."""

import numpy as np

from flowsieve.functions.blocks import pack
from flowsieve.queries.tables import TrafficTables


def test_packing_is_compact_and_lossless(spark, tables):
    traffic_tables = TrafficTables(spark, tables)
    points = traffic_tables.points(traffic_tables.connections)
    raw_batches = points.frame.toArrow().to_batches()
    packed_batches = list(pack(raw_batches))
    read_blocks = points.block_reader()

    assert (
        sum(batch.nbytes for batch in packed_batches)
        < sum(batch.nbytes for batch in raw_batches) / 3
    )
    for block, expected in zip(
        read_blocks(packed_batches), read_blocks(raw_batches), strict=True
    ):
        np.testing.assert_array_equal(block.vectors, expected.vectors)
        np.testing.assert_array_equal(block.complete, expected.complete)
