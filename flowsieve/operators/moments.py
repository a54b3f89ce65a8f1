"""Per-cluster count, mean and scatter: sufficient statistics for centre updates and silhouettes."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql.pandas.types import from_arrow_schema

from flowsieve.errors import TooLargeError
from flowsieve.functions.distances import (
    EUCLIDEAN,
    NO_CLUSTER,
    NearestCentreAssigner,
    ColumnAssigner,
    TreeAssigner,
    normalize_for_measure,
)
from flowsieve.functions.moments import (
    KEY_COLUMNS,
    MOMENTS_SCHEMA,
    Moments,
    from_batches,
    iter_cluster_indices,
    merge_moments_by_key,
    get_scope_masks,
    to_batch,
)
from flowsieve.models import MAX_MODEL_ENTRIES
from flowsieve.operators.points import Points

Grouping = NearestCentreAssigner | ColumnAssigner | TreeAssigner

# Merge on the driver up to this many values across all tasks: a shuffle costs more than it saves.
DIRECT_ENTRIES = 4_000_000

_SPLITS = ("train", "validation", "test")


def compute_cluster_moments(
    points: Points,
    groupings: Mapping[str, Grouping],
    measures: Sequence[str] = (EUCLIDEAN,),
    per_split: bool = False,
) -> dict[tuple[str, str, str | None], dict[int, Moments]]:
    """Compute each non-empty cluster's moments, keyed by (grouping name, measure, split or None).

    All groupings are computed in a single pass. Each task pre-aggregates to one summary per
    cluster, so cluster size does not affect how much data is shuffled or collected.
    """
    n_clusters = sum(grouping.n_clusters for grouping in groupings.values())
    n_scopes = len(_SPLITS) if per_split else 1
    n_entries = n_clusters * len(measures) * n_scopes * points.preprocessing.width
    if n_entries > MAX_MODEL_ENTRIES:
        raise TooLargeError(
            f"The means of {n_clusters:,} clusters do not fit into memory."
        )
    block_reader = points.block_reader()
    scope_column = "split" if per_split else None

    def iter_block_moments(block):
        scope_masks = get_scope_masks(block, scope_column)
        normalized = {
            measure: normalize_for_measure(block, measure) for measure in measures
        }
        for name, grouping in groupings.items():
            clusters = grouping.clusters(block)
            for measure, (_, vectors, valid_mask) in normalized.items():
                for scope, scope_mask in scope_masks:
                    mask = scope_mask & valid_mask & (clusters != NO_CLUSTER)
                    for cluster_no, indices in iter_cluster_indices(clusters, mask):
                        yield (name, measure, scope, cluster_no), Moments.of(
                            vectors[indices]
                        )

    def aggregate_partition(batches):
        blocks = block_reader(batches)
        yield to_batch(
            merge_moments_by_key(
                pair for block in blocks for pair in iter_block_moments(block)
            )
        )

    def merge_summaries(batches):
        yield to_batch(merge_moments_by_key(from_batches(batches)))

    schema = from_arrow_schema(MOMENTS_SCHEMA)
    summaries = points.frame.mapInArrow(aggregate_partition, schema)
    if points.frame.rdd.getNumPartitions() * n_entries > DIRECT_ENTRIES:
        summaries = summaries.repartition(*KEY_COLUMNS).mapInArrow(
            merge_summaries, schema
        )

    totals = merge_moments_by_key(from_batches(summaries.toArrow().to_batches()))
    moments_by_key = defaultdict(dict)
    for (*key, cluster_no), moments in totals.items():
        moments_by_key[tuple(key)][cluster_no] = moments
    return moments_by_key
