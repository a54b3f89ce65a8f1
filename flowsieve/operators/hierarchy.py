"""Divisive hierarchical clustering using Spark ML's bisecting k-means."""

from collections import deque

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.sql import DataFrame, SparkSession

from flowsieve.errors import InputError, TooLargeError
from flowsieve.frames import cached, create_local_df
from flowsieve.functions.blocks import WEIGHT_COL
from flowsieve.functions.distances import EUCLIDEAN, TreeAssigner
from flowsieve.functions.moments import Moments, merge_moments_by_key
from flowsieve.models import MAX_MODEL_ENTRIES, KMeansSettings
from flowsieve.operators.moments import compute_cluster_moments
from flowsieve.operators.points import Points
from flowsieve.sources.storage import scratch_folder


def _extract_cluster_tree(
    spark: SparkSession, model: BisectingKMeansModel
) -> TreeAssigner:
    """Save the model and read back its full tree, since Spark ML's API exposes only the leaves."""
    with scratch_folder(spark, "tree") as folder:
        model.save(f"{folder}/model")
        nodes = spark.read.parquet(f"{folder}/model/data/data").collect()
    nodes_by_index = {node["index"]: node for node in nodes}
    (root,) = nodes_by_index.keys() - {
        child for node in nodes for child in node.children
    }
    centres = []
    parents = []
    queue = deque([(root, None)])
    while queue:
        index, parent = queue.popleft()
        centres.append(nodes_by_index[index].center.toArray())
        parents.append(parent)
        # Collapse single-child nodes, which come from splits that left one side empty.
        while len(children := nodes_by_index[index].children) == 1:
            (index,) = children
        queue.extend((child, len(parents) - 1) for child in children)
    return TreeAssigner(np.array(centres), parents)


def fit_hierarchy(
    points: Points, settings: KMeansSettings = KMeansSettings()
) -> TreeAssigner:
    """Fit Euclidean bisecting k-means with at most k leaves, splitting larger clusters first."""
    if 2 * settings.k * points.preprocessing.width > MAX_MODEL_ENTRIES:
        raise TooLargeError(
            f"k is too large for vectors of {points.preprocessing.width:,} slots."
        )
    estimator = BisectingKMeans(
        k=settings.k,
        maxIter=settings.max_iter,
        seed=settings.seed,
        minDivisibleClusterSize=2,
        weightCol=WEIGHT_COL,
    )
    with cached(
        points.counted(settings.n_partitions).vectors(), StorageLevel.DISK_ONLY
    ) as vectors:
        if vectors.isEmpty():
            raise InputError("There are no rows to build a hierarchy of.")
        # Pass a view: given the cached DataFrame itself, Spark ML would deserialize all rows
        # again in every iteration.
        return _extract_cluster_tree(
            vectors.sparkSession, estimator.fit(vectors.where("true"))
        )


def describe_hierarchy(points: Points, tree: TreeAssigner) -> DataFrame:
    """Return each node's parent and centre, with the count and cost of the points under it."""
    leaf_moments = compute_cluster_moments(points, {"tree": tree})[
        "tree", EUCLIDEAN, None
    ]
    node_moments = merge_moments_by_key(
        (node, leaf_moments[leaf])
        for leaf in leaf_moments
        for node in tree.path_to(leaf)
    )
    rows = []
    for node_no, (parent, centre) in enumerate(zip(tree.parents, tree.centres)):
        moments = node_moments.get(node_no, Moments(0, centre, 0.0))
        rows.append((node_no, parent, centre, moments.n_rows, moments.cost(centre)))
    schema = (
        "node_no int, parent_no int, centre array<double>, n_rows bigint, cost double"
    )
    return create_local_df(points.frame.sparkSession, rows, schema)
