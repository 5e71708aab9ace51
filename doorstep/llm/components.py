"""Connected components by distributed union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the lowest id in its component.

    `edges` is a materialized table of two id columns. Each task runs union-find on an evenly sized
    partition, leaving each node at most one parent per task regardless of its degree. The results
    are repartitioned by node and merged until they form a forest, which is then flattened by
    pointer jumping.
    """
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    forest = _union_find_by_partition(
        edges.toDF("node", "root"), xxhash64("node", "root"), num_partitions
    )
    if num_partitions == 1:
        return forest
    while not forest.groupBy("node").count().filter("count > 1").isEmpty():
        forest = _union_find_by_partition(forest, xxhash64("node"), num_partitions)
    while True:
        ancestors = materialize(
            skew_safe_join(forest, forest.toDF("root", "above"), "root", "left")
        )
        if ancestors.filter("above IS NOT NULL").isEmpty():
            return forest
        forest = ancestors.select("node", coalesce("above", "root").alias("root"))


def with_roots(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if not in the forest."""
    return skew_safe_join(df, forest, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node in each node's component, given edges between `left` and `right`."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _union_find_by_partition(
    edges: DataFrame, partition_key: Column, num_partitions: int
) -> DataFrame:
    def find_local_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["node"].to_numpy(), partition["root"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_find(*node_indices.reshape(2, -1), len(nodes))]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    partitions = edges.withColumn(
        "share", pmod(partition_key, lit(num_partitions))
    ).groupBy("share")
    return materialize(
        partitions.applyInArrow(find_local_roots, "node bigint, root bigint")
    )
