"""Split a table of vectors into overlapping clusters that each fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from doorstep.llm.arrays import draw
from doorstep.operators.frames import union_all
from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize

SAMPLE_SIZE = 8_192
"""Target number of vectors sampled from a cluster to fit the centroids of its subclusters."""

_MAX_CENTRES, _MAX_HOMES, _STEPS = 256, 4, 6
_SHRINK_RATIO = 0.75
_MEMBERS_SCHEMA = "node bigint, vector array<double>, shard bigint, parent_size bigint"


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal length to a matrix of L2-normalized rows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = lists.flatten().to_numpy().reshape(len(lists), -1)
    # Scaling by a power of two is exact and keeps the squares of extreme values finite.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assign_overlapping_shards(
    vectors: DataFrame, shard_size: int, threshold: float, overlap: float
) -> DataFrame:
    """Return one row per `node` and `shard` it belongs to, with that shard's `size`.

    `vectors` has the columns `node`, `vector` and `space`. Vectors are comparable only within a
    space. A space larger than `shard_size` is split recursively with k-means. Each vector is
    assigned to its nearest centroid and replicated across nearby cluster boundaries, so a pair with
    cosine similarity `threshold` usually shares a shard. `overlap` is the boundary margin, in
    standard deviations of such a pair's offset across a boundary. A cluster too dense to split is
    left intact regardless of its size.
    """
    members = vectors.selectExpr(
        "node", "vector", "space AS shard", "bigint(NULL) AS parent_size"
    )
    has_shrunk = coalesce(col("size") < _SHRINK_RATIO * col("parent_size"), lit(True))
    leaf_assignments = []
    while True:
        sizes = materialize(
            members.groupBy("shard", "parent_size")
            .agg(count("*").alias("size"))
            .select(
                "shard",
                "size",
                ((col("size") > shard_size) & has_shrunk).alias("splits"),
            )
        )
        with_sizes = skew_safe_join(members.drop("parent_size"), sizes, "shard")
        leaf_assignments.append(
            with_sizes.filter("NOT splits").select("node", "shard", "size")
        )
        if sizes.filter("splits").isEmpty():
            return union_all(leaf_assignments)
        members = _split_shards(
            materialize(with_sizes.filter("splits")), shard_size, threshold, overlap
        )


def _split_shards(
    members: DataFrame, shard_size: int, threshold: float, overlap: float
) -> DataFrame:
    """Split each shard with k-means and reassign its members to the child shards."""

    def fit_shard_centroids(sample: pa.Table) -> pa.Table:
        k = min(
            math.ceil(_MAX_HOMES * sample["size"][0].as_py() / shard_size), _MAX_CENTRES
        )
        centroids = _fit_centroids(
            unit_vectors(sample.sort_by("draw")["vector"]), k, threshold
        )
        return sample.select(["shard", "size"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_child_shards(rows: pa.Table, centroid_table: pa.Table) -> pa.Table:
        points = unit_vectors(rows["vector"])
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        row_indices, centroid_indices = _assign_to_centroids(
            points, centroids, overlap * math.sqrt(2 - 2 * threshold)
        )
        rows = rows.take(row_indices)
        shards = draw(rows["shard"].to_numpy().view(np.uint64), centroid_indices).view(
            np.int64
        )
        columns = [rows["node"], rows["vector"], shards, rows["size"]]
        return pa.table(columns, ["node", "vector", "shard", "parent_size"])

    members = members.withColumn("draw", xxhash64("node", "shard"))
    num_buckets = ceil(col("size") / SAMPLE_SIZE)
    centroids = materialize(
        members.filter(pmod("draw", num_buckets) == 0)
        .groupBy("shard")
        .applyInArrow(fit_shard_centroids, "shard bigint, size bigint, centres binary")
    ).withColumn("portion", explode(sequence(lit(0), num_buckets - 1)))
    bucketed = members.withColumn("portion", pmod("draw", num_buckets)).groupBy(
        "shard", "portion"
    )
    cogrouped = bucketed.cogroup(centroids.groupBy("shard", "portion"))
    return materialize(cogrouped.applyInArrow(assign_child_shards, _MEMBERS_SCHEMA))


def _fit_centroids(points: np.ndarray, k: int, threshold: float) -> np.ndarray:
    """Run spherical k-means, dropping near-duplicate centroids to keep similar points together."""
    centroids = points[:k]
    for _ in range(_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids[~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)]


def _assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, centroid) index pairs for points in or near the centroid's Voronoi cell."""
    cosines = points @ centroids.T
    nearest = np.argsort(-cosines, axis=1)[:, :_MAX_HOMES]
    cosine_gaps = cosines.max(axis=1, keepdims=True) - np.take_along_axis(
        cosines, nearest, axis=1
    )
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest[:, :1], nearest
    ]
    row_indices, ranks = np.nonzero(
        cosine_gaps <= centroid_distances * margin / math.sqrt(points.shape[1])
    )
    return row_indices, nearest[row_indices, ranks]
