"""Cluster near-duplicate embeddings using a graph index with robust pruning.

Distinct vectors are partitioned into overlapping cluster shards. A graph is built per shard, and
each vector's edges are merged across its shards. Every vector is then queried against its shards,
starting from their medoids and expanding while the search finds vectors in range. Candidates are
verified in double precision. Finally, recall is estimated on a sample against brute force. The
rarer isolated pairs are, the larger that sample grows, up to the whole table.

A shard too dense to be split is divided into slices, each with its own graph, and cross-slice pairs
are compared exactly. Tasks return edge counts and a spanning forest, never the pairs themselves.

Vectors are compared only if they have the same non-null label and the same dimension. Vectors that
are null, empty or zero, or contain a null or non-finite value, have no edges. Duplicate rows are
treated as separate vectors and connected like any other duplicates.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.arrays import parent_indices
from doorstep.llm.components import connected_components, union_find, with_roots
from doorstep.llm.graph_index import build_graph, medoid, search
from doorstep.llm.tasks import limit_arrow_batch_size
from doorstep.llm.vector_shards import assign_overlapping_shards, unit_vectors
from doorstep.operators.joins import skew_safe_join
from doorstep.operators.sampling import build_exact_sample_filter
from doorstep.session import materialize

_FLOAT32_TOLERANCE = 1e-4
_MAX_ATTEMPTS = 3
_LOW_DEGREE_THRESHOLD = 4
_PROBES_PER_PASS = 16_000
_PROBES_PER_PRODUCT = 256


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search settings. Vectors with cosine similarity of at least `threshold` share an edge.

    The recall check samples `audit_size` vectors, then grows the sample until it has `audit_linked`
    low-degree vectors (those with a few true edges) or covers the table. If recall for either low-
    or high-degree vectors is below `min_recall`, the search is retried with twice the `beam` and
    `overlap`, and fails if the third attempt still falls short.
    """

    threshold: float = 0.93
    shard_size: int = 2048
    overlap: float = 1.0
    degree: int = 16
    beam: int = 12
    alpha: float = 1.2
    audit_size: int = 1_000
    min_recall: float = 0.95
    audit_linked: int = 200


def embedding_components(
    embeddings: DataFrame, settings: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return the edge count and component for each row of `vec_id`, `embedding` and `label`.

    `n_links` counts direct neighbours, `component_id` is the lowest id in the connected component,
    and `kept` marks the rows with that id. `recall` is the estimated recall, the same in all rows.
    It is null if no two distinct vectors are near-duplicates, as there is nothing to measure.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    rows = embeddings.select(
        "vec_id",
        when(is_valid, xxhash64("label", vector)).alias("node"),
        xxhash64("label", size(vector)).alias("space"),
        vector.alias("vector"),
    )
    valid_rows = rows.filter("node IS NOT NULL")
    invalid_rows = rows.filter("node IS NULL")
    vectors = materialize(
        valid_rows.groupBy("node", "space").agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest_id"),
        )
    )
    matches, recall = _find_edges_with_recall_check(vectors, settings)
    forest = connected_components(matches.filter("node != root").select("node", "root"))
    duplicate_counts = vectors.select(
        "node", (col("copies") - 1).alias("links"), "lowest_id"
    )
    nodes = (
        duplicate_counts.unionByName(matches.drop("root"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"), F.min("lowest_id").alias("lowest_id"))
    )
    nodes = with_roots(nodes, forest)
    components = nodes.groupBy("root").agg(F.min("lowest_id").alias("component_id"))
    return (
        skew_safe_join(
            valid_rows.select("vec_id", "node"),
            skew_safe_join(nodes, components, "root"),
            "node",
        )
        .select("vec_id", "n_links", "component_id")
        .union(
            invalid_rows.select("vec_id", lit(0), col("vec_id").alias("component_id"))
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        .withColumn("recall", lit(recall).cast("double"))
    )


def _find_edges_with_recall_check(
    vectors: DataFrame, settings: GraphSearchConfig
) -> tuple[DataFrame, float | None]:
    for _ in range(_MAX_ATTEMPTS):
        matches = materialize(_search(_build_index(vectors, settings), settings))
        recall = _estimate_recall(vectors, matches, settings)
        if recall is None or recall >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings, beam=2 * settings.beam, overlap=2 * settings.overlap
        )
    raise RuntimeError(f"The graph search reached a recall of only {recall:.3f}.")


def _build_index(vectors: DataFrame, settings: GraphSearchConfig) -> DataFrame:
    """Return one row per vector and shard, with all its `shards` and `neighbours` across them."""

    def build_slice_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        points = np.float32(unit_vectors(members["vector"]))
        edges = build_graph(points, settings.degree, settings.beam, settings.alpha)
        neighbours = pa.array([nodes[row] for row in edges], pa.list_(pa.int64()))
        return pa.table({"node": nodes, "neighbours": neighbours})

    shard_assignments = (
        assign_overlapping_shards(
            vectors, settings.shard_size, settings.threshold, settings.overlap
        )
        .withColumn("slices", ceil(col("size") / settings.shard_size))
        .groupBy("node")
        .agg(collect_list(struct("shard", "slices")).alias("homes"))
    )
    members = materialize(
        vectors.join(shard_assignments, "node")
        .select(
            "node",
            "vector",
            "copies",
            col("homes.shard").alias("shards"),
            inline("homes"),
        )
        .withColumn("slice", pmod("node", "slices"))
    )
    graph = (
        members.select("shard", "slice", "node", "vector")
        .groupBy("shard", "slice")
        .applyInArrow(build_slice_graph, "node bigint, neighbours array<bigint>")
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("neighbours"))).alias("neighbours"))
    )
    return members.join(graph, "node")


def _search(index: DataFrame, settings: GraphSearchConfig) -> DataFrame:
    """Return the edge count (`links`) and local `root` of each matched `node` per slice pair."""

    def match_slice_pair(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        points = unit_vectors(members["vector"])
        if members["low"][0] == members["high"][0]:
            is_match = _search_graph(nodes, points, members["neighbours"], settings)
        else:
            is_low = members["slice"].to_numpy() == members["low"][0].as_py()
            is_match = np.zeros((len(nodes), len(nodes)), bool)
            cosines = points[is_low] @ points[~is_low].T
            is_match[np.ix_(is_low, ~is_low)] = cosines >= settings.threshold
        # A pair that shares several shards is counted only in the one with the lowest id.
        row_indices, shard_ids = _flatten_lists(members["shards"])
        for lower_id in np.unique(shard_ids[shard_ids < members["shard"][0].as_py()]):
            is_match[
                np.ix_(
                    row_indices[shard_ids == lower_id],
                    row_indices[shard_ids == lower_id],
                )
            ] = False
        left, right = np.nonzero(is_match)
        copies = members["copies"].to_numpy()
        num_nodes = len(nodes)
        degrees = np.bincount(left, copies[right], num_nodes) + np.bincount(
            right, copies[left], num_nodes
        )
        roots = nodes[union_find(left, right, num_nodes)]
        return pa.table(
            {"node": nodes, "links": np.int64(degrees), "root": roots}
        ).filter(degrees > 0)

    return (
        index.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .groupBy("shard", "low", "high")
        .applyInArrow(match_slice_pair, "node bigint, links bigint, root bigint")
    )


def _search_graph(
    nodes: np.ndarray,
    points: np.ndarray,
    neighbours: pa.ChunkedArray,
    settings: GraphSearchConfig,
) -> np.ndarray:
    """Return a slice's verified pairs, found in either direction, as an upper triangular matrix."""
    sources, targets = _flatten_lists(neighbours)
    positions = np.searchsorted(nodes[:-1], targets)
    edges = np.zeros((len(nodes), len(nodes)), bool)
    edges[
        sources[nodes[positions] == targets], positions[nodes[positions] == targets]
    ] = True
    points_f32 = points.astype(np.float32)
    min_cosine = settings.threshold - _FLOAT32_TOLERANCE
    # Each query is itself in the graph, so its own node serves as a second entry point.
    entry_points = np.column_stack(
        [np.full(len(nodes), medoid(points_f32)), np.arange(len(nodes))]
    )
    is_match = (
        search(points_f32, edges, points_f32, entry_points, settings.beam, min_cosine)
        >= min_cosine
    )
    is_match = np.triu(is_match | is_match.T, 1)
    for row in np.flatnonzero(is_match.any(axis=1)):
        candidates = np.flatnonzero(is_match[row])
        is_match[row, candidates] = (
            points[candidates] @ points[row] >= settings.threshold
        )
    return is_match


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    combined = lists.combine_chunks()
    return (
        parent_indices(combined.value_lengths().to_numpy()),
        combined.flatten().to_numpy(),
    )


def _estimate_recall(
    vectors: DataFrame, matches: DataFrame, settings: GraphSearchConfig
) -> float | None:
    """Estimate mean per-vector recall from a sample, or return None if there are no true edges.

    Low- and high-degree vectors are averaged separately and the lower mean is returned, so a dense
    cluster cannot mask missed isolated pairs.
    """
    total = vectors.count()
    sample_size = 0
    already_sampled = lit(False)
    probe_counts, recall_sums = Counter(), Counter()
    while sample_size < total and (
        not sample_size or probe_counts["few"] < settings.audit_linked
    ):
        sample_size += min(
            max(3 * sample_size, settings.audit_size, 1), _PROBES_PER_PASS
        )
        # A larger sample with the same seed contains the smaller one.
        in_sample = build_exact_sample_filter(
            vectors, total, sample_size, "node", seed=0
        )
        for bucket, count, recall_sum in _measure_probe_recall(
            vectors, matches, in_sample & ~already_sampled, settings.threshold
        ):
            probe_counts[bucket] += count
            recall_sums[bucket] += recall_sum
        already_sampled = in_sample
    return min(
        (recall_sums[bucket] / probe_counts[bucket] for bucket in probe_counts),
        default=None,
    )


def _measure_probe_recall(
    vectors: DataFrame, matches: DataFrame, is_probe: Column, threshold: float
) -> list[Row]:
    """Return the probe count and summed recall for each true-degree bucket (`few` or `many`)."""
    sample = vectors.filter(is_probe).select("node", "space", "vector").toArrow()
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(sample)

    def count_true_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_spaces = broadcast_probes.value["space"].to_numpy()
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in np.intersect1d(spaces, probe_spaces):
                rows = batch.filter(spaces == space)
                probe_mask = probe_spaces == space
                points = unit_vectors(rows["vector"])
                batch_nodes = rows["node"].to_numpy()
                for probes in broadcast_probes.value.filter(probe_mask).to_batches(
                    _PROBES_PER_PRODUCT
                ):
                    nodes = probes["node"].to_numpy()
                    cosines = unit_vectors(probes["vector"]) @ points.T
                    is_match = (cosines >= threshold) & (nodes[:, None] != batch_nodes)
                    degrees = is_match.sum(axis=1)
                    expected_counts = is_match @ rows["copies"].to_numpy()
                    yield pa.record_batch(
                        {"node": nodes, "near": degrees, "due": expected_counts}
                    ).filter(expected_counts > 0)

    recall = coalesce(F.sum("links"), lit(0)) / F.sum("due")
    return (
        vectors.mapInArrow(count_true_edges, "node bigint, near bigint, due bigint")
        .unionByName(
            matches.filter(is_probe).select("node", "links"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.sum("near").alias("near"), recall.alias("share"))
        .filter("near > 0")
        .groupBy(when(col("near") <= _LOW_DEGREE_THRESHOLD, "few").otherwise("many"))
        .agg(F.count("*"), F.sum("share"))
        .collect()
    )
