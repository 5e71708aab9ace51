"""Cluster verified near-duplicates from LSH signatures without enumerating all pairs.

Texts that share a bucket in any band are candidates. Each is first compared only with the bucket's
*hub*, its most representative member, which links a cluster of any size with one comparison per
member. Candidates still in different connected components are then compared pairwise, unless their
sketches rule out a match. The resulting components are identical to those produced by verifying
every candidate pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from doorstep.llm import corpus
from doorstep.llm.arrays import (
    draw,
    hash_windows,
    mix64,
    concat_ranges,
    run_start_mask,
    run_lengths,
    start_offsets,
)
from doorstep.llm.components import connected_components, with_roots
from doorstep.llm.resemblance import (
    SKETCH_SCHEMA,
    SimilarityMeasure,
    may_be_similar,
    exact_similarities,
    sketches,
)
from doorstep.llm.tasks import (
    iter_chunk_slices,
    sanitize_utf8,
    limit_arrow_batch_size,
    map_texts,
)
from doorstep.operators.joins import skew_safe_join
from doorstep.session import materialize

ENTRIES_PER_PART = 400_000
"""Target number of band entries (16 bytes each) that a task holds in memory."""

MAX_BUCKET_REPRESENTATIVES = 8
"""Maximum entries per bucket that a task sends to the bucket's partition in one batch."""

MEMBERS_PER_SLICE = 256
"""Target number of bucket members a task pairs with those outside the largest component."""


def cluster_similar_texts(
    texts: DataFrame, num_rows: int, resemblance: SimilarityMeasure
) -> DataFrame:
    """Cluster `num_rows` rows of `node` and `text` into a near-duplicate forest; see `with_roots`.

    Rows with the same `node` must have the same text. Every text must have at least one shingle.
    """
    limit_arrow_batch_size(texts.sparkSession)
    members = materialize(_find_shared_buckets(texts, num_rows, resemblance))
    nodes = materialize(
        skew_safe_join(members, members.groupBy("bucket").count(), "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
    )
    matched = corpus.join_by_size(
        texts, nodes.select("node"), "node", nodes.count() * 32, "left_semi"
    )
    sketch = map_texts(
        texts.sparkSession, partial(sketches, resemblance=resemblance), SKETCH_SCHEMA
    )
    candidates = materialize(
        matched.dropDuplicates(["node"]).withColumn("sketch", sketch)
    )

    hub_pairs = _verify_pairs(_hub_candidate_pairs(nodes), candidates, resemblance)
    forest = connected_components(hub_pairs.filter("similar").select("left", "right"))
    cross_pairs = _cross_component_pairs(
        with_roots(nodes, forest), candidates, resemblance.threshold
    )
    unverified = cross_pairs.join(hub_pairs, ["left", "right"], "left_anti")
    new_edges = (
        _verify_pairs(unverified, candidates, resemblance)
        .filter("similar")
        .select("left", "right")
    )
    return connected_components(forest.union(new_edges))


def _find_shared_buckets(
    texts: DataFrame, num_rows: int, resemblance: SimilarityMeasure
) -> DataFrame:
    """Return distinct (`bucket`, `node`) rows for buckets shared by multiple nodes.

    Nearly all buckets are singletons, so entries are shuffled as packed binary blobs, not as rows.
    """
    bands = resemblance.bands
    rows_per_band = resemblance.rows_per_band
    num_partitions = max(math.ceil(num_rows * bands / ENTRIES_PER_PART), 1)

    def hash_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            nodes, first_indices = np.unique(
                batch["node"].to_numpy(), return_index=True
            )
            unique_texts = batch["text"].take(first_indices).to_pylist()
            for chunk in iter_chunk_slices(unique_texts):
                banded = resemblance.signatures(unique_texts[chunk]).reshape(
                    -1, bands, rows_per_band
                )
                buckets = draw(
                    hash_windows(banded, rows_per_band)[..., 0], np.arange(bands)
                )
                entries = [
                    buckets.ravel().view(np.int64),
                    np.repeat(nodes[chunk], bands),
                ]
                buffer.append(np.column_stack(entries))
            if sum(map(len, buffer)) >= ENTRIES_PER_PART:
                yield _partition_entries(np.concatenate(buffer), num_partitions)
                buffer = []
        if buffer:
            yield _partition_entries(np.concatenate(buffer), num_partitions)

    return (
        texts.select("node", sanitize_utf8("text").alias("text"))
        .mapInArrow(hash_and_partition, "part bigint, entries binary")
        .groupBy("part")
        .applyInArrow(_drop_singleton_buckets, "bucket bigint, node bigint")
        .distinct()
    )


def _sort_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries sorted by bucket, and the size of each bucket."""
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    return entries, run_lengths(run_start_mask(entries[:, 0]))


def _partition_entries(entries: np.ndarray, parts: int) -> pa.RecordBatch:
    """Partition entries by bucket and serialize them into one blob per partition.

    The first `MAX_BUCKET_REPRESENTATIVES` entries are enough to detect that a bucket is shared.
    Overflow entries need no such check and are routed to negative partition ids by node, which
    spreads a hot bucket across all tasks.
    """
    entries, sizes = _sort_by_bucket(entries)
    partition_ids = (entries[:, 0].view(np.uint64) % parts).view(np.int64)
    is_hot = sizes > MAX_BUCKET_REPRESENTATIVES
    overflow = concat_ranges(
        start_offsets(sizes)[is_hot] + MAX_BUCKET_REPRESENTATIVES,
        sizes[is_hot] - MAX_BUCKET_REPRESENTATIVES,
    )
    partition_ids[overflow] = ~(entries[overflow, 1] % parts)
    order = np.argsort(partition_ids.astype(np.min_scalar_type(-parts)), kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    blobs = [
        chunk.tobytes() for chunk in np.split(entries.take(order, axis=0), starts[1:])
    ]
    return pa.record_batch({"part": partition_ids[order[starts]], "entries": blobs})


def _drop_singleton_buckets(parcels: pa.Table) -> pa.Table:
    """Drop a partition's singleton buckets and rekey fully local ones by a hash of their members.

    Rekeying collapses buckets with identical members, such as a pair that shares many bands.
    """
    entries = np.frombuffer(b"".join(parcels["entries"].to_pylist()), np.int64).reshape(
        -1, 2
    )
    if parcels["part"][0].as_py() < 0:
        return pa.table({"bucket": entries[:, 0], "node": entries[:, 1]})
    entries, sizes = _sort_by_bucket(entries)
    hot_entries = entries[np.repeat(sizes >= MAX_BUCKET_REPRESENTATIVES, sizes)]
    local_entries = entries[
        np.repeat((sizes > 1) & (sizes < MAX_BUCKET_REPRESENTATIVES), sizes)
    ]
    local_entries = local_entries[np.lexsort(local_entries.T[::-1])]
    local_entries = local_entries[run_start_mask(*local_entries.T)]
    sizes = run_lengths(run_start_mask(local_entries[:, 0]))
    bucket_ids = np.add.reduceat(
        mix64(local_entries[:, 1].view(np.uint64)), start_offsets(sizes)
    )
    local_entries[:, 0] = np.repeat(bucket_ids.view(np.int64), sizes)
    shared_entries = np.concatenate(
        [hot_entries, local_entries[np.repeat(sizes > 1, sizes)]]
    )
    return pa.table({"bucket": shared_entries[:, 0], "node": shared_entries[:, 1]})


def _hub_candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's members with its hub, the member with the largest sum of bucket sizes."""
    members = nodes.select("node", "company", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("other")
    )
    return _distinct_pairs(
        skew_safe_join(members.drop("company"), hubs, "bucket").filter("node != other")
    )


def _cross_component_pairs(
    nodes: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs whose nodes are in different components.

    At least one node of each pair is outside its bucket's largest component.
    """
    members = nodes.select("node", "root", explode("buckets").alias("bucket"))
    multi_component_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.max(struct("count", "root"))["root"].alias("largest"),
            ceil(F.sum("count") / MEMBERS_PER_SLICE).alias("slices"),
        )
        .filter("components > 1")
    )
    members = skew_safe_join(members, multi_component_buckets, "bucket")
    members = materialize(members.join(candidates.select("node", "sketch"), "node"))
    minority_members = members.filter("root != largest").select(
        "bucket",
        col("node").alias("other"),
        col("root").alias("other_root"),
        col("sketch").alias("other_sketch"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
    )
    salted_members = members.withColumn("slice", pmod("node", "slices"))
    return _distinct_pairs(
        salted_members.join(minority_members, ["bucket", "slice"])
        .filter("root = largest OR root < other_root")
        .filter(may_be_similar(col("sketch"), col("other_sketch"), threshold))
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    pair_cols = least("node", "other").alias("left"), greatest("node", "other").alias(
        "right"
    )
    return pairs.select(*pair_cols).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityMeasure
) -> DataFrame:
    """Add a `similar` column, true if the pair's exact similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["left_text"].to_pylist(), batch["right_text"].to_pylist()
            is_similar = pa.array(
                exact_similarities(*sides, resemblance) >= resemblance.threshold
            )
            yield batch.select(["left", "right"]).append_column("similar", is_similar)

    for side in ("left", "right"):
        lookup = texts.select(
            col("node").alias(side), sanitize_utf8("text").alias(f"{side}_text")
        )
        pairs = skew_safe_join(pairs, lookup, side)
    return materialize(
        pairs.mapInArrow(verify_batches, "left bigint, right bigint, similar boolean")
    )
