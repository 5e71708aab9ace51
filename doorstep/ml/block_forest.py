"""A random forest for millions of rows, trained on blocks of binned features.

As in MLlib, all trees grow level by level, each on its own Poisson bootstrap of all rows, using the
best Gini split among a random subset of the features. Tasks build class histograms per node and
bin, a shuffle merges them per tree, and only the chosen splits are collected to the driver. Unlike
MLlib, a task processes one tree at a time, using one byte per feature value, so its histograms stay
in the CPU cache. Counts are integers, so the forest is deterministic for a given dataset and seed.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from doorstep.operators.frames import union_all
from doorstep.operators.ordering import running_totals
from doorstep.session import materialize

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS, MAX_DEPTH = 256, 12
"""A bin index must fit in one byte, and a task must hold the histograms of a whole tree level."""

ROWS_PER_BLOCK = 50_000
BLOCKS_PER_TASK = 32

_SWEPT_LEVELS = (
    5  # Up to this depth, a full column scan per node is faster than a lookup per row.
)
_LEAF_THRESHOLD = MAX_BINS - 1
_SPLITS_SCHEMA = "feature array<tinyint>, cut array<smallint>, gain array<double>, chance array<double>"


class Tree(NamedTuple):
    """Tree nodes in level order. Bins above `cut` go to `left` + 1; a leaf points to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    def reach(self, columns: np.ndarray, rows: np.ndarray, levels: int) -> np.ndarray:
        """Return the node reached by each row index in `rows`, given all rows' binned columns."""
        scan_levels = min(levels, _SWEPT_LEVELS)
        num_rows = columns.shape[1]
        start_nodes = _pick(
            np.full(num_rows, self._sweep(columns, 0, scan_levels)), rows
        )
        return self.descend(
            columns.ravel(), rows, levels - scan_levels, start_nodes, num_rows
        )

    def descend(
        self,
        cells: np.ndarray,
        row_offsets: np.ndarray,
        levels: int,
        start_nodes: np.ndarray | int = 0,
        stride: int = 1,
    ) -> np.ndarray:
        """Return the nodes reached from `start_nodes`. Bins are `stride` apart from `row_offsets`."""
        feature_offsets = self.feature.astype(np.intp) * stride
        # Adding a bin above the threshold overflows the low byte, turning `left` into `left` + 1.
        transitions = (self.left.astype(np.intp) << 8) + (_LEAF_THRESHOLD - self.cut)
        node = np.full(len(row_offsets), start_nodes, np.intp)
        for _ in range(levels):
            indices = _pick(feature_offsets, node)
            indices += row_offsets
            node = _pick(transitions, node)
            node += _pick(cells, indices)
            node >>= 8
        return node

    def grown(
        self, feature: np.ndarray, cut: np.ndarray, split_mask: np.ndarray
    ) -> "Tree":
        """Return a copy with two leaves under each last-level node selected by `split_mask`."""
        num_nodes = len(self.left)
        parents = num_nodes - len(split_mask) + np.flatnonzero(split_mask)
        tree = Tree(
            *map(
                np.concatenate,
                zip(self, _make_leaves(num_nodes, 2 * len(parents)), strict=True),
            )
        )
        tree.feature[parents], tree.cut[parents] = feature[split_mask], cut[split_mask]
        tree.left[parents] = num_nodes + 2 * np.arange(len(parents))
        return tree

    def _sweep(self, columns: np.ndarray, node: int, levels: int) -> np.ndarray:
        """Return the uint8 node ID each row reaches from `node`, or a scalar if no split applies."""
        left = int(self.left[node])
        if not levels or left == node:
            return np.uint8(node)
        goes_right = (columns[self.feature[node]] > self.cut[node]).view(np.uint8)
        if levels == 1:
            return goes_right + left
        left_nodes, right_nodes = (
            self._sweep(columns, child, levels - 1) for child in (left, left + 1)
        )
        return left_nodes ^ (goes_right * (left_nodes ^ right_nodes))


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. `weights` holds the class weights for labels 0 and 1."""

    trees: int
    depth: int
    min_leaf: int
    seed: int
    bins: int
    features: int
    weights: tuple[float, float]

    def candidates(self, number: int, level: int, num_nodes: int) -> np.ndarray:
        """Sample the candidate split features for each node at one level of tree `number`."""
        sort_keys = np.random.default_rng([self.seed, 0, number, level]).random(
            (num_nodes, self.features)
        )
        return sort_keys.argsort(axis=1)[:, : math.isqrt(self.features)]

    def bootstrap(self, number: int, block: int, rows: int) -> np.ndarray:
        """Return how many times tree `number` samples each row of a block."""
        bits = np.random.PCG64([self.seed, 1, number, block]).random_raw(
            math.ceil(rows / 4)
        )
        return _pick(self._poisson, bits.astype("<u8", copy=False).view("<u2")[:rows])

    def count(
        self, blocks: dict, number: int, tree: Tree, level: int, num_nodes: int
    ) -> np.ndarray:
        """Count the sampled rows per last-level node, candidate feature, class and bin.

        Each block holds rows of bins and a label. It is copied unless it is in column-major order.
        """
        candidates = self.candidates(number, level, num_nodes)
        first_node = len(tree.left) - num_nodes
        stride = 2 * self.bins
        # Rows in leaves from earlier levels are counted in an extra slot that is dropped at the end.
        slots = np.append(np.full(first_node, num_nodes), np.arange(num_nodes))
        offsets = slots * candidates.shape[1] * stride
        node_features = candidates.T.take(slots, axis=1, mode="clip")
        counts = np.zeros((num_nodes + 1, candidates.shape[1], 2, self.bins), np.int32)
        for block, cells in blocks.items():
            columns = np.ascontiguousarray(cells.reshape(-1, self.features + 1).T)
            sample_counts = self.bootstrap(number, block, columns.shape[1])
            sampled = np.flatnonzero(sample_counts > 0)
            sample_counts = _pick(sample_counts, sampled).astype(np.int32)
            node = tree.reach(columns, sampled, level)
            base = _pick(offsets, node)
            base += _pick(columns[-1], sampled) * np.uint16(self.bins)
            for candidate, feature_offsets in enumerate(
                node_features * columns.shape[1]
            ):
                indices = _pick(feature_offsets, node)
                indices += sampled
                np.add(base, _pick(columns, indices), out=indices)
                np.add.at(counts.ravel()[candidate * stride :], indices, sample_counts)
        return counts[:num_nodes]

    def best_splits(
        self, counts: np.ndarray, number: int, level: int
    ) -> dict[str, np.ndarray]:
        """Return each node's best split, its impurity decrease and the new leaves' probabilities."""
        counts = counts.reshape(-1, math.isqrt(self.features), 2, self.bins)
        nodes = np.arange(len(counts))
        left = [
            counts[:, :, label].cumsum(axis=2).reshape(len(nodes), -1)
            for label in (0, 1)
        ]
        right = [cumulative[:, -1:] - cumulative for cumulative in left]
        weighted_counts, probs, is_valid = [], [], True
        for on_time, late in (left, right):
            weighted_counts.append(
                np.maximum(on_time * self.weights[0] + late * self.weights[1], 1e-9)
            )
            probs.append(late * self.weights[1] / weighted_counts[-1])
            is_valid &= on_time + late >= self.min_leaf
        is_valid &= left[0] * right[1] != left[1] * right[0]
        gains = (
            2
            * weighted_counts[0]
            * weighted_counts[1]
            / sum(weighted_counts)
            * (probs[0] - probs[1]) ** 2
            * is_valid
        )
        best = gains.argmax(axis=1)
        gain = gains[nodes, best]
        feature = self.candidates(number, level, len(nodes))[nodes, best // self.bins]
        return {
            "feature": feature.astype(np.int8),
            "cut": (best % self.bins).astype(np.int16),
            "gain": gain,
            "chance": np.column_stack([side[nodes, best] for side in probs])[
                gain > 0
            ].ravel(),
        }

    @cached_property
    def _poisson(self) -> np.ndarray:
        """Inverse CDF lookup table for Poisson(1), indexed by a 16-bit integer."""
        cdf = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
        return cdf.searchsorted((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass(frozen=True)
class BlockForest:
    """A fitted forest: upper bin `edges` per feature, trees and per-node late probabilities."""

    edges: list[np.ndarray]
    trees: list[Tree]
    chances: list[np.ndarray]
    depth: int
    importances: np.ndarray

    def probability(self, features: Sequence[str]) -> Column:
        """Predict the late-delivery probability from the feature columns, averaged over all trees."""
        broadcast_model = self._shared
        edges = self.edges
        depth = self.depth

        @arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            trees, probs = broadcast_model.value
            columns = np.stack(_bin_columns(values.flatten(), edges))
            rows = np.arange(len(values))
            total = np.zeros(len(values))
            for tree, node_probs in zip(trees, probs, strict=True):
                total += _pick(node_probs, Tree(*tree).reach(columns, rows, depth))
            return pa.array(total / len(trees))

        return predict_probability(struct(*_cast_to_double(features)))

    def save(self, path: str) -> None:
        """Write the forest to a new directory."""
        spark = SparkSession.active()
        nodes = {
            name: [array.astype(np.int32) for array in arrays]
            for name, arrays in zip(
                Tree._fields, zip(*self.trees, strict=True), strict=True
            )
        }
        trees = {"number": range(len(self.trees)), **nodes, "chance": self.chances}
        metadata = {
            "edges": [self.edges],
            "depth": [self.depth],
            "importances": [self.importances],
        }
        spark.createDataFrame(pa.table(trees)).write.parquet(f"{path}/trees")
        spark.createDataFrame(pa.table(metadata)).write.parquet(f"{path}/forest")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "BlockForest":
        """Load a forest written by `save`."""
        edges, depth, importances = spark.read.parquet(f"{path}/forest").first()
        trees_table = spark.read.parquet(f"{path}/trees").toArrow().sort_by("number")
        feature, cut, left, probs = (
            _to_numpy_arrays(column) for column in trees_table.columns[1:]
        )
        trees = list(map(Tree, map(np.uint8, feature), map(np.uint8, cut), left))
        return cls(
            list(map(np.array, edges)), trees, probs, depth, np.array(importances)
        )

    @cached_property
    def _shared(self) -> Broadcast:
        sc = SparkSession.active().sparkContext
        return sc.broadcast((list(map(tuple, self.trees)), self.chances))


def fit_block_forest(
    train: DataFrame, features: Sequence[str], params: ForestParams
) -> BlockForest:
    """Fit a forest on all rows of `train`, which must have `order_id`, `late` and the `features`."""
    sc = train.sparkSession.sparkContext
    row_id = xxhash64("order_id").alias("_id")
    rows = materialize(train.select(row_id, "late", *_cast_to_double(features)))
    row_count, late_count = rows.agg(F.count("*"), F.sum("late")).first()
    edges = _bin_edges(rows, features, row_count, params.bins)
    tiles = _build_tiles(rows, features, edges, row_count, params.trees)

    weighted_counts = np.multiply((row_count - late_count, late_count), params.weights)
    trees = [_make_leaves(0, 1)] * params.trees
    probs = [weighted_counts[1:] / weighted_counts.sum()] * params.trees
    gains = np.zeros((params.trees, len(features)))
    frontier_sizes = dict.fromkeys(range(params.trees), 1)
    for level in range(params.depth):
        active_trees = {
            tree_id: (tuple(trees[tree_id]), n)
            for tree_id, n in frontier_sizes.items()
            if n
        }
        if not active_trees:
            break
        broadcast_trees = sc.broadcast(active_trees)
        tree_ids, *splits = (
            _find_level_splits(tiles, broadcast_trees, params, level).toArrow().columns
        )
        broadcast_trees.destroy()
        for tree_id, feature, cut, gain, leaf_probs in zip(
            tree_ids.to_pylist(), *map(_to_numpy_arrays, splits)
        ):
            trees[tree_id] = trees[tree_id].grown(feature, cut, gain > 0)
            probs[tree_id], frontier_sizes[tree_id] = np.append(
                probs[tree_id], leaf_probs
            ), len(leaf_probs)
            gains[tree_id] += np.bincount(feature, gain, len(features))
    importances = sum(tree_gains / (tree_gains.sum() or 1) for tree_gains in gains)
    return BlockForest(edges, trees, probs, params.depth, importances)


def _bin_edges(
    rows: DataFrame, features: Sequence[str], row_count: int, bins: int
) -> list[np.ndarray]:
    """Compute bin edges per feature: one bin per distinct value, or exact quantiles if too many."""
    counts = (
        rows.unpivot([], list(features), "name", "value")
        .groupBy("name", "value")
        .count()
    )
    totals = {"rank": lit(1), "seen": col("count")}
    ends_bin = expr(
        f"seen * {bins} div {row_count} > (seen - count) * {bins} div {row_count}"
    )
    candidates = (
        running_totals(counts, ["value"], totals, ["name"])
        .select("name", "value", "rank", ends_bin.alias("ends_bin"))
        .filter(f"ends_bin OR rank <= {bins}")
        .collect()
    )
    edges = []
    for name in features:
        *inner, highest = sorted(
            (row for row in candidates if row.name == name), key=lambda row: row.rank
        )
        feature_edges = [
            row.value for row in inner if row.ends_bin or highest.rank <= bins
        ]
        edges.append(np.array(feature_edges, float))
    return edges


def _build_tiles(
    rows: DataFrame,
    features: Sequence[str],
    edges: list[np.ndarray],
    row_count: int,
    trees: int,
) -> DataFrame:
    """Pack the rows into blocks and build one partition per (block partition, tree group) pair."""

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("_id", "late", *features)]
        )
        labels = table["late"].to_numpy().astype(np.uint8)
        cells = np.column_stack(
            [*_bin_columns(table.select(list(features)).columns, edges), labels]
        )
        return pa.table({"block": [key[0].as_py()], "cells": [cells.tobytes()]})

    num_blocks = math.ceil(row_count / ROWS_PER_BLOCK)
    num_partitions = max(math.ceil(num_blocks / BLOCKS_PER_TASK), 2)
    blocks = materialize(
        rows.withColumn("_block", pmod("_id", lit(num_blocks)))
        .groupBy("_block")
        .applyInArrow(pack_block, "block bigint, cells binary")
        .repartitionById(num_partitions, col("block").cast("int"))
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tree_groups = min(math.ceil(3 * parallelism / num_partitions), trees)
    return union_all(
        blocks.select(
            struct("block", "cells").alias("rows"),
            sequence(lit(tree_group), lit(trees - 1), lit(num_tree_groups)).alias(
                "trees"
            ),
        )
        for tree_group in range(num_tree_groups)
    )


def _find_level_splits(
    tiles: DataFrame, active_trees: Broadcast, params: ForestParams, level: int
) -> DataFrame:
    """Find the best last-level splits over all rows for each tree in `active_trees`."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_tree_group = {}
        for batch in batches:
            for row in batch.to_pylist():
                blocks = blocks_by_tree_group.setdefault(tuple(row["trees"]), {})
                cells = np.frombuffer(row["rows"]["cells"], np.uint8)
                blocks[row["rows"]["block"]] = cells.reshape(
                    -1, params.features + 1
                ).copy("F")
        for tree_ids, blocks in blocks_by_tree_group.items():
            for tree_id in filter(active_trees.value.get, tree_ids):
                tree, num_nodes = active_trees.value[tree_id]
                counts = params.count(blocks, tree_id, Tree(*tree), level, num_nodes)
                compressed = pa.compress(
                    counts.ravel().view(np.uint8), "zstd", asbytes=True
                )
                values = {
                    "tree": [tree_id],
                    "size": [counts.nbytes],
                    "counts": [compressed],
                }
                yield pa.record_batch(values)

    def select_splits(table: pa.Table) -> pa.Table:
        tree_id = table["tree"][0].as_py()
        num_bytes = table["size"][0].as_py()
        counts = np.zeros(num_bytes // 4, np.int64)
        for compressed in table["counts"]:
            counts += np.frombuffer(
                pa.decompress(compressed.as_buffer(), num_bytes, "zstd"), np.int32
            )
        splits = params.best_splits(counts, tree_id, level)
        return pa.table(
            {"tree": [tree_id], **{name: [values] for name, values in splits.items()}}
        )

    return (
        tiles.mapInArrow(build_histograms, "tree bigint, size bigint, counts binary")
        .repartition(tiles.sparkSession.sparkContext.defaultParallelism, "tree")
        .groupBy("tree")
        .applyInArrow(select_splits, f"tree bigint, {_SPLITS_SCHEMA}")
    )


def _pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values by index using NumPy's fastest lookup. The indices must be in bounds."""
    return values.take(places, mode="wrap")


def _make_leaves(first: int, num_leaves: int) -> Tree:
    cut = np.full(num_leaves, _LEAF_THRESHOLD, np.uint8)
    return Tree(
        np.zeros(num_leaves, np.uint8),
        cut,
        np.arange(first, first + num_leaves, dtype=np.int32),
    )


def _bin_columns(
    columns: Sequence[pa.Array], edges: list[np.ndarray]
) -> list[np.ndarray]:
    values = [column.to_numpy(zero_copy_only=False) for column in columns]
    if any(np.isnan(column).any() for column in values):
        raise ValueError("A feature is null or NaN.")
    return [
        feature_edges.searchsorted(x).astype(np.uint8)
        for feature_edges, x in zip(edges, values, strict=True)
    ]


def _cast_to_double(features: Sequence[str]) -> list[Column]:
    return [col(name).cast("double").alias(name) for name in features]


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in lists]
