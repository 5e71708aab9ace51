"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group that is kept in one shard. Each group is represented by its fractions
of the total bytes, tokens and rows, and is assigned to the shard that maximizes the dot product of
this vector with the residual capacity.

The few heavy groups are assigned first. The remaining capacity is divided among buckets of light
groups (the `lot` column), which are packed independently in parallel, one bucket at a time per
task. A group too large for a single shard is not kept together: it is salted by `doc_id`.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
    zeroifnull,
)

from doorstep.llm import corpus
from doorstep.operators.joins import skew_safe_join
from doorstep.operators.ordering import running_totals
from doorstep.session import materialize

_MEASURES = ("size", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "item bigint, shard int"

_HEAVY_PER_SHARD = 64
"""A group above 1/N of a shard is heavy, so each measure has at most N heavy groups per shard."""


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding options. `weights` penalize imbalance in bytes, tokens and rows, in that order."""

    shards: int = 16
    weights: tuple[float, float, float] = (8.0, 1.0, 1.0)
    groups_per_lot: int = 50_000
    sweeps: int = 4


def measure(documents: DataFrame, tokens: Column | None = None) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1 for a separator), `tokens` and `group` (a hash of the text).

    Tokens are counted as runs of non-whitespace characters unless `tokens` supplies actual counts.
    Null and empty texts have size 1 and form one group.
    """
    text = corpus.text_or_empty()
    token_count = regexp_count(text, lit(r"\S+")) if tokens is None else tokens
    return documents.withColumns(
        {
            "size": octet_length(text).cast("long") + 1,
            "tokens": zeroifnull(token_count).cast("long"),
            "group": xxhash64(text),
        }
    )


def assign_shards(
    measured: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` within it to the output of `measure`.

    Slots are ordered by `doc_id`, and duplicate rows each get their own. Ties between shards go to
    the lowest shard id. All input columns are carried through the shuffles, so drop the text if
    only the assignments are needed.
    """
    rows = materialize(
        measured.select("doc_id", "size", "tokens", "group", struct("*").alias("row"))
    ).withColumn("rows", lit(1))
    totals = [total or 1 for total in rows.agg(*_sums()).first()]
    rows = _split_oversized_groups(rows, totals, config.shards)
    assignments = _assign_items_to_shards(
        materialize(rows.groupBy("item").agg(*_sums())), totals, config
    )
    numbered = running_totals(
        skew_safe_join(rows, assignments, "item").select(
            "doc_id", "group", "shard", "row"
        ),
        order_by=[col("doc_id").asc_nulls_last(), "group"],
        values={"position": lit(1)},
        partition_by=["shard"],
    )
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("position") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> None:
    """Write documents to a new directory as Parquet, partitioned by `shard`, in slot order."""
    sharded = assign_shards(measure(documents), config).drop("group")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def place(
    demands: np.ndarray, capacity: np.ndarray, config: ShardingConfig
) -> np.ndarray:
    """Greedily assign demand vectors to shards, largest first, given each shard's capacity vector.

    Later sweeps remove each item and reassign it by the same rule. Every move lowers the weighted
    sum of squared residuals, which reduces the imbalance left by the early, large items.
    """
    weighted_demands = demands * config.weights
    order = np.argsort(-weighted_demands.sum(axis=1), kind="stable").tolist()
    residual = capacity.copy()
    shards = np.full(len(demands), -1, np.int32)
    for sweep in range(config.sweeps):
        previous_shards = shards.copy()
        for item in order:
            if sweep:
                residual[shards[item]] += demands[item]
            shards[item] = best_shard = residual.dot(weighted_demands[item]).argmax()
            residual[best_shard] -= demands[item]
        if np.array_equal(previous_shards, shards):
            break
    return shards


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _size_in_shards(totals: list[int], num_shards: int) -> Column:
    """Return the number of shards a group would fill, based on its dominant measure."""
    fractions = (
        col(name) / total for name, total in zip(_MEASURES, totals, strict=True)
    )
    return greatest(*fractions) * num_shards


def _split_oversized_groups(
    rows: DataFrame, totals: list[int], num_shards: int
) -> DataFrame:
    """Add the assignment key `item`: a hash of the row's group, salted for oversized groups."""
    size_in_shards = _size_in_shards(totals, num_shards)
    # Safe to broadcast: for each measure, fewer than `num_shards` groups can overflow a shard.
    oversized = (
        rows.groupBy("group")
        .agg(*_sums())
        .filter(size_in_shards > 1)
        .select("group", ceil(size_in_shards * _HEAVY_PER_SHARD).alias("parts"))
    )
    salt = pmod(xxhash64("doc_id"), col("parts"))
    return rows.join(broadcast(materialize(oversized)), "group", "left").withColumn(
        "item", xxhash64("group", salt)
    )


def _assign_items_to_shards(
    items: DataFrame, totals: list[int], config: ShardingConfig
) -> DataFrame:
    """Assign each `item` a `shard`, packing heavy items on the driver and the rest by bucket."""

    def compute_demands(table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in _MEASURES]) / totals

    is_heavy = _size_in_shards(totals, config.shards) * _HEAVY_PER_SHARD > 1
    heavy_items = items.filter(is_heavy).toArrow().sort_by("item")
    capacity = np.full((config.shards, len(_MEASURES)), 1 / config.shards)
    heavy_shards = place(compute_demands(heavy_items), capacity, config)
    np.subtract.at(capacity, heavy_shards, compute_demands(heavy_items))
    free_capacity = np.maximum(capacity, np.finfo(float).eps)
    free_capacity /= free_capacity.sum(axis=0)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("item")
        demands = compute_demands(bucket)
        shards = place(demands, free_capacity * demands.sum(axis=0), config)
        return pa.table({"item": bucket["item"], "shard": shards})

    num_buckets = max(math.ceil(totals[-1] / config.groups_per_lot), 1)
    light_items = items.filter(~is_heavy).withColumn(
        "lot", pmod("item", lit(num_buckets))
    )
    heavy_assignments = pa.table({"item": heavy_items["item"], "shard": heavy_shards})
    return (
        light_items.groupBy("lot")
        .applyInArrow(pack_bucket, _ASSIGNMENT_SCHEMA)
        .unionByName(
            items.sparkSession.createDataFrame(heavy_assignments, _ASSIGNMENT_SCHEMA)
        )
    )
