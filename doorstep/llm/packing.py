"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Segments are hash-partitioned into
groups of bounded size, and each group is packed independently: longest segment first, into the
first sequence with enough space. A tournament tree of remaining capacities finds that sequence in
logarithmic time.

Every input row is packed, including duplicates and regardless of id. Segments of equal length are
ordered by their seeded hash, so the result depends on the seed but not on the input partitioning.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from doorstep.llm.tokenization import ID_BYTES
from doorstep.session import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Packing options. Larger groups pack slightly tighter, using up to 8 KB of RAM per segment."""

    capacity: int = 2048
    pieces_per_group: int = 8_192
    seed: int = 0


def split_into_segments(
    tokenized: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split `tokenize` output into segments: `doc_id`, `start`, `length`, `doc_tokens`, `ids`."""
    starts = sequence(lit(0).cast("long"), col("doc_tokens") - 1, lit(config.capacity))
    first_byte = (col("start") * ID_BYTES + 1).cast("int")
    return (
        tokenized.select(
            "doc_id", "ids", floor(F.length("ids") / ID_BYTES).alias("doc_tokens")
        )
        .withColumn("start", explode(starts))
        .select(
            "doc_id",
            "start",
            least(col("doc_tokens") - col("start"), lit(config.capacity)).alias(
                "length"
            ),
            "doc_tokens",
            substring("ids", first_byte, config.capacity * ID_BYTES).alias("ids"),
        )
    )


def pack(segments: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Assign each segment a `sequence_id` and an `offset` within it. Only `length` is required."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), config.capacity)
        sequence_ids = bins * num_groups + group["group"][0].as_py()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    hashed = materialize(
        segments.drop("sequence_id", "offset")
        .select("length", struct("*").alias("piece"))
        .withColumn("draw", xxhash64(lit(config.seed), "piece"))
    )
    num_rows, max_dups = (
        hashed.groupBy("draw").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_groups = math.ceil((num_rows or 1) / config.pieces_per_group)
    if (max_dups or 0) > config.pieces_per_group:
        # This many duplicates would overload one group. Only position differs, so salt with it.
        hashed = hashed.withColumn(
            "draw", xxhash64("draw", monotonically_increasing_id())
        )
    schema = (
        StructType([hashed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        hashed.withColumn("group", pmod("draw", lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the token `ids`, padded to capacity, and segment `lengths` for each `sequence_id`."""
    segments = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(segments.alias("pieces"))
        .select(
            "sequence_id",
            rpad(ids, config.capacity * ID_BYTES, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the first bin it fits. Return bin indices and offsets."""
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    # Node n stores the maximum remaining capacity in its subtree; its children are 2n and 2n + 1.
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return np.array(bins, np.int64), np.array(offsets, np.int64)
