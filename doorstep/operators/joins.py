"""Joins on skewed keys, such as a top seller or a very large order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from doorstep.operators.sieves import build_membership_filter

BROADCAST_ROW_LIMIT = 500_000
"""Maximum row count for an explicit broadcast: tens of megabytes for rows of IDs and numbers."""

TILE_ROWS = 256
"""Target number of rows from each side in one tile of `tiled_join`."""

_KEY_HASH_COL = "_key_hash"
_TILE_COLS = ("_tile_row", "_tile_column")


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that
    was just grouped by the join key needs no shuffle, which silently disables skew handling.
    Adding the key's hash to the join keys forces a shuffle on both sides with the same result.
    Spark still broadcasts a side that is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    left = rows.withColumn(_KEY_HASH_COL, key_hash)
    right = other.withColumn(_KEY_HASH_COL, key_hash)
    return left.join(right, [_KEY_HASH_COL, *keys], how).drop(_KEY_HASH_COL)


def fk_filter(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose `key` exists in `parents`. Null keys never match."""
    return skew_safe_join(children, parents.select(key), key, "left_semi")


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose `key` is null or missing from `parents`."""
    return skew_safe_join(children, parents.select(key), key, "left_anti")


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join `parents` to `children`, which may be heavily skewed on `key`.

    Spark cannot split the right side of a left join, but it can split either side of an inner
    join, so this runs an inner join and unions in the unmatched parents.
    """
    unmatched_parents = find_orphans(parents, children.select(key).distinct(), key)
    return skew_safe_join(parents, children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join stored or materialized inputs on a many-to-many key, salting both sides.

    AQE detects skew from input size, so it misses join fan-out. Salting splits each key's row pairs
    into tiles of bounded size, which are distributed across all shuffle partitions.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_salts(rows: DataFrame, salt_col: str) -> DataFrame:
        return rows.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias(salt_col))

    def add_salts(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            skew_safe_join(rows, salt_counts, key)
            .withColumn(salt_col, pmod(xxhash64(*rows.columns), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .repartition(num_partitions, key, *_TILE_COLS)
        )

    left_salt, right_salt = _TILE_COLS
    salt_counts = count_salts(left, left_salt).join(count_salts(right, right_salt), key)
    return (
        add_salts(left, left_salt, right_salt)
        .join(add_salts(right, right_salt, left_salt), [key, *_TILE_COLS])
        .drop(*_TILE_COLS)
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if small, to avoid shuffling the other side."""
    return broadcast(rows) if row_count <= BROADCAST_ROW_LIMIT else rows


def filter_by_changed_keys(
    rows: DataFrame, changes: DataFrame, key: str, change_count: int
) -> DataFrame:
    """Filter a large table to the keys in `changes`, which has at most `change_count` rows.

    Small change sets are broadcast. For larger ones, a membership filter drops most non-matching
    rows before the shuffle.
    """
    if change_count > BROADCAST_ROW_LIMIT:
        rows = rows.filter(build_membership_filter(changes, [key], change_count))
    return fk_filter(
        rows, broadcast_if_small(changes.select(key).distinct(), change_count), key
    )
