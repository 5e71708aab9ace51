"""Document keys and helpers for joining per-document results back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from doorstep.operators.joins import skew_safe_join

BROADCAST_BYTES = 32 << 20
"""Maximum table size to broadcast to avoid shuffling text. Larger tables use a shuffle join."""

KEY_BYTES = 64
"""Estimated size of a broadcast row holding a document key and a few numeric columns."""


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a non-null `key` that only duplicate rows share. It sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def join_by_size(
    rows: DataFrame, table: DataFrame, on: str, table_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join to a table of known size, using a broadcast join if small, else a skew-safe join."""
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), on, how)
    return skew_safe_join(rows, table, on, how)


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Add each document's `key` and nest its columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))


def exclude_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the materialized table `keys`."""
    keys, table_bytes = keys.select("key"), keys.count() * KEY_BYTES
    return join_by_size(
        to_keyed_rows(documents), keys, "key", table_bytes, "left_anti"
    ).select("row.*")
