"""Bloom filter predicates that limit a shuffle to the few rows that need it.

Each filter is a bounded-size bitmap over key hashes. It has no false negatives but may have false
positives, so an exact step must follow. Rows with equal keys always get the same result, and the
predicates never evaluate to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from doorstep.session import materialize

MAX_WORDS = 1 << 21
"""Maximum bitmap size in 64-bit words (16 MB). Beyond this, more keys mean more false positives."""


class BloomFilter:
    """Bloom filter over the `hash` column that allocates one word and sets one bit per value."""

    def __init__(self, hashes: DataFrame, expected_items: int):
        self._size = min(expected_items, MAX_WORDS)
        if expected_items:
            word_index, bit_mask = self._place(col("hash"))
            zero_words = hashes.sparkSession.range(self._size).select("id", lit(0))
            words = hashes.select(
                word_index.alias("word"), bit_mask.alias("bits")
            ).union(zero_words)
            words = words.groupBy("word").agg(bit_or("bits").alias("bits"))
            bitmap = sort_array(collect_list(struct("word", "bits")))["bits"]
            self._words = materialize(words.coalesce(1).agg(bitmap.alias("words")))

    def may_hold(self, hash_value: Column) -> Column:
        if not self._size:
            return lit(False)
        word_index, bit_mask = self._place(hash_value)
        return (
            ~get(self._words.scalar(), word_index.cast("int"))
            .bitwiseAND(bit_mask)
            .eqNullSafe(0)
        )

    def _place(self, hash_value: Column) -> tuple[Column, Column]:
        bit_index = shiftrightunsigned(hash_value, 58).cast("int")
        bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        return pmod(hash_value, lit(self._size)), bit_mask


def find_frequent_hashes(
    rows: DataFrame, hash_value: Column, more_than: int
) -> DataFrame:
    """Return each `hash` whose row count exceeds `more_than`. Only the hashes are shuffled."""
    counts = rows.groupBy(hash_value.alias("hash")).count()
    return counts.filter(col("count") > more_than).select("hash")


def build_frequent_key_filter(
    rows: DataFrame, keys: Sequence[str], more_than: int = 1
) -> Column:
    """Build a Bloom filter predicate for keys whose count in `rows` exceeds `more_than`."""
    hashes = materialize(find_frequent_hashes(rows, xxhash64(*keys), more_than))
    return BloomFilter(hashes, hashes.count()).may_hold(xxhash64(*keys))


def build_membership_filter(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> Column:
    """Build a Bloom filter predicate for the keys in `rows`, which has at most `max_rows` rows."""
    key_hash = xxhash64(*keys)
    return BloomFilter(rows.select(key_hash.alias("hash")), max_rows).may_hold(key_hash)
