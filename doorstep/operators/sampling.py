"""Deterministic, exact-size pseudo-random sampling based only on row keys and a seed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

SORT_LIMIT = 100_000
"""Maximum number of candidate rows to sort when finding the cutoff."""

_BITS_PER_PASS = 12


def build_exact_sample_filter(
    rows: DataFrame, row_count: int, size: int, key: str, seed: int
) -> Column:
    """Build a filter matching exactly `size` of the `row_count` rows. `key` must be unique.

    Selects the rows with the lowest seeded key hashes. Histograms of the leading hash bits narrow
    down the cutoff, so the full rows are never sorted or shuffled, and the sample is stable across
    task retries.
    """
    if size <= 0 or size >= row_count:
        return lit(size > 0)
    key_hash = xxhash64(lit(seed), col(key))
    candidates = rows.select(key_hash.alias("draw"), col(key).alias("key"))
    rank = size
    shift = 64
    while row_count > SORT_LIMIT and shift > 0:
        shift = max(shift - _BITS_PER_PASS, 0)
        leading_bits = shiftright("draw", shift)
        for bucket, row_count in sorted(
            candidates.groupBy(leading_bits).count().collect()
        ):
            if rank <= row_count:
                candidates = candidates.filter(leading_bits == bucket)
                break
            rank -= row_count
    cutoff = candidates.orderBy("draw", "key").offset(rank - 1).first()
    return (key_hash < cutoff["draw"]) | (
        (key_hash == cutoff["draw"]) & (col(key) <= cutoff["key"])
    )
