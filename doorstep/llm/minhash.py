"""Compute unweighted and weighted MinHash signatures for batches of non-empty sets.

The sets are passed as one flat array of 64-bit element hashes, and `counts` gives each set's size.
"""

import math

import numpy as np

from doorstep.llm.arrays import draw, mix64, parent_indices, concat_ranges

_EMPTY_BIN = np.iinfo(np.uint64).max

# Poisson(1) inverse CDF table: maps 16 random bits to the number of darts in a unit-area region.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)


def densification_order(size: int) -> np.ndarray:
    """Return each bin's pseudorandom probe order over all `size` bins, with one row per attempt."""
    return np.argsort(
        draw(mix64(np.arange(size, dtype=np.uint64)), np.arange(size)[:, None]), axis=0
    )


def one_permutation_minhash(
    elements: np.ndarray, counts: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute signatures whose values collide with probability equal to the Jaccard similarity.

    Each element is hashed to one bin, and each bin keeps its minimum. An empty bin is filled from
    the first non-empty bin in its `densification_order` (Shrivastava, 2017).
    """
    num_bins = len(probe_order)
    flat_indices = (elements & 0xFFFFFFFF).view(np.int64)
    flat_indices *= num_bins
    flat_indices >>= 32
    flat_indices += np.repeat(np.arange(len(counts)) * num_bins, counts)
    min_hashes = np.full(len(counts) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(min_hashes, flat_indices, elements)
    signatures = min_hashes.copy()
    empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
    bins = empty_indices % num_bins
    for offsets in probe_order - np.arange(num_bins):
        if not len(empty_indices):
            break
        signatures[empty_indices] = probed_hashes = min_hashes[
            empty_indices + offsets[bins]
        ]
        still_empty = np.flatnonzero(probed_hashes == _EMPTY_BIN)
        empty_indices = empty_indices[still_empty]
        bins = bins[still_empty]
    return signatures.reshape(-1, num_bins)


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Compute signatures whose per-value collision probability is the weighted Jaccard similarity.

    Implements DartMinHash (Christiani, 2020). Each element's weight-by-rank plane is divided into
    unit-area regions, and a region's hash determines its darts (random points). A dart hits a set
    if it falls below the element's weight in that set. Each dart maps to one of `size` bins, and
    each bin keeps its lowest-ranked hit. Only regions with low enough ranks to affect the result
    are generated, so the cost per set is about its total weight plus `size * log(size)`, rather
    than their product.

    Elements must be distinct within a set. Weights must be positive and work best near 1.
    """
    strip_counts = np.ceil(weights).astype(np.int64)
    levels = concat_ranges(0, strip_counts)
    strip_hashes = draw(np.repeat(elements, strip_counts), levels)
    coverage = np.repeat(weights, strip_counts) - levels
    set_ids = np.repeat(parent_indices(counts), strip_counts)
    total_weights = np.bincount(parent_indices(counts), weights)
    steps = np.ceil(size * math.log(size + 1) / 2 / total_weights[set_ids]).astype(
        np.int64
    )

    min_ranks = np.full((len(counts), size), _EMPTY_BIN, np.uint64)
    active = np.arange(len(strip_hashes))
    iteration = 0
    while len(active):
        strip = np.repeat(active, steps[active])
        region_ranks = concat_ranges(iteration * steps[active], steps[active])
        region_hashes = draw(strip_hashes[strip], region_ranks)
        dart_counts = _POISSON_DART_COUNTS[(region_hashes >> 48).view(np.int64)].astype(
            np.int64
        )
        region = parent_indices(dart_counts)
        darts = draw(region_hashes[region], concat_ranges(0, dart_counts))
        strip = strip[region]
        # Dart bits, high to low: weight offset (16), bin (16) and rank within the region (32).
        bins = ((((darts >> 32) & 0xFFFF) * size) >> 16).view(np.int64)
        ranks = (region_ranks[region].view(np.uint64) << 32) | (darts & 0xFFFFFFFF)
        ranks[(darts >> 48) >= coverage[strip] * (1 << 16)] = _EMPTY_BIN
        np.minimum.at(min_ranks.reshape(-1), set_ids[strip] * size + bins, ranks)
        active = active[(min_ranks == _EMPTY_BIN).any(axis=1)[set_ids[active]]]
        iteration = iteration + 1
    return min_ranks
