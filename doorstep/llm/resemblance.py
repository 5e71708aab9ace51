"""Weighted Jaccard similarity of shingle sets, computed exactly or bounded from sketches.

Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, greatest, lit, zip_with

from doorstep.llm.arrays import parent_indices, run_start_mask, run_lengths
from doorstep.llm.tasks import iter_chunk_slices

_SKETCH_BITS = 2_048

SKETCH_SCHEMA = "mass double, parities array<bigint>"
"""A shingle set's total weight and the parity of its shingle count in each of 2,048 hash bins."""


class SimilarityMeasure(Protocol):
    """A weighted Jaccard similarity with signatures whose collision probability equals it."""

    threshold: float
    bands: int
    rows_per_band: int

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, concatenated in text order, and the count per text."""

    def weights(self, frequencies: np.ndarray) -> np.ndarray:
        """Map each shingle's frequency within a text to a weight of at least 1."""

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return one row of `bands * rows_per_band` unsigned values per text."""


def exact_similarities(
    left_texts: list[str], right_texts: list[str], resemblance: SimilarityMeasure
) -> np.ndarray:
    """Compute the exact similarity of each pair of texts. Every text must have shingles."""

    def iter_shingle_sets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_chunk_slices(texts):
            shingles, weights, text_indices = _weighted_shingle_sets(
                texts[chunk], resemblance
            )
            offsets = np.flatnonzero(run_start_mask(text_indices))[1:]
            yield from zip(
                np.split(shingles, offsets), np.split(weights, offsets), strict=True
            )

    def jaccard(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> float:
        (left_shingles, left_weights), (right_shingles, right_weights) = left, right
        positions = right_shingles[:-1].searchsorted(left_shingles)
        intersection = np.minimum(left_weights, right_weights[positions])[
            right_shingles[positions] == left_shingles
        ].sum()
        return intersection / (left_weights.sum() + right_weights.sum() - intersection)

    return np.fromiter(
        map(jaccard, iter_shingle_sets(left_texts), iter_shingle_sets(right_texts)),
        float,
    )


def sketches(texts: list[str], resemblance: SimilarityMeasure) -> pa.Array:
    """Compute each text's sketch as a struct matching `SKETCH_SCHEMA`."""
    shingles, weights, text_indices = _weighted_shingle_sets(texts, resemblance)
    bins = text_indices * _SKETCH_BITS + (shingles & (_SKETCH_BITS - 1)).view(np.int64)
    parity_bits = np.bincount(bins, minlength=len(texts) * _SKETCH_BITS) & 1
    parities = (
        np.packbits(parity_bits.astype(bool)).view(np.int64).reshape(len(texts), -1)
    )
    fields = [np.bincount(text_indices, weights, len(texts)), list(parities)]
    return pa.StructArray.from_arrays(fields, ["mass", "parities"])


def may_be_similar(left: Column, right: Column, threshold: float) -> Column:
    """Build a predicate that is false only if the sketches prove similarity is below `threshold`.

    Sets that meet threshold t differ by at most (1 - t) / (1 + t) of their summed weight. That
    difference is bounded below by both the gap between their weights and the Hamming distance
    between their parity bits.
    """
    parity_xor = zip_with(
        left["parities"], right["parities"], lambda a, b: a.bitwiseXOR(b)
    )
    hamming_distance = aggregate(
        parity_xor, lit(0), lambda acc, bits: acc + bit_count(bits)
    )
    min_difference = greatest(hamming_distance, F.abs(left["mass"] - right["mass"]))
    allowed_difference = (
        (left["mass"] + right["mass"]) * (1 - threshold) / (1 + threshold)
    )
    return min_difference <= allowed_difference + 1e-6


def _weighted_shingle_sets(
    texts: list[str], resemblance: SimilarityMeasure
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct shingles in ascending order, with weights and text indices."""
    shingles, counts = resemblance.shingles(texts)
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    text_indices = parent_indices(counts)
    is_first = run_start_mask(shingles, text_indices)
    return (
        shingles[is_first],
        resemblance.weights(run_lengths(is_first)),
        text_indices[is_first],
    )
