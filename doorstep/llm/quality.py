"""Score document quality with k-nearest neighbours in a latent semantic analysis (LSA) space.

The features are words, token shapes and short-range word repetitions, so they capture both style
and content. TF-IDF vectors are projected onto the top singular vectors of the labelled examples.
The examples are broadcast to avoid shuffling documents. Documents are compared with all examples
in batches, and the nearest neighbours' labels are averaged, weighted by cosine similarity.

Examples tied with the k-th neighbour are all included. Null and empty texts score 0, as do texts
with no similar example. If there are no examples, every text scores 0. Identical texts get
identical scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep.llm.arrays import parent_indices
from doorstep.llm.examples import sample_labelled_examples
from doorstep.llm.tasks import map_texts
from doorstep.llm.words import split_shapes, split_words

_WORD_COLUMNS = 512
_SHAPE_COLUMNS = 253
_STUTTER_LAGS = (1, 2, 3)
_NUM_FEATURES = _WORD_COLUMNS + _SHAPE_COLUMNS + len(_STUTTER_LAGS)
_PRODUCTS_PER_BLOCK = 1_000_000
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the training examples' vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: list[str]) -> np.ndarray:
        """Embed texts as unit vectors in the latent space. Texts with no terms get zero vectors."""
        return _normalize_rows(np.sqrt(term_counts(texts)) @ self.projection)

    def scores(self, texts: list[str]) -> pa.Array:
        """Return the similarity-weighted mean label of each text's nearest neighbours."""
        queries = self.embed(texts)
        scores = np.zeros(len(texts))
        if len(self.labels):
            batch_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
            for start in range(0, len(texts), batch_size):
                scores[start : start + batch_size] = self._vote(
                    queries[start : start + batch_size]
                )
        return pa.array(scores.round(9))

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        cosines = queries @ self.vectors.T
        rank = -min(self.neighbours, len(self.labels))
        cutoff = np.maximum(
            np.partition(cosines, rank, axis=1)[:, rank] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        query, example = np.nonzero(cosines >= cutoff[:, None])
        weights = cosines[query, example]
        votes = np.bincount(query, weights * self.labels[example], len(queries))
        return votes / np.maximum(
            np.bincount(query, weights, len(queries)), _TIE_TOLERANCE
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 5,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents whose `quality` in `labels` is 0 or 1."""

    def encode_term_counts(texts: list[str]) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in term_counts(texts).astype("<i4")], pa.binary()
        )

    counts = map_texts(documents.sparkSession, encode_term_counts, "binary").alias(
        "counts"
    )
    examples = sample_labelled_examples(documents, labels, "quality", max_examples)
    examples = examples.select("doc_id", "label", counts).toArrow()
    order = np.argsort(examples["doc_id"].to_numpy())
    features = np.empty((len(order), _NUM_FEATURES), np.float32)
    for row, example in enumerate(order):
        features[row] = np.sqrt(
            np.frombuffer(examples["counts"][example].as_py(), "<i4")
        )
    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    features *= idf
    features = _normalize_rows(features)
    # The right singular vectors are the eigenvectors of the small term-by-term Gram matrix.
    _, eigenvectors = np.linalg.eigh(features.T @ features)
    basis = eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
    vectors = _normalize_rows((features @ basis).astype(float))
    targets = examples["label"].to_numpy()[order]
    return QualityModel(idf[:, None] * basis, vectors, targets, neighbours)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` column ranging from 0 to 1, where higher is better."""
    return documents.withColumn(
        "score", map_texts(documents.sparkSession, model.scores, "double")
    )


def term_counts(texts: list[str]) -> np.ndarray:
    """Count hashed words, hashed token shapes and short-range word repetitions in each text."""

    def count_hashes(
        text_ids: np.ndarray, hashes: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = text_ids * num_bins + (hashes % num_bins).view(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )

    words = split_words(texts)
    shapes = split_shapes(texts)
    text_ids = parent_indices(words.counts)
    hashes = words.hashes()
    counts = [
        count_hashes(text_ids, hashes, _WORD_COLUMNS),
        count_hashes(parent_indices(shapes.counts), shapes.hashes(), _SHAPE_COLUMNS),
    ]
    for lag in _STUTTER_LAGS:
        is_repeat = (hashes[lag:] == hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
        counts.append(np.bincount(text_ids[lag:][is_repeat], minlength=len(texts)))
    return np.column_stack(counts)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize rows in place, leaving zero rows unchanged."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), _TIE_TOLERANCE)[
        :, None
    ]
    return rows
