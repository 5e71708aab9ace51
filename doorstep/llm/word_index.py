"""Exact nearest-neighbor text search by TF-IDF cosine similarity over the full vocabulary."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from doorstep.llm.arrays import (
    parent_indices,
    run_start_mask,
    run_lengths,
    start_offsets,
)
from doorstep.llm.block_max import SparseRows
from doorstep.llm.words import split_words

_COMMON_WORD_FRACTION = (
    0.1  # Above this fraction of rows, a dense column is faster than a posting list.
)
_FLOAT32_TOLERANCE = 1e-4
_CHUNK_BYTES = 1 << 22

Slices = Iterable[tuple[Iterable[int], SparseRows]]
"""Batches of (row IDs, word counts) that together cover all rows."""


def count_words(texts: list[str]) -> SparseRows:
    """Return the term frequencies of each text, using word hashes as column indices."""
    words = split_words(texts)
    hashes = words.hashes().view(np.int64)
    text_ids = parent_indices(words.counts)
    for text_hashes in np.split(hashes, np.cumsum(words.counts)[:-1]):
        text_hashes.sort()
    is_run_start = run_start_mask(hashes, text_ids)
    lengths = np.bincount(text_ids[is_run_start], minlength=len(texts))
    return SparseRows(lengths, hashes[is_run_start], run_lengths(is_run_start))


class WordIndex:
    """TF-IDF index that stores common words in a dense matrix and the rest in posting lists.

    Common words give every block of rows a high upper bound, so queries are scored against all rows.
    Only the square roots of the counts are stored, as they compress well when the index is
    broadcast. IDF weighting and row normalization are applied at query time.
    """

    def __init__(self, counts: SparseRows):
        num_rows = len(counts.lengths)
        self._fill(
            num_rows,
            *np.unique(counts.columns, return_counts=True),
            [(range(num_rows), counts)]
        )

    @classmethod
    def from_slices(
        cls, num_rows: int, words: np.ndarray, doc_freqs: np.ndarray, slices: Slices
    ) -> "WordIndex":
        """Build an index from row batches, given the sorted words and their document frequencies."""
        index = cls.__new__(cls)
        index._fill(num_rows, words, doc_freqs, slices)
        return index

    def _fill(
        self, num_rows: int, words: np.ndarray, doc_freqs: np.ndarray, slices: Slices
    ) -> None:
        self.words = words
        # Reserve an extra column for out-of-vocabulary words.
        doc_freqs = np.append(doc_freqs, 0)
        self.idf = 1 + np.log((1 + num_rows) / (1 + doc_freqs))
        is_common = doc_freqs > _COMMON_WORD_FRACTION * num_rows
        self.places = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self.matrix = np.zeros((num_rows, is_common.sum()), np.float32)
        self.starts = start_offsets(np.append(doc_freqs * ~is_common, 0))
        self.rows = np.zeros(self.starts[-1], np.min_scalar_type(num_rows))
        self.values = np.zeros(self.starts[-1], np.float32)
        self.scales, write_offsets = np.zeros(num_rows), self.starts.copy()
        for rows, counts in slices:
            for row, start, length in zip(
                rows, start_offsets(counts.lengths), counts.lengths
            ):
                row_slice = slice(start, start + length)
                columns, sqrt_tf, self.scales[row] = self._look_up(counts, row_slice)
                self.matrix[row], rare, values = self._divide(columns, sqrt_tf)
                self.rows[write_offsets[rare]], self.values[write_offsets[rare]] = (
                    row,
                    values,
                )
                write_offsets[rare] += 1

    def nearest(self, counts: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row IDs and their cosine similarities for each query.

        Ties go to the lower row ID. If fewer than `k` rows share a word, pad with -1 and 0.
        """
        queries = []
        for start, length in zip(start_offsets(counts.lengths), counts.lengths):
            columns, sqrt_tf, scale = self._look_up(
                counts, slice(start, start + length)
            )
            queries.append(
                self._divide(columns, sqrt_tf * self.idf[columns] ** 2 * scale)
            )
        neighbors = np.full((len(queries), k), -1)
        cosines = np.zeros((len(queries), k))
        if not queries or not len(self.matrix):
            return neighbors, cosines
        dense_scores = np.float32([common for common, _, _ in queries]) @ self.matrix.T
        for query, (common, rare, values) in enumerate(queries):
            sparse_scores = self._listed_products(rare, values)
            approx = (sparse_scores + dense_scores[query]) * self.scales
            threshold = max(_top_k_lower_bound(approx, k) - _FLOAT32_TOLERANCE, 0)
            candidates = np.flatnonzero(approx > threshold)
            # Matrix product rounding varies between batches, so rescore the candidates exactly.
            exact = (
                sparse_scores[candidates]
                + (self.matrix[candidates] * common).sum(axis=1)
            ) * self.scales[candidates]
            top_k = np.argsort(-exact, kind="stable")[:k]
            neighbors[query, : len(top_k)], cosines[query, : len(top_k)] = (
                candidates[top_k],
                exact[top_k],
            )
        return neighbors, cosines

    def __getstate__(self) -> dict[str, tuple]:
        """Compress each array in chunks to avoid holding a second copy in memory."""
        return {
            name: (
                array.shape,
                array.dtype,
                [_compress_chunk(chunk) for chunk in _split_byte_chunks(array)],
            )
            for name, array in vars(self).items()
        }

    def __setstate__(self, state: dict[str, tuple]) -> None:
        for name, (shape, dtype, compressed_chunks) in state.items():
            vars(self)[name] = array = np.empty(shape, dtype)
            for chunk, compressed in zip(
                _split_byte_chunks(array), compressed_chunks, strict=True
            ):
                chunk[:] = np.frombuffer(
                    pa.decompress(compressed, len(chunk), "zstd"), np.uint8
                )

    def _look_up(
        self, counts: SparseRows, row_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return one text's column indices, square-root term frequencies and inverse TF-IDF norm."""
        words = counts.columns[row_slice]
        sqrt_tf = np.sqrt(counts.values[row_slice], dtype=float)
        columns = self.words[:-1].searchsorted(words)
        if len(self.words):
            columns[self.words[columns] != words] = len(self.words)
        return (
            columns,
            sqrt_tf,
            1 / (np.sqrt(((sqrt_tf * self.idf[columns]) ** 2).sum()) or 1),
        )

    def _divide(
        self, columns: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split a vector into a dense row of common words and the remaining columns and values."""
        dense_indices = self.places[columns]
        common = np.zeros(self.matrix.shape[1])
        is_common = dense_indices >= 0
        common[dense_indices[is_common]] = values[is_common]
        return common, columns[~is_common], values[~is_common]

    def _listed_products(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute a query's dot product with every row over the words that have posting lists."""
        starts = self.starts[columns]
        ends = self.starts[columns + 1]
        posting_slices = list(map(slice, starts.tolist(), ends.tolist()))
        term_scores = np.repeat(values, ends - starts)
        products = np.zeros(len(self.matrix))
        term_scores *= _concat_slices(self.values, posting_slices)
        np.add.at(products, _concat_slices(self.rows, posting_slices), term_scores)
        return products


def _top_k_lower_bound(values: np.ndarray, k: int) -> float:
    """Return a close lower bound on the top `k` values, using the maxima of disjoint groups."""
    num_groups = min(32 * k, len(values))
    maxima = (
        values[: len(values) // num_groups * num_groups]
        .reshape(-1, num_groups)
        .max(axis=0)
    )
    return np.sort(maxima)[-k:][0]


def _concat_slices(array: np.ndarray, slices: list[slice]) -> np.ndarray:
    """Concatenate array slices. Many short slices are faster to join as bytes than as arrays."""
    view = memoryview(array)
    return np.frombuffer(b"".join([view[span] for span in slices]), array.dtype)


def _split_byte_chunks(array: np.ndarray) -> list[np.ndarray]:
    """Return views of consecutive chunks of an array's bytes."""
    byte_view = array.reshape(-1).view(np.uint8)
    return [
        byte_view[start : start + _CHUNK_BYTES]
        for start in range(0, len(byte_view), _CHUNK_BYTES)
    ]


def _compress_chunk(chunk: np.ndarray) -> bytes:
    return pa.compress(chunk, "zstd", asbytes=True)
