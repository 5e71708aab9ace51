"""An inverted index for exact top-k search over sparse vectors, with block-max pruning."""

import math
from typing import NamedTuple

import numpy as np

from doorstep.llm.arrays import parent_indices, concat_ranges, start_offsets

_BLOCKS_PER_BATCH = (
    256  # Total across all queries, so that the postings fit in the CPU cache.
)


class SparseRows(NamedTuple):
    """Sparse vectors with positive `values` at `columns`; `lengths` counts each row's entries."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        indices = concat_ranges(start_offsets(self.lengths)[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.columns[indices], self.values[indices]
        )


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive rows, with the maximum value of each block.

    The maxima give an upper bound on a query's dot product with any row in a block. Blocks are
    scanned in descending bound order until no bound reaches the current k-th best score (Ding and
    Suel, 2011). Within a scanned block, only rows that reach that score are ranked.
    """

    def __init__(self, rows: SparseRows, num_columns: int, block_rows: int = 128):
        self.block_rows = block_rows
        num_blocks = math.ceil(len(rows.lengths) / block_rows)
        block_ids, slots = np.divmod(parent_indices(rows.lengths), block_rows)
        flat_indices = rows.columns * num_blocks + block_ids
        order = np.argsort(flat_indices, kind="stable")
        self.slots = slots[order]
        self.values = rows.values[order]
        sizes = np.bincount(flat_indices, minlength=num_columns * num_blocks)
        self.sizes = sizes.reshape(num_columns, num_blocks)
        self.starts = start_offsets(sizes).reshape(num_columns, num_blocks)
        self.maxima = np.zeros((num_columns, num_blocks))
        np.maximum.at(self.maxima, (rows.columns, block_ids), rows.values)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top `k` rows for each query.

        Ties go to the lower row index. If fewer than `k` rows share a column with the query, the
        result is padded with index -1 and score 0.
        """
        query_ids = parent_indices(queries.lengths)
        num_queries = len(queries.lengths)
        bounds = np.zeros((num_queries, self.maxima.shape[1]))
        np.add.at(
            bounds, query_ids, queries.values[:, None] * self.maxima[queries.columns]
        )
        block_order = np.argsort(-bounds, axis=1)
        bounds = np.take_along_axis(bounds, block_order, axis=1)
        top_rows = np.full((num_queries, k), -1)
        top_scores = np.zeros((num_queries, k))
        num_scanned = 0
        while num_scanned < bounds.shape[1]:
            cutoffs = np.maximum(top_scores[:, -1:], np.finfo(float).smallest_subnormal)
            num_active = np.count_nonzero(bounds[:, num_scanned] >= cutoffs[:, 0])
            if not num_active:
                break
            # Each step at most doubles the blocks scanned, so at most half of the scans are wasted.
            step = max(min(num_scanned, _BLOCKS_PER_BATCH // num_active), 1)
            active_ids, offsets = np.nonzero(
                bounds[:, num_scanned : num_scanned + step] >= cutoffs
            )
            block_ids = block_order[active_ids, num_scanned + offsets]
            scores = self._products(queries.take(active_ids), block_ids)
            pairs, slots = np.divmod(
                np.flatnonzero(scores >= cutoffs[active_ids]), self.block_rows
            )
            rows = block_ids[pairs] * self.block_rows + slots
            _update_top_k(
                top_rows, top_scores, active_ids[pairs], rows, scores[pairs, slots]
            )
            num_scanned += step
        return top_rows, top_scores

    def _products(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with the rows of its corresponding block."""
        query_ids = parent_indices(queries.lengths)
        sizes = self.sizes[queries.columns, block_ids[query_ids]]
        postings = concat_ranges(
            self.starts[queries.columns, block_ids[query_ids]], sizes
        )
        flat_indices = (
            np.repeat(query_ids * self.block_rows, sizes) + self.slots[postings]
        )
        terms = np.repeat(queries.values, sizes) * self.values[postings]
        return np.bincount(
            flat_indices, terms, len(block_ids) * self.block_rows
        ).reshape(len(block_ids), -1)


def _update_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge candidate `rows` and their `scores` into each query's top-k results, in place."""
    updated_ids, sizes = np.unique(query_ids, return_counts=True)
    k = top_rows.shape[1]
    rows = np.append(top_rows[updated_ids], rows)
    scores = np.append(top_scores[updated_ids], scores)
    ranked = np.lexsort(
        (rows, -scores, np.append(np.repeat(updated_ids, k), query_ids))
    )
    best = ranked[start_offsets(sizes + k)[:, None] + np.arange(k)]
    top_rows[updated_ids], top_scores[updated_ids] = rows[best], scores[best]
