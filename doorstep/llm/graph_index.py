"""Build and greedily search a flat proximity graph over one shard of unit vectors.

Implements the Vamana graph from DiskANN (Subramanya et al., 2019). Queries are processed in batches
so that each search step is vectorized with NumPy.
"""

from collections.abc import Iterator

import numpy as np

from doorstep.llm.arrays import concat_ranges, start_offsets

UNVISITED = -2.0
"""Sentinel for a cosine similarity that has not been computed. Lower than any valid value."""

_FLOATS_PER_BATCH = 8_000_000


def medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest the mean, used as the search entry point."""
    return int((points @ points.mean(axis=0)).argmax())


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build a robust-pruned graph and return its symmetric adjacency matrix.

    Points are inserted in batches that double the graph size. Each new point is used as a query,
    then linked in both directions to a pruned subset of the visited points. Points with more than
    `2 * degree` edges are pruned again.
    """
    order = np.roll(np.arange(len(points)), -medoid(points))
    points, edges = points[order], np.zeros((len(points), len(points)), bool)
    size = 1
    while size < len(points):
        batch = np.arange(size, min(2 * size, len(points)))
        entry_points = np.zeros((len(batch), 1), np.int64)
        cosines = search(
            points[:size], edges[:size, :size], points[batch], entry_points, beam
        )
        edges[batch, :size] = robust_prune(points, cosines, degree, alpha)
        edges[:size, batch] = edges[batch, :size].T
        for overfull in _iter_row_batches(
            np.flatnonzero(edges.sum(axis=1) > 2 * degree), points
        ):
            edge_cosines = np.full(
                (len(overfull), len(points)), UNVISITED, points.dtype
            )
            _fill_cosines(
                edge_cosines, points[overfull], points, *np.nonzero(edges[overfull])
            )
            edges[overfull] = robust_prune(points, edge_cosines, degree, alpha)
        size += len(batch)
    inverse_order = np.argsort(order)
    return (edges | edges.T)[inverse_order][:, inverse_order]


def robust_prune(
    points: np.ndarray, cosines: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Return a mask selecting at most `degree` neighbours for each row of candidate cosines.

    Candidates are considered nearest first. A candidate is pruned if an already selected neighbour
    is at least `alpha` times closer to it than the source point is. This keeps edge directions
    diverse and preserves some long-range edges.
    """
    neighbour_mask = np.zeros(cosines.shape, bool)
    for rows in _iter_row_batches(np.arange(len(cosines)), points):
        candidates = np.argsort(-cosines[rows], axis=1)[:, : 3 * degree]
        top_cosines = np.take_along_axis(cosines[rows], candidates, axis=1)
        pairwise_cosines = points[candidates] @ points[candidates].transpose(0, 2, 1)
        occludes = alpha**2 * (1 - pairwise_cosines) <= (1 - top_cosines)[:, None, :]
        eligible = top_cosines > UNVISITED
        selected = np.zeros(top_cosines.shape, bool)
        for rank in range(top_cosines.shape[1]):
            selected[:, rank] = eligible[:, rank]
            eligible &= ~(occludes[:, rank] & selected[:, rank, None])
        neighbour_mask[rows[:, None], candidates] = selected & (
            selected.cumsum(axis=1) <= degree
        )
    return neighbour_mask


def search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    in_range: float = np.inf,
) -> np.ndarray:
    """Run a beam search from `entry_points` and return each query's cosines to the visited points.

    Each step expands the `beam` best points so far, plus every point whose cosine is at least
    `in_range`, regardless of the beam width. The search ends when no points are left to expand.
    """
    degrees = edges.sum(axis=1)
    targets = np.nonzero(edges)[1]
    edge_offsets = start_offsets(degrees)
    rank = -min(beam, len(points))
    result = np.empty((len(queries), len(points)), points.dtype)
    for rows in _iter_row_batches(np.arange(len(queries)), points):
        cosines = np.full((len(rows), len(points)), UNVISITED, points.dtype)
        seen, queued = np.zeros((2, *cosines.shape), bool)
        np.put_along_axis(seen, entry_points[rows], True, axis=1)
        while len(rows):
            query, point = np.divmod(
                np.flatnonzero(seen & (cosines == UNVISITED)), len(points)
            )
            _fill_cosines(cosines, queries[rows], points, query, point)
            queued[query, point] = True
            cutoff = np.minimum(np.sort(cosines, axis=1)[:, rank], in_range)
            to_expand = queued & (cosines >= cutoff[:, None])
            queued ^= to_expand
            query, point = np.divmod(np.flatnonzero(to_expand), len(points))
            neighbours = targets[concat_ranges(edge_offsets[point], degrees[point])]
            seen[np.repeat(query, degrees[point]), neighbours] = True
            active = to_expand.any(axis=1)
            result[rows[~active]] = cosines[~active]
            rows = rows[active]
            cosines = cosines[active]
            seen = seen[active]
            queued = queued[active]
    return result


def _fill_cosines(
    cosines: np.ndarray, queries: np.ndarray, points: np.ndarray, *indices: np.ndarray
) -> None:
    """Fill `cosines` in place at the given row (query) and column (point) indices."""
    query, point = indices
    cosines[query, point] = np.einsum(
        "ij,ij->i", queries.take(query, 0), points.take(point, 0)
    )


def _iter_row_batches(rows: np.ndarray, points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of rows small enough to compare against all points in memory."""
    batch_size = max(_FLOATS_PER_BATCH // points.size, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
