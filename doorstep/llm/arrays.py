"""NumPy helpers for hashing and for ragged arrays (many short lists flattened into one array)."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def draw(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's SplitMix64 random sequence."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * _INCREMENT)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values along the last axis."""
    num_windows = values.shape[-1] - width + 1
    values = values.astype(np.uint64, copy=False)
    hashes = values[..., :num_windows] * _INCREMENT
    for offset in range(1, width):
        hashes += values[..., offset : offset + num_windows]
        hashes *= _INCREMENT
    hashes ^= hashes >> 32
    return hashes


def hash_shingles(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes of each list's shingles of size `width`, and the shingle count per list.

    A non-empty list shorter than `width` is zero-padded to one shingle. An empty list has none.
    """
    padded = np.insert(
        values, np.repeat(np.cumsum(lengths), np.maximum(width - lengths, 0)), 0
    )
    padded_lengths = np.maximum(lengths, width)
    counts = np.where(lengths > 0, padded_lengths - width + 1, 0)
    return (
        hash_windows(padded, width)[
            concat_ranges(start_offsets(padded_lengths), counts)
        ],
        counts,
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = np.repeat(starts - start_offsets(lengths), lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask from `run_start_mask`."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
