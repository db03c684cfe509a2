"""Ragged arrays for use within a task, stored as flat NumPy values plus offsets (``bounds``)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return offsets such that list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def local_indices(bounds: np.ndarray) -> np.ndarray:
    """Return each value's index within its list."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def count_marked(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the values in each list for which ``mask`` is true."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    bounds = run_bounds(lengths_to_bounds(weights)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and bounds, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
