"""NumPy helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by the per-key sums of each value array."""
    order = np.argsort(keys)
    keys = keys[order]
    starts, _ = find_equal_runs(keys)
    return keys[starts], *(np.add.reduceat(column[order], starts) for column in values)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each weighing under `limit` excluding its first item."""
    starts, _ = find_equal_runs(np.cumsum(weights, dtype=np.int64) // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def concat_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate 1-D arrays of one dtype as bytes, which is much faster than copying fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def rebatch_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into non-empty batches of about `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_rows += len(array)
        if buffered_rows >= target_rows:
            batch = concat_arrays(buffer)
            buffer = []
            buffered_rows = 0
            yield batch
    if buffered_rows:
        yield concat_arrays(buffer)


def spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.column_stack([nodes, nodes[roots]])[roots != np.arange(len(nodes))]
