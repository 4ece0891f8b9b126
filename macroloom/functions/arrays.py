"""Conversions between Arrow list arrays and NumPy arrays for batch processing on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def as_single_array(column: ArrowColumn) -> pa.Array:
    """Return a column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def list_lengths(list_array: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return as_single_array(list_array).value_lengths().fill_null(0).to_numpy()


def items(list_array: ArrowColumn) -> pa.Array:
    """Flatten a list array into a single array of its elements."""
    if not list_lengths(list_array).any():
        # Spark omits the offsets for an empty inner list, and PyArrow crashes when reading them.
        return pa.array([], list_array.type.value_type)
    return as_single_array(list_array).flatten()


def build_list_array(
    values: pa.Array,
    lengths: Sequence[int] | np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def to_matrix(list_array: ArrowColumn) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix, one row per list."""
    return items(list_array).to_numpy(zero_copy_only=False).reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    return build_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )
