"""Banded edit distance for verifying candidate matches that pass the shared n-gram filter."""

from __future__ import annotations

import numpy as np

_EDIT_COST = 2**32


def extract_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    length: int,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Return one row of `length` symbols per start offset, zero-padded outside [lower, upper)."""
    positions = starts[:, None] + np.arange(length)
    in_bounds = (positions >= lower_bounds[:, None]) & (
        positions < upper_bounds[:, None]
    )
    return symbols.take(positions, mode="clip") * in_bounds


def align_banded(
    patterns: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a semi-global alignment of each pattern against its longer row in `texts`.

    The band has one diagonal per offset at which the pattern fits within the text. Returns, for
    each diagonal, the minimum edit distance of a match ending there and that match's start offset.
    """
    band_width = texts.shape[1] - patterns.shape[1] + 1
    insertion_costs = np.arange(band_width) * _EDIT_COST
    # Each DP cell packs the edit distance into the high bits and the start offset into the low bits.
    dp = np.tile(np.arange(band_width), (len(texts), 1))
    for position, symbol in enumerate(patterns.T):
        deletion_costs = dp[:, 1:] + _EDIT_COST
        dp += (
            texts[:, position : position + band_width] != symbol[:, None]
        ) * _EDIT_COST
        np.minimum(dp[:, :-1], deletion_costs, out=dp[:, :-1])
        dp = np.minimum.accumulate(dp - insertion_costs, axis=1) + insertion_costs
    return np.divmod(dp, _EDIT_COST)


def find_rows_within_edit_distance(
    patterns: np.ndarray, texts: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return the indices of rows for which `align_banded` finds a match within `max_edits` edits.

    This is much cheaper than `align_banded` on many rows: it uses a compact dtype for DP cells and
    prunes rows early once they exceed `max_edits`.
    """
    length, row_indices = patterns.shape[1], np.arange(len(texts))
    band_width = texts.shape[1] - length + 1
    patterns, texts = (
        np.ascontiguousarray(array.T, np.uint32) for array in (patterns, texts)
    )
    dp = np.zeros(
        (band_width, len(row_indices)), np.min_scalar_type(length + max_edits)
    )
    for position in range(length):
        deletion_costs = dp[1:] + 1
        dp += texts[position : position + band_width] != patterns[position]
        np.minimum(dp[:-1], deletion_costs, out=dp[:-1])
        for insertions in (2**power for power in range(max_edits.bit_length())):
            np.minimum(
                dp[insertions:], dp[:-insertions] + insertions, out=dp[insertions:]
            )
        is_active = dp.min(axis=0) <= max_edits
        if 2 * np.count_nonzero(is_active) < len(row_indices):
            filtered = (
                array.compress(is_active, axis=-1)
                for array in (row_indices, dp, patterns, texts)
            )
            row_indices, dp, patterns, texts = filtered
    return row_indices[dp.min(axis=0) <= max_edits]
