"""A bidirectional FM-index of word ids (Ferragina and Manzini, 2000; Lam et al., 2009).

A phrase is represented by two equally sized intervals: one in the suffix array of the text, and one
in that of the reversed text. The two Burrows-Wheeler transforms (BWTs) list the words adjacent to
the phrase, so it can be extended in either direction without reading the text. Suffixes are sorted
only up to the maximum phrase length, so duplicate documents cost no more than others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from macroloom.llm.arrays import find_equal_runs, segment_ids, concat_ranges
from macroloom.llm.packets import as_records

# Separator id between text segments. No phrase contains it.
BREAK = 0
BWT_DTYPE = np.dtype([("before", np.uint32), ("after", np.uint32)])


class Intervals(NamedTuple):
    """Each phrase's offsets in the forward and reverse suffix arrays, and its occurrence count."""

    start: np.ndarray
    reverse_start: np.ndarray
    count: np.ndarray


def compute_bwts(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute both BWTs of BREAK-terminated word ids, for phrases of up to `depth` words."""
    reversed_text = np.roll(text[::-1], -1)
    bwts = (ids[_suffix_order(ids, depth) - 1] for ids in (text, reversed_text))
    return as_records(BWT_DTYPE, *bwts)


def join_overlapping_phrases(
    index: np.ndarray, phrases: Intervals
) -> tuple[np.ndarray, np.ndarray, Intervals]:
    """Find the (n + 1)-word phrases whose prefix and suffix are both in the n-word `phrases`.

    Returns the prefix indices, the suffix indices, and the intervals of the new phrases.
    """
    start, reverse_start, count = (column.astype(np.int64) for column in phrases)
    suffixes, left_starts, reverse_starts, counts = _extend(
        index["before"], start, reverse_start, count
    )
    prefixes, _, right_starts, _ = _extend(index["after"], reverse_start, start, count)
    prefix_by_start = np.full(len(index), -1, np.int32)
    prefix_by_start[right_starts] = prefixes
    prefixes = prefix_by_start[left_starts]
    matched = prefixes >= 0
    return (
        prefixes[matched],
        suffixes[matched],
        Intervals(left_starts[matched], reverse_starts[matched], counts[matched]),
    )


def _extend(
    bwt: np.ndarray, start: np.ndarray, other_start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each phrase by every adjacent word in the BWT.

    Returns each extension's source phrase index, its start offsets in this suffix array and in the
    opposite one, and its occurrence count.
    """
    bwt = bwt.astype(np.int64)
    pair_keys = np.sort(segment_ids(count) << 32 | bwt[concat_ranges(start, count)])
    run_starts, counts = find_equal_runs(pair_keys)
    is_word = pair_keys[run_starts] & 0xFFFFFFFF != BREAK
    run_starts = run_starts[is_word]
    counts = counts[is_word]
    phrase = pair_keys[run_starts] >> 32
    word = pair_keys[run_starts] & 0xFFFFFFFF
    # In the opposite suffix array, a phrase's extensions partition its interval in word id order.
    offsets = run_starts - (np.cumsum(count) - count)[phrase]
    # In this one, use backward search: count all smaller words plus this word's earlier rows.
    occurrences = np.sort(bwt << 32 | np.arange(len(bwt)))
    search_keys = word << 32 | start[phrase]
    sort_order = np.argsort(search_keys)
    new_starts = np.empty_like(search_keys)
    new_starts[sort_order] = np.searchsorted(occurrences, search_keys[sort_order])
    return phrase, new_starts, other_start[phrase] + offsets, counts


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by their first `depth` ids, packing as many as fit into one key."""
    bits = max(int(text.max()).bit_length(), 1)
    padded = np.append(text, np.full(depth, BREAK)).astype(np.int64)
    keys = padded[: len(text)]
    for shift in range(1, depth):
        if int(keys.max()).bit_length() + bits > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys << bits | padded[shift : shift + len(text)]
    return np.argsort(keys)
