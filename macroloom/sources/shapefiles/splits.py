"""Plan record-aligned input splits so that tasks can read a large file by byte range.

A .dbf has fixed-size records. A .shp is split at offsets from its .shx index. If the index is
missing or inconsistent with the records, a single task scans the record headers instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, zip_longest
from typing import NamedTuple

from macroloom.sources.shapefiles import records
from macroloom.sources.task_files import FileBytes

_INDEX_ENTRY_BYTES = 8
_PEEK_BYTES = 2**12


class Split(NamedTuple):
    """`count` records (all remaining if None) from byte `offset`, preceded by `skipped` records."""

    skipped: int = 0
    offset: int = records.SHP_HEADER_BYTES
    count: int | None = None


def plan_splits(path: str, index_path: str | None, split_bytes: int) -> list[Split]:
    """Divide a file into splits of about `split_bytes`. An unsplittable file gets one split."""
    extension, split_points = path.rpartition(".")[2].lower(), []
    with FileBytes(path, _PEEK_BYTES) as content:
        try:
            if extension == "dbf":
                offsets = records.read_attribute_header(content).starts
                start_indices = range(
                    0, len(offsets), max(split_bytes // offsets.step, 1)
                )
                split_points = [
                    (record_idx, offsets[record_idx]) for record_idx in start_indices
                ]
            elif extension == "shp":
                split_points = index_path and _find_split_points(
                    content, index_path, split_bytes
                )
                split_points = split_points or list(_walked_cuts(content, split_bytes))
        except records.UnreadableError:
            # Fall back to a single split; the task that reads it reports the error.
            return [Split()]
    return [
        Split(record_idx, offset, next_point and next_point[0] - record_idx)
        for (record_idx, offset), next_point in zip_longest(
            split_points, split_points[1:]
        )
    ] or [Split()]


def _find_split_points(
    shp: FileBytes, index_path: str, split_bytes: int
) -> list[tuple[int, int]]:
    """Binary-search the index for split points and validate each against its record header."""
    end = records.shapes_end_offset(shp)
    with FileBytes(index_path, _PEEK_BYTES) as shx:
        entries = range(records.SHP_HEADER_BYTES, len(shx), _INDEX_ENTRY_BYTES)

        def read_offset(entry: int) -> int:
            return 2 * int.from_bytes(shx[entry : entry + 4])

        def is_valid_entry(record_idx: int) -> bool:
            entry = entries[record_idx]
            offset = read_offset(entries[record_idx])
            expected_header = (record_idx + 1).to_bytes(4) + shx[entry + 4 : entry + 8]
            return offset < end and shp[offset : offset + 8] == expected_header

        candidates = {
            bisect_left(entries, pos, key=read_offset)
            for pos in range(0, end, split_bytes)
        }
        start_indices = sorted(candidates - {len(entries)})
        split_points = [
            (record_idx, read_offset(entries[record_idx]))
            for record_idx in start_indices
        ]
        if split_points[:1] != [Split()[:2]] or not all(
            map(is_valid_entry, [*start_indices, len(entries) - 1])
        ):
            return []
        _, last_record_end = next(
            records.iter_shape_offsets(shp, read_offset(entries[-1]))
        )
        return split_points if last_record_end >= end else []


def _walked_cuts(shp: FileBytes, split_bytes: int) -> Iterator[tuple[int, int]]:
    offsets = enumerate(offset for offset, _ in records.iter_shape_offsets(shp))
    return (
        next(group)
        for _, group in groupby(offsets, lambda point: point[1] // split_bytes)
    )
