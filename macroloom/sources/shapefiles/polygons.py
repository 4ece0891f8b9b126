"""Parse a shapefile record into polygons with holes."""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np

from macroloom.sources.shapefiles.records import UnreadableError

NO_POLYGON = "no polygon shape"
# Shape type codes of Polygon, PolygonZ and PolygonM. Z and M values are ignored.
_POLYGON_TYPES = (5, 15, 25)
_PARTS_OFFSET = 44


class Shape(NamedTuple):
    """Polygons as lists of (n, 2) rings, shell first, with ring counts by winding order."""

    polygons: list[list[np.ndarray]]
    shell_count: int
    hole_count: int


def read_shape(record: bytes) -> Shape:
    """Parse a record into polygons, treating clockwise rings as shells and the rest as holes.

    Each hole is assigned to the smallest shell that contains it. An orphan hole is kept as a
    separate polygon, so no ring is dropped.
    """
    rings = _read_rings(record)
    areas = [_signed_area(ring) for ring in rings]
    polygons = {index: [ring] for index, ring in enumerate(rings) if areas[index] < 0}
    shells_by_area = sorted(polygons, key=lambda index: -areas[index])
    holes = [index for index in range(len(rings)) if index not in polygons]
    for hole in holes:
        enclosing_shells = (
            shell
            for shell in shells_by_area
            if _contains_ring(rings[shell], rings[hole])
        )
        polygons.setdefault(next(enclosing_shells, hole), []).append(rings[hole])
    return Shape(list(polygons.values()), len(shells_by_area), len(holes))


def _read_rings(record: bytes) -> list[np.ndarray]:
    if int.from_bytes(record[:4], "little") not in _POLYGON_TYPES:
        raise UnreadableError(NO_POLYGON)
    if len(record) < _PARTS_OFFSET:
        raise UnreadableError("cut off")
    ring_count, point_count = struct.unpack_from("<II", record, _PARTS_OFFSET - 8)
    points_offset = _PARTS_OFFSET + 4 * ring_count
    if ring_count == 0:
        raise UnreadableError(NO_POLYGON)
    if len(record) < points_offset + 16 * point_count:
        raise UnreadableError("cut off")
    points = np.frombuffer(record, "<f8", 2 * point_count, points_offset).reshape(-1, 2)
    starts = struct.unpack_from(f"<{ring_count}I", record, _PARTS_OFFSET)
    rings = [
        points[start:end] for start, end in zip(starts, (*starts[1:], point_count))
    ]
    if any(len(ring) < 4 for ring in rings):
        raise UnreadableError("ring with under four points")
    if any((ring[0] != ring[-1]).any() for ring in rings):
        raise UnreadableError("open ring")
    return rings


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum()) / 2


def _contains_ring(shell: np.ndarray, ring: np.ndarray) -> bool:
    """Check whether `shell` contains `ring`, using a winding number test.

    Rings may touch but not cross, so testing the first point off the shell's boundary is enough.
    """
    if (ring.min(axis=0) < shell.min(axis=0)).any() or (
        ring.max(axis=0) > shell.max(axis=0)
    ).any():
        return False
    for point in ring:
        x, y = (shell - point).T
        cross = x[:-1] * y[1:] - x[1:] * y[:-1]
        dot = x[:-1] * x[1:] + y[:-1] * y[1:]
        if not ((cross == 0) & (dot <= 0)).any():
            return bool(abs(np.arctan2(cross, dot).sum()) > np.pi)
    return True
