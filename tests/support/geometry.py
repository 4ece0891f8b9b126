"""Brute-force reference geometry on (lon, lat) tuples, used to verify the spatial joins."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from macroloom.functions.sphere import EARTH_RADIUS_KM


def make_square_ring(west, south, size, clockwise=False):
    """Build a closed square ring from its southwest corner and side length."""
    east, north = west + size, south + size
    ring = [(west, south), (east, south), (east, north), (west, north), (west, south)]
    return ring[::-1] if clockwise else ring


def turn(a, b, c):
    """Return the 2D cross product, which is positive if c is left of the line from a to b."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def is_on_edge(point, a, b):
    """Return whether a point lies on the segment from a to b."""
    in_bbox = all(min(a[i], b[i]) <= point[i] <= max(a[i], b[i]) for i in (0, 1))
    return in_bbox and turn(a, b, point) == 0


def place(point, geom):
    """Classify a point as 'border', 'inside' or 'outside' relative to a multipolygon."""

    def ring_contains_point(ring):
        upward_crossings = sum(
            a[1] <= point[1] < b[1] and turn(a, b, point) > 0 for a, b in pairwise(ring)
        )
        downward_crossings = sum(
            b[1] <= point[1] < a[1] and turn(a, b, point) < 0 for a, b in pairwise(ring)
        )
        return upward_crossings != downward_crossings

    if any(
        is_on_edge(point, a, b)
        for rings in geom
        for ring in rings
        for a, b in pairwise(ring)
    ):
        return "border"
    is_inside = any(
        ring_contains_point(shell) and not any(map(ring_contains_point, holes))
        for shell, *holes in geom
    )
    return "inside" if is_inside else "outside"


def line_intersects_region(line, geom):
    """Return whether a line intersects a region, including its boundary."""
    if any(place(point, geom) != "outside" for point in line):
        return True
    return any(
        is_on_edge(a, p, q)
        or (turn(a, b, p) * turn(a, b, q) < 0 and turn(p, q, a) * turn(p, q, b) < 0)
        for rings in geom
        for ring in rings
        for a, b in pairwise(ring)
        for p, q in pairwise(line)
    )


def regions_intersect(first, second):
    """Return whether two regions intersect, including their boundaries."""
    ordered_pairs = ((first, second), (second, first))
    return any(
        line_intersects_region(ring, b)
        for a, b in ordered_pairs
        for rings in a
        for ring in rings
    )


def to_unit_vectors(degrees):
    """Convert an array whose last axis is (lon, lat) to 3D unit vectors."""
    lon, lat = np.moveaxis(np.radians(degrees), -1, 0)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def chord_to_great_circle_km(chord_lengths):
    """Convert chord lengths on the unit sphere to great-circle distances in km."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord_lengths / 2, 1))


def great_circle_distances_km(origin, points):
    """Compute great-circle distances in km from the chord lengths between unit vectors."""
    origin_vector, point_vectors = (
        to_unit_vectors(np.atleast_2d(degrees)) for degrees in (origin, points)
    )
    return chord_to_great_circle_km(
        np.linalg.norm(point_vectors - origin_vector, axis=1)
    )


def planar_distance(point, a, b):
    """Return the planar distance in degrees from a point to the segment from a to b."""
    point, a, b = np.array([point, a, b], float)
    squared_length = (b - a) @ (b - a)
    fraction = (
        np.clip((point - a) @ (b - a) / squared_length, 0, 1) if squared_length else 0
    )
    return np.linalg.norm(point - a - fraction * (b - a))
