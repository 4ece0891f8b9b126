"""Douglas-Peucker simplification (Douglas and Peucker, 1973), vectorized over a batch of rings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from macroloom.functions.arrays import items, list_lengths, build_list_array
from macroloom.functions.columns import ColumnOrName
from macroloom.schemas import MULTIPOLYGON

_MIN_RING_POINTS = 4


def simplify_geometry(geom: ColumnOrName, tolerance: float) -> Column:
    """Drop vertices that lie within `tolerance` degrees of the simplified geometry.

    Every ring is preserved, stays closed and retains at least four of its vertices.
    """

    @arrow_udf(MULTIPOLYGON)
    def simplify(geometries: pa.Array) -> pa.Array:
        polygons = items(geometries)
        rings = items(polygons)
        points = items(rings)
        lon, lat = (axis.to_numpy(zero_copy_only=False) for axis in points.flatten())
        ring_ids = np.repeat(np.arange(len(rings)), list_lengths(rings))
        keep_mask = _douglas_peucker(lon + 1j * lat, ring_ids, tolerance)
        simplified_rings = build_list_array(
            points.filter(keep_mask),
            np.bincount(ring_ids[keep_mask], minlength=len(rings)),
        )
        simplified_polygons = build_list_array(simplified_rings, list_lengths(polygons))
        return build_list_array(
            simplified_polygons, list_lengths(geometries), geometries.is_null()
        )

    return simplify(geom)


def _douglas_peucker(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Points are encoded as complex numbers.

    Starting from each ring's endpoints, spans are split at their farthest point until all points
    are within tolerance. A span already within tolerance is split only to bring a ring up to its
    minimum size, one span at a time.
    """
    keep_mask = (np.diff(ring_ids, prepend=-1) != 0) | (
        np.diff(ring_ids, append=-1) != 0
    )
    pending_idx = np.flatnonzero(~keep_mask)
    while pending_idx.size:
        kept_idx = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(kept_idx, pending_idx)
        distances = _distance_to_edge(
            points[pending_idx],
            points[kept_idx[span_ids - 1]],
            points[kept_idx[span_ids]],
        )
        pending_ring_ids = ring_ids[pending_idx]
        below_min_size = (
            np.bincount(ring_ids[kept_idx])[pending_ring_ids] < _MIN_RING_POINTS
        )

        farthest_per_span = _argmax_per_group(distances, span_ids)
        split_idx = farthest_per_span[distances[farthest_per_span] > tolerance]
        farthest_per_ring = _argmax_per_group(distances, pending_ring_ids)
        keep_mask[pending_idx[split_idx]] = True
        keep_mask[pending_idx[farthest_per_ring[below_min_size[farthest_per_ring]]]] = (
            True
        )
        pending_idx = pending_idx[
            (np.isin(span_ids, span_ids[split_idx]) | below_min_size)
            & ~keep_mask[pending_idx]
        ]
    return keep_mask


def _distance_to_edge(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    edge = end - start
    projection_fraction = ((point - start) / np.where(edge == 0, 1, edge)).real
    return np.abs(point - start - np.clip(projection_fraction, 0, 1) * edge)


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. `groups` must be sorted ascending."""
    order = np.lexsort((-values, groups))
    return order[np.diff(groups, prepend=-1) != 0]
