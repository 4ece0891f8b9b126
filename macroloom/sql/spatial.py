"""SQL bodies for the spatial lookups around a site (`site_lat`, `site_lon`).

When called for each row of a table, they run as equi-joins on grid cells, so each site is compared
only with nearby series.
"""

from __future__ import annotations

import math
from itertools import pairwise

from macroloom.functions.sphere import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    great_circle_sql,
    unit_vector_sql,
)
from macroloom.operators.geo.proximity import DEFAULT_RADIUS_KM

# The radius lookup uses one grid per search radius; the largest exceeds the Earth's diameter.
_SEARCH_RADII_KM = (25, 200, 1600, 12800)
# The nearest-neighbour lookup refines four quadrants into cells of 32, 4, 1/2, ... 1/1024 degrees.
_FINEST_CELLS_PER_DEGREE = 1024
# On grids too fine to broadcast, each site sorts, and may shuffle, the non-empty children of about
# ten cells. Cells that are likely to be dense are therefore split into 16 children instead of 64.
_CELL_SHIFTS = (63, 15, 12, 9, 7, 5, 3, 0)
# Grids of half a degree or coarser have at most about 500,000 cells, so they are broadcast.
_BROADCAST_SHIFT = 9
_ROUNDING_TOLERANCE_KM = 1e-6


def series_cells() -> str:
    """Build SQL that maps each located series to all cells (4 * `reach` wide) within `reach`."""
    lateral_views = (
        f"""LATERAL VIEW explode(sequence(
                floor(({coord} - (reach + 0.001)) / (4 * reach)),
                floor(({coord} + (reach + 0.001)) / (4 * reach)))) AS {axis}"""
        for axis, coord in _cartesian_coords_sql("lon", "lat").items()
    )
    return f"""SELECT * FROM series_locations
               LATERAL VIEW explode(array{_SEARCH_RADII_KM}) AS reach {" ".join(lateral_views)}"""


def series_within_km() -> str:
    """Build SQL for series within `km` of the site, using the finest grid covering that radius."""
    radius = f"coalesce(km, {DEFAULT_RADIUS_KM})"
    when_clauses = " ".join(
        f"WHEN {radius} <= {km} THEN {km}" for km in _SEARCH_RADII_KM[:-1]
    )
    grid_radius = f"CASE {when_clauses} ELSE {_SEARCH_RADII_KM[-1]} END"
    site_coords = _cartesian_coords_sql("site_lon", "site_lat")
    cell = {"reach": grid_radius} | {
        axis: f"floor({coord} / (4 * {grid_radius}))"
        for axis, coord in site_coords.items()
    }
    # Below a DISTINCT, comparing bitwise complements makes the site's cell a join key.
    join_condition = " AND ".join(
        f"~{name} = ~({value})" for name, value in cell.items()
    )
    return f"""
        SELECT DISTINCT * FROM (
            SELECT series_id, source_series_id, series_name,
                   {great_circle_sql("site_lon", "site_lat", "lon", "lat")} AS distance_km
            FROM series_cells WHERE {join_condition})
        WHERE distance_km <= {radius}"""


def nearest_series() -> str:
    """Build SQL for the `wanted_rows` series nearest to the site, with no distance limit.

    On successively finer grids, per-cell counts bound the distance to the k-th nearest series, and
    cells beyond that bound are pruned. The final candidates are individual points. Many series may
    share a point, so only as many as are still needed are joined. Ties go to the lowest series ID.
    """
    candidates = """
        SELECT * FROM (SELECT site_lon AS from_lon, site_lat AS from_lat, wanted_rows AS wanted)
        LATERAL VIEW explode(array(-1L, 0L)) AS x LATERAL VIEW explode(array(-1L, 0L)) AS y
        WHERE abs(from_lon + from_lat) < double('inf')"""
    for parent_shift, shift in pairwise(_CELL_SHIFTS):
        cell_degrees = 2**shift / _FINEST_CELLS_PER_DEGREE
        child_cells = f"""
            SELECT *, (inner_x + 0.5D) * {cell_degrees}D AS lon, (inner_y + 0.5D) * {cell_degrees}D AS lat
            FROM (SELECT shiftright(fine_x, {parent_shift}) AS x,
                         shiftright(fine_y, {parent_shift}) AS y,
                         shiftright(fine_x, {shift}) AS inner_x,
                         shiftright(fine_y, {shift}) AS inner_y, sum(members) AS members
                  FROM points GROUP BY 1, 2, 3, 4)"""
        diagonal_km = 1.001 * math.sqrt(2) * cell_degrees * KM_PER_DEGREE
        nearby_cells = _prune_cells_sql(
            candidates, child_cells, diagonal_km, shift >= _BROADCAST_SHIFT
        )
        candidates = f"SELECT from_lon, from_lat, wanted, inner_x AS x, inner_y AS y FROM ({nearby_cells})"
    points = "SELECT fine_x AS x, fine_y AS y, lon, lat, members FROM points"
    return f"""
        WITH places AS (
            SELECT series_id, source_series_id, series_name, lon, lat,
                   shiftright(series_id, 16) AS id_range
            FROM series_locations WHERE abs(lon + lat) < double('inf')),
        id_ranges AS (SELECT lon, lat, id_range, count(*) AS members FROM places GROUP BY ALL),
        points AS (
            SELECT lon, lat, {_finest_cell_sql("lon")} AS fine_x, {_finest_cell_sql("lat")} AS fine_y,
                   sum(members) AS members
            FROM id_ranges GROUP BY lon, lat),
        queued AS (
            SELECT *, earlier + row_number() OVER (
                          PARTITION BY lon, lat, id_range ORDER BY series_id) AS turn
            FROM places JOIN (
                SELECT lon, lat, id_range, sum(members) OVER (
                           PARTITION BY lon, lat ORDER BY id_range) - members AS earlier
                FROM id_ranges) USING (lon, lat, id_range))
        SELECT rank, series_id, source_series_id, series_name, distance_km
        FROM (SELECT *, row_number() OVER (ORDER BY distance_km, series_id) AS rank
              FROM (SELECT *, explode(sequence(1L, least(members, wanted - nearer))) AS turn
                    FROM ({_prune_cells_sql(candidates, points, _ROUNDING_TOLERANCE_KM, broadcast=False)}))
              JOIN queued USING (lon, lat, turn))
        WHERE rank <= wanted"""


def _prune_cells_sql(
    candidates: str, children: str, margin_km: float, broadcast: bool
) -> str:
    """Build SQL keeping the candidates' children with under `wanted` series provably closer."""
    return f"""
        SELECT * FROM (
            SELECT *, coalesce(sum(members) OVER (
                ORDER BY distance_km RANGE BETWEEN UNBOUNDED PRECEDING AND {margin_km!r}D PRECEDING
            ), 0) AS nearer
            FROM (SELECT {"/*+ BROADCAST(parts) */" if broadcast else ""} *,
                         {great_circle_sql("from_lon", "from_lat", "lon", "lat")} AS distance_km
                  FROM ({candidates}) JOIN ({children}) AS parts USING (x, y)))
        WHERE nearer < wanted"""


def _finest_cell_sql(degrees: str) -> str:
    return f"floor((pmod({degrees} + 180, 360) - 180) * {_FINEST_CELLS_PER_DEGREE})"


def _cartesian_coords_sql(lon: str, lat: str) -> dict[str, str]:
    return {
        axis: f"{EARTH_RADIUS_KM}D * {coord}"
        for axis, coord in unit_vector_sql(lon, lat).items()
    }
