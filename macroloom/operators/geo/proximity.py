"""Great-circle proximity searches around query sites, given as (request_id, lon, lat) rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, floor, lit, row_number

from macroloom.functions.sphere import (
    KM_PER_DEGREE,
    bounding_boxes,
    great_circle_km,
    wrap_longitude,
)
from macroloom.operators.geo import shapes
from macroloom.operators.geo.grid import join_overlapping_boxes, join_points_to_boxes
from macroloom.operators.geo.locations import filter_geolocated
from macroloom.operators.geo.overlay import locate_points

DEFAULT_RADIUS_KM = 500.0
# The nearest-neighbor search refines its grid through cells of 32, 2, 1/8 and 1/128 degrees.
_FINEST_CELL_DEGREES = 1 / 128
_CELL_SHIFTS = (12, 8, 4, 0)
# A segment of this length deviates from its chord by at most a few metres.
_MAX_SEGMENT_DEGREES = 0.1


def _select_sites(requests: DataFrame, *extra_cols: Column) -> DataFrame:
    return requests.dropna(subset=["lon", "lat"]).select(
        "request_id",
        col("lon").alias("site_lon"),
        col("lat").alias("site_lat"),
        *extra_cols,
    )


def _distance_from_site_km(lon: str, lat: str) -> Column:
    return great_circle_km("site_lon", "site_lat", lon, lat)


def series_within_radius(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Return the series at most `radius_km` from each site. A null radius uses the default."""
    radius = coalesce("radius_km", lit(DEFAULT_RADIUS_KM)).alias("radius_km")
    search_boxes = (
        _select_sites(requests, radius)
        .filter("radius_km >= 0")
        .withColumn("box", explode(bounding_boxes("site_lon", "site_lat", "radius_km")))
    )
    series_points = filter_geolocated(series).withColumn(
        "wrapped_lon", wrap_longitude("lon")
    )
    return (
        join_points_to_boxes(series_points, search_boxes, lon="wrapped_lon")
        .withColumn("distance_km", _distance_from_site_km("lon", "lat"))
        .filter("distance_km <= radius_km")
        .select(
            "request_id", "series_id", "source_series_id", "series_name", "distance_km"
        )
    )


def nearest_series(
    requests: DataFrame, series: DataFrame, count: int = 10
) -> DataFrame:
    """Return the `count` series nearest to each site, at any distance. Ties go to the lower id.

    This is an exact k-nearest-neighbor search, using branch and bound on successively finer grids
    of series counts. A cell is pruned for a site once `count` series lie in cells that are closer
    by more than one cell diagonal.
    """
    location_window = Window.partitionBy("lon", "lat").orderBy("series_id")
    series_points = (
        filter_geolocated(series)
        .select("series_id", "source_series_id", "lon", "lat")
        .withColumn("turn", row_number().over(location_window))
        .filter(col("turn") <= count)
        .withColumn("x", floor(wrap_longitude("lon") / _FINEST_CELL_DEGREES))
        .withColumn("y", floor(col("lat") / _FINEST_CELL_DEGREES))
    )

    def build_cell_sql(shift: int) -> str:
        return f"struct(shiftright(x, {shift}) AS x, shiftright(y, {shift}) AS y)"

    # The search starts from the four quadrants around (0, 0).
    parent_shift = _CELL_SHIFTS[0] + 4
    quadrants = ", ".join(
        f"struct({x}L AS x, {y}L AS y)" for x in (-1, 0) for y in (-1, 0)
    )
    candidate_cells = _select_sites(
        requests, expr(f"explode(array({quadrants})) AS parent")
    )
    for shift in _CELL_SHIFTS:
        cell_size = _FINEST_CELL_DEGREES * 2**shift
        diagonal_km = 1.001 * math.sqrt(2) * cell_size * KM_PER_DEGREE
        cell_counts = series_points.groupBy(
            expr(f"{build_cell_sql(parent_shift)} AS parent"),
            expr(f"{build_cell_sql(shift)} AS cell"),
        ).count()
        cell_distance = _distance_from_site_km(
            f"((cell.x + 0.5D) * {cell_size}D)", f"((cell.y + 0.5D) * {cell_size}D)"
        )
        min_closer_count = expr(
            "sum(count) OVER (PARTITION BY request_id ORDER BY distance_km"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {diagonal_km!r}D PRECEDING)"
        )
        candidate_cells = (
            candidate_cells.join(cell_counts, "parent")
            .withColumn("distance_km", cell_distance)
            .withColumn("surely_nearer", coalesce(min_closer_count, lit(0)))
            .filter(col("surely_nearer") < count)
            .selectExpr("request_id", "site_lon", "site_lat", "cell AS parent")
        )
        parent_shift = shift

    distance_window = Window.partitionBy("request_id").orderBy(
        "distance_km", "series_id"
    )
    return (
        candidate_cells.join(
            series_points.selectExpr("*", f"{build_cell_sql(0)} AS parent"), "parent"
        )
        .withColumn("distance_km", _distance_from_site_km("lon", "lat"))
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= count)
        .select("request_id", "rank", "series_id", "source_series_id", "distance_km")
    )


def _project_to_tangent_plane(lon: str, lat: str) -> Column:
    """Project a point to (x, y) on the plane tangent to the sphere at the site."""
    delta_lon = f"radians({lon} - site_lon)"
    return expr(
        f"""struct(
            cos(radians({lat})) * sin({delta_lon}) AS x,
            cos(radians(site_lat)) * sin(radians({lat}))
                - sin(radians(site_lat)) * cos(radians({lat})) * cos({delta_lon}) AS y)"""
    )


def find_regions_near_sites(
    requests: DataFrame, regions: DataFrame, within_km: float
) -> DataFrame:
    """Return the regions at most `within_km` from each site, with 0 km for a site inside a region.

    Distance is measured to the nearest point on any edge. Edges are split into segments short
    enough to treat as straight, and the site is projected onto each segment.
    """
    sites = _select_sites(requests)
    search_box = explode(bounding_boxes("site_lon", "site_lat", lit(within_km)))
    border_runs = shapes.extract_border_runs(regions)
    candidates = join_overlapping_boxes(
        sites.withColumn("reach", search_box), "reach", border_runs, "box"
    )

    def interpolate(position: str) -> list[str]:
        return [
            f"(a.{c} + (b.{c} - a.{c}) * ({position}) / pieces)" for c in ("lon", "lat")
        ]

    edge_span = "greatest(abs(b.lon - a.lon), abs(b.lat - a.lat))"
    squared_length = "pow(p.x - q.x, 2) + pow(p.y - q.y, 2)"
    projection_fraction = (
        f"try_divide(p.x * (p.x - q.x) + p.y * (p.y - q.y), {squared_length})"
    )
    edge_distances = (
        shapes.edges(candidates)
        .selectExpr(
            "*", f"greatest(ceil({edge_span} / {_MAX_SEGMENT_DEGREES}), 1) AS pieces"
        )
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
        .withColumns(
            {
                "p": _project_to_tangent_plane(*interpolate("piece")),
                "q": _project_to_tangent_plane(*interpolate("piece + 1")),
            }
        )
        .selectExpr("*", f"least(greatest({projection_fraction}, 0), 1) AS foot")
        .select(
            "request_id",
            "region_id",
            _distance_from_site_km(*interpolate("piece + foot")),
        )
    )
    points = sites.toDF("request_id", "lon", "lat")
    covered_sites = points.join(locate_points(points, regions), ["lon", "lat"])
    return (
        covered_sites.selectExpr("request_id", "region_id", "0D AS distance_km")
        .union(edge_distances)
        .groupBy("request_id", "region_id")
        .agg(F.min("distance_km").alias("distance_km"))
        .filter(col("distance_km") <= within_km)
        .join(regions, "region_id")
        .select("request_id", "region_id", "geoid", "distance_km")
    )
