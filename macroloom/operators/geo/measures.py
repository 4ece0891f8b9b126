"""Region areas and centroids, computed by aggregating over polygon edges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atanh, col, desc, expr, radians, sin, struct

from macroloom.functions.sphere import great_circle_km
from macroloom.operators.geo import shapes
from macroloom.operators.scaling.joins import generate_unordered_pairs
from macroloom.operators.scaling.ranking import with_group_row_number

# The GRS 80 ellipsoid: equatorial radius in km, and flattening.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257222101
# Three-point Gauss-Legendre quadrature on [0, 1], as (position, weight).
_QUADRATURE = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)


def _zone_area(lat: Column) -> Column:
    """Return the area in square km between the equator and `lat`, per degree of longitude."""
    eccentricity = math.sqrt(FLATTENING * (2 - FLATTENING))
    scale = math.radians(
        (EQUATORIAL_RADIUS_KM * (1 - FLATTENING)) ** 2 / (2 * eccentricity)
    )
    e_sin_lat = sin(radians(lat)) * eccentricity
    return (e_sin_lat / (1 - e_sin_lat * e_sin_lat) + atanh(e_sin_lat)) * scale


def with_area_and_centroid(regions: DataFrame) -> DataFrame:
    """Add area_sq_deg, area_sq_km, longitude and latitude, dropping regions with a null geom.

    Shells add area and holes subtract it, regardless of winding order. The centroid is planar, and
    null for a zero-area region. Each ring uses its first vertex as a local origin to preserve
    precision for small rings.
    """
    rings = shapes.rings(shapes.polygons(regions)).selectExpr(
        "*", "get(points, 0).lon AS x0", "get(points, 0).lat AS y0"
    )
    cross_product = "((a.lon - x0) * (b.lat - y0) - (b.lon - x0) * (a.lat - y0))"
    mean_zone_area = sum(
        _zone_area(expr(f"a.lat + (b.lat - a.lat) * {position!r}D")) * weight
        for position, weight in _QUADRATURE
    )
    swept_area = (mean_zone_area - _zone_area(col("y0"))) * expr("b.lon - a.lon")
    per_ring = (
        shapes.edges(rings)
        .groupBy("region_id", "polygon_no", "ring_no")
        .agg(
            expr(f"sum({cross_product}) / 2 AS area"),
            expr(f"sum({cross_product} * (a.lon + b.lon + x0)) / 6 AS moment_x"),
            expr(f"sum({cross_product} * (a.lat + b.lat + y0)) / 6 AS moment_y"),
            F.sum(swept_area).alias("surface"),
        )
        .selectExpr("*", "if(ring_no = 0, 1, -1) AS role")
    )
    per_region = per_ring.groupBy("region_id").agg(
        expr("sum(role * abs(area)) AS area_sq_deg"),
        expr("sum(role * abs(surface * signum(area))) AS area_sq_km"),
        expr("sum(role * signum(area) * moment_x) AS moment_x"),
        expr("sum(role * signum(area) * moment_y) AS moment_y"),
    )
    return (
        regions.filter("geom IS NOT NULL")
        .join(per_region, "region_id", "left")
        .selectExpr(
            *regions.columns,
            "coalesce(area_sq_deg, 0) AS area_sq_deg",
            "coalesce(area_sq_km, 0) AS area_sq_km",
            "try_divide(moment_x, area_sq_deg) AS longitude",
            "try_divide(moment_y, area_sq_deg) AS latitude",
        )
    )


def compute_areas(regions: DataFrame) -> DataFrame:
    """Return each region's planar and ellipsoidal area, and its `size_rank` within its layer."""
    areas = with_area_and_centroid(regions).select(
        "region_id", "layer", "geoid", "area_sq_deg", "area_sq_km"
    )
    order_by = [desc("area_sq_km"), "region_id"]
    return with_group_row_number(areas, ["layer"], order_by, "size_rank").drop(
        "group_size"
    )


def compute_centroids(regions: DataFrame) -> DataFrame:
    """Return each region's area-weighted centroid, which may lie outside the region."""
    return with_area_and_centroid(regions).select(
        "region_id", "layer", "geoid", "longitude", "latitude"
    )


def build_distance_table(regions: DataFrame) -> DataFrame:
    """Compute all pairwise distances between region centroids. Intended for top-level regions."""
    centroids = compute_centroids(regions).drop("geoid").dropna()
    return generate_unordered_pairs(centroids, "region_id").select(
        col("a.region_id").alias("region_a"),
        col("b.region_id").alias("region_b"),
        expr("a.layer != b.layer AS cross_border"),
        _centroid_distance_km().alias("distance_km"),
    )


def compute_pair_distances(regions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the centroid distance to each (region_a, region_b) row of `pairs`."""
    centroids = compute_centroids(regions).select(
        "region_id", struct("longitude", "latitude")
    )
    return (
        pairs.join(centroids.toDF("region_a", "a"), "region_a", "left")
        .join(centroids.toDF("region_b", "b"), "region_b", "left")
        .select(*pairs.columns, _centroid_distance_km().alias("distance_km"))
    )


def _centroid_distance_km() -> Column:
    return great_circle_km("a.longitude", "a.latitude", "b.longitude", "b.latitude")
