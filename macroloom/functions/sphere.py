"""Spherical geometry: distances, bounding boxes, WKT and GeoJSON. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    concat,
    cos,
    degrees,
    expr,
    greatest,
    least,
    lit,
    radians,
    regexp_extract,
    rint,
    signum,
    sin,
    struct,
    to_json,
    when,
)

from macroloom.functions.columns import ColumnOrName, as_column
from macroloom.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_BOX_MARGIN_DEGREES = 1e-6
_NUMBER = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)"
_WKT_POINT = rf"(?i)\A\s*POINT\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*\)\s*\z"


def wrap_longitude(lon: ColumnOrName) -> Column:
    """Normalize a longitude to the range [-180, 180]."""
    lon = as_column(lon)
    return lon - rint(lon / 360) * 360


def great_circle_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the haversine distance in km between two points; exactly 0 for equal points."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians(({lon_b} - {lon_a}) % 360) / 2), 2)"
    )
    # Floating-point error can push the haversine of antipodal points slightly above 1.
    return f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt(abs({haversine}))), pi() / 2)"


def great_circle_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return `great_circle_sql` as a Column. Arguments are column names or parenthesized SQL."""
    return expr(great_circle_sql(lon_a, lat_a, lon_b, lat_b))


def unit_vector_sql(lon: str, lat: str) -> dict[str, str]:
    """Build SQL for a point's x, y and z coordinates on the unit sphere.

    Cartesian coordinates need no special handling at the poles or the antimeridian.
    """
    return {
        "x": f"(cos(radians({lat})) * cos(radians({lon})))",
        "y": f"(cos(radians({lat})) * sin(radians({lon})))",
        "z": f"sin(radians({lat}))",
    }


def bounding_boxes(
    lon: ColumnOrName, lat: ColumnOrName, radius_km: ColumnOrName
) -> Column:
    """Return one or two disjoint (west, south, east, north) bounding boxes that cover a circle.

    A circle that crosses the antimeridian gets a box on each side. A circle that contains a pole
    gets one box spanning all longitudes.
    """
    lon, lat = wrap_longitude(lon), as_column(lat)
    dlat = as_column(radius_km) / KM_PER_DEGREE + _BOX_MARGIN_DEGREES
    dlon = degrees(asin(sin(radians(dlat)) / cos(radians(lat))))

    def make_box(west: Column, east: Column) -> Column:
        return struct(
            west.alias("west"),
            greatest(lat - dlat, lit(-90.0)).alias("south"),
            east.alias("east"),
            least(lat + dlat, lit(90.0)).alias("north"),
        )

    box = make_box(lon - dlon, lon + dlon)
    shifted_lon = lon - signum(lon) * 360
    return (
        when(F.abs(lat) + dlat >= 90, array(make_box(lit(-180.0), lit(180.0))))
        .when(
            F.abs(lon) + dlon >= 180,
            array(box, make_box(shifted_lon - dlon, shifted_lon + dlon)),
        )
        .otherwise(array(box))
    )


def parse_wkt_point(text: ColumnOrName) -> Column:
    """Parse WKT `POINT(lon lat)` into a struct, ignoring case and spacing; null if invalid."""
    lon, lat = (
        regexp_extract(text, _WKT_POINT, group).try_cast("double") for group in (1, 2)
    )
    return when(
        is_finite(lon) & is_finite(lat), struct(lon.alias("lon"), lat.alias("lat"))
    )


def wkt_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Format a point as WKT that round-trips without loss of precision."""
    lon = as_column(lon).cast("string")
    lat = as_column(lat).cast("string")
    return concat(lit("POINT("), lon, lit(" "), lat, lit(")"))


def geojson_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Format a point as a GeoJSON geometry."""
    return to_json(
        struct(lit("Point").alias("type"), array(lon, lat).alias("coordinates"))
    )
