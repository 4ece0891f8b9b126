"""Convert shapefile coordinates to degrees, on the same ellipsoid and without a datum shift."""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np

from macroloom.sources.shapefiles.records import UnreadableError

ToDegrees = Callable[[np.ndarray], np.ndarray]

_NUMBER_PATTERN = r"\s*([-+]?[\d.]+(?:e[-+]?\d+)?)\s*"
# Each latitude iteration adds more than two digits of precision.
_LATITUDE_ITERATIONS = 7


def identity_projection(points: np.ndarray) -> np.ndarray:
    """Return `points` unchanged, for coordinates that are already in degrees."""
    return points


def read_projection(wkt: str) -> ToDegrees:
    """Parse .prj WKT and return a function that converts coordinates to degrees.

    Only geographic and Lambert conformal conic coordinate systems are supported.
    """
    text = wkt.lower().strip()
    if re.match(r"geogcs\s*\[.*\]\Z", text, re.DOTALL):
        return identity_projection
    if not re.search(r'projection\s*\[\s*"lambert_conformal_conic(_[12]sp)?"', text):
        raise UnreadableError("neither geographic nor Lambert conformal conic")
    try:
        semi_major, inverse_flattening = re.findall(
            rf"spheroid\s*\[[^,]*,{_NUMBER_PATTERN},{_NUMBER_PATTERN}", text
        )[0]
        parameters = re.findall(rf'parameter\s*\[\s*"(\w+)"\s*,{_NUMBER_PATTERN}', text)
        # Skip the first unit, which is the angular unit of the nested geographic CRS.
        units = re.findall(rf"unit\s*\[[^,]*,{_NUMBER_PATTERN}", text)[1:]
        return _inverse_lambert(
            float(semi_major) / float(units[-1] if units else 1),
            1 / float(inverse_flattening) if float(inverse_flattening) else 0.0,
            {name: float(value) for name, value in parameters},
        )
    except (LookupError, ValueError, ArithmeticError) as error:
        raise UnreadableError("incomplete projection parameters") from error


def _inverse_lambert(
    semi_major: float, flattening: float, parameters: dict[str, float]
) -> ToDegrees:
    """Build the inverse Lambert conformal conic projection, using isometric latitudes.

    See Snyder, Map Projections: A Working Manual (1987), chapter 15.
    """
    e = math.sqrt(flattening * (2 - flattening))

    def isometric_lat(lat: float) -> float:
        return math.asinh(math.tan(lat)) - e * math.atanh(e * math.sin(lat))

    def parallel_radius(lat: float) -> float:
        return semi_major * math.cos(lat) / math.sqrt(1 - (e * math.sin(lat)) ** 2)

    lat_0 = parameters["latitude_of_origin"]
    lat_1 = parameters.get("standard_parallel_1", lat_0)
    lat_2 = parameters.get("standard_parallel_2", lat_1)
    lat_0, lat_1, lat_2 = map(math.radians, (lat_0, lat_1, lat_2))
    cone_constant = math.sin(lat_1)
    if lat_1 != lat_2:
        log_radius_ratio = math.log(parallel_radius(lat_1) / parallel_radius(lat_2))
        cone_constant = log_radius_ratio / (isometric_lat(lat_2) - isometric_lat(lat_1))
    # Projected distances from the cone's apex to the first standard parallel and to the origin.
    rho_1 = parameters.get("scale_factor", 1.0) * parallel_radius(lat_1) / cone_constant
    rho_0 = rho_1 * math.exp(
        cone_constant * (isometric_lat(lat_1) - isometric_lat(lat_0))
    )
    apex_x = parameters.get("false_easting", 0.0)
    apex_y = parameters.get("false_northing", 0.0) + rho_0
    central_meridian = parameters["central_meridian"]

    def to_degrees(points: np.ndarray) -> np.ndarray:
        dx = (points[:, 0] - apex_x) / rho_1
        dy = (apex_y - points[:, 1]) / rho_1
        lon = central_meridian + np.degrees(np.arctan2(dx, dy) / cone_constant)
        psi = isometric_lat(lat_1) - np.log(np.hypot(dx, dy)) / cone_constant
        spherical_psi = psi
        for _ in range(_LATITUDE_ITERATIONS):
            spherical_psi = psi + e * np.arctanh(e * np.tanh(spherical_psi))
        lat = np.degrees(np.arctan(np.sinh(spherical_psi)))
        return np.column_stack([lon - 360 * np.rint(lon / 360), lat])

    return to_degrees
