"""Test spatial joins and measures against reference geometry, including boundary edge cases."""

import json
import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pytest import approx

from macroloom.functions.sphere import EARTH_RADIUS_KM, KM_PER_DEGREE
from macroloom.jobs import enrich
from macroloom.operators.geo import grid, measures, overlay, proximity
from macroloom.operators.geo.simplify import simplify_geometry
from macroloom.plans.places import queries
from macroloom.schemas import BOUNDARIES, SEARCHES, SERIES, SOURCES
from tests.support import geometry
from tests.support.geometry import make_square_ring
from tests.support.rows import (
    make_df,
    collect_as_dict,
    series,
    table,
    collect_sorted_tuples,
)


def regions(spark, shapes, column="geom"):
    rows = [
        {"region_id": i, "layer": "L", column: shape} for i, shape in enumerate(shapes)
    ]
    return table(spark, BOUNDARIES, rows)


def make_series_with_locations(spark, points):
    return series(
        spark, *({"series_id": i, "location": p} for i, p in enumerate(points))
    )


def sites(spark, rows):
    columns = ("lon", "lat", "radius_km")
    return table(
        spark,
        SEARCHES,
        [dict(zip(columns, row), request_id=i) for i, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def shapes():
    """Multipolygons with mostly integer coordinates, so vertices and edges often match exactly."""
    rng = random.Random(1)
    sawtooth = [(x, -9 + 5 * (x % 2)) for x in range(-50, 51)] + [
        (50, -10),
        (-50, -10),
        (-50, -9),
    ]
    multipolygons = [
        [
            [make_square_ring(0, 0, 10), make_square_ring(2, 2, 6)],
            [make_square_ring(4, 4, 1)],
        ],
        [[make_square_ring(2, 2, 6, clockwise=True)]],
        [[make_square_ring(6, 6, 1)]],
        [[make_square_ring(10, 10, 1)]],
        [[make_square_ring(0.25, 0.25, 0.03125)]],
        [[make_square_ring(179, 0, 1)], [make_square_ring(-180, 0, 1)]],
        [[sawtooth]],
        [],
    ]
    while len(multipolygons) < 40:
        x, y = rng.randint(-10, 10), rng.randint(-10, 10)
        vertices = [(x + rng.randint(0, 4), y + rng.randint(0, 4)) for _ in range(3)]
        if geometry.turn(*vertices):
            multipolygons.append([[[*vertices, vertices[0]]]])
    return multipolygons


def test_bbox_join_returns_each_overlapping_pair_once_across_box_sizes(spark):
    rng = random.Random(2)

    def make_boxes(name):
        corners = [
            (rng.randint(-40, 40) / 4, rng.randint(-40, 40) / 4) for _ in range(150)
        ]
        sizes = [0, 0.001, 0.25, 1, 7, 300]
        rows = [
            (x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners
        ]
        ddl = f"{name}_id int, {name} struct<west:double,south:double,east:double,north:double>"
        return rows, make_df(spark, ddl, enumerate(rows))

    (left_boxes, left_df), (right_boxes, right_df) = make_boxes("a"), make_boxes("b")
    assert collect_sorted_tuples(
        grid.join_overlapping_boxes(left_df, "a", right_df, "b"), "a_id", "b_id"
    ) == [
        (i, j)
        for i, a in enumerate(left_boxes)
        for j, b in enumerate(right_boxes)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]


def test_point_in_polygon_join_excludes_boundaries_and_holes(spark, shapes):
    points = [(x / 2, y / 2) for x in range(-22, 24) for y in range(-22, 24)]
    points += [(179.5, 0.5), (-179.5, 0.5), (180.0, 0.5), (4.5, 4.5)]
    result_df = overlay.join_series_to_regions(
        make_series_with_locations(spark, [*points, (None, 1.0), None]),
        regions(spark, [*shapes, None]),
    )
    assert collect_sorted_tuples(result_df, "series_id", "region_id") == [
        (i, j)
        for i, point in enumerate(points)
        for j, shape in enumerate(shapes)
        if geometry.place(point, shape) == "inside"
    ]


def test_neighbors_include_corners_enclaves_and_containment(spark, shapes):
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shapes), 2)
        if geometry.regions_intersect(a, b)
    ]
    assert {(0, 1), (0, 3), (0, 4), (1, 2)} <= set(expected) and (0, 2) not in expected
    regions_df = regions(spark, shapes)
    assert (
        collect_sorted_tuples(
            overlay.find_neighbors(regions_df), "region_a", "region_b"
        )
        == expected
    )

    intersections_df = overlay.find_intersecting_regions(
        regions_df.filter("region_id >= 2"), regions_df.filter("region_id < 2")
    )
    assert collect_sorted_tuples(intersections_df, "right_id", "left_id") == [
        (i, j) for i, j in expected if i < 2 <= j
    ]


def test_river_join_includes_touching_regions_and_excludes_holes(spark, shapes):
    rng = random.Random(3)
    courses = [
        [(3, 3), (3, 7)],
        [(0, -1), (0, 1)],
        [(11, 11), (12, 12)],
        [(1, 1)],
        [(1, 1), (1, 9)],
    ]
    courses += [
        [(x, rng.randint(-12, 12)) for x in range(s, s + 3)] for s in range(-12, 12)
    ]
    courses += [[(x / 2, -6) for x in range(-40, 40)]]
    result_df = overlay.join_rivers_to_regions(
        regions(spark, courses, "course"), regions(spark, shapes)
    )
    expected = [
        (i, j)
        for i, course in enumerate(courses)
        for j, shape in enumerate(shapes)
        if geometry.line_intersects_region(course, shape)
    ]
    assert (0, 0) not in expected
    assert collect_sorted_tuples(result_df, "river_id", "region_id") == expected


@pytest.fixture(scope="module")
def globe():
    """Skewed worldwide points, and search sites that include the poles and the antimeridian."""
    rng = random.Random(4)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(600)]
    points += [(rng.gauss(-75, 0.02), rng.gauss(45, 0.02)) for _ in range(300)]
    points += [(10.0, 10.0)] * 400 + [(180.0, 0.0), (0.0, 90.0), (-179.95, 51.0)]
    centres = [
        (179.9, 51.0),
        (-180.0, 0.1),
        (0.0, 89.5),
        (33.0, -90.0),
        (10.0, 10.0),
        (-75.0, 45.0),
    ]
    return points, centres + [
        (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(20)
    ]


def test_radius_search_handles_antimeridian_and_poles(spark, globe):
    points, centres = globe
    circles = [
        (*centre, km)
        for centre in centres
        for km in (0.0, 30.0, None, 4000.0, 30_000.0)
    ]
    result_df = proximity.series_within_radius(
        sites(spark, circles), make_series_with_locations(spark, points)
    )
    assert collect_sorted_tuples(result_df, "request_id", "series_id") == [
        (i, j)
        for i, (*centre, km) in enumerate(circles)
        for j in np.flatnonzero(
            geometry.great_circle_distances_km(centre, points)
            <= (500 if km is None else km)
        )
    ]


@pytest.mark.parametrize("point_count", [3, None])
def test_nearest_series_match_brute_force_at_any_distance(spark, globe, point_count):
    points, centres = globe[0][:point_count], globe[1]
    result_df = proximity.nearest_series(
        sites(spark, [*centres, (None, 1.0)]), make_series_with_locations(spark, points)
    )
    assert collect_sorted_tuples(result_df, "request_id", "rank", "series_id") == [
        (i, rank, j)
        for i, centre in enumerate(centres)
        for rank, j in enumerate(
            geometry.great_circle_distances_km(centre, points).argsort(stable=True)[
                :10
            ],
            1,
        )
    ]


def test_region_distance_is_measured_to_nearest_edge(spark):
    shapes = [
        [[make_square_ring(0, 50, 2), make_square_ring(0.5, 50.5, 1)]],
        [[make_square_ring(-180, 60, 1)]],
        [[[(0, 89.9), (170, 89.9), (170, 89.95), (0, 89.95), (0, 89.9)]]],
        [[[(20, 0), (40, 30), (40, 0), (20, 0)]]],
    ]
    centres = [
        (1, 49.95),
        (0.1, 51),
        (1, 50.55),
        (1, 51),
        (179.9, 60.5),
        (-90, 89.99),
        (29.95, 15),
    ]
    result_df = proximity.find_regions_near_sites(
        sites(spark, centres), regions(spark, shapes), 10.0
    )

    def compute_distance_km(centre, shape):
        if geometry.place(centre, shape) != "outside":
            return 0.0
        samples = [
            np.linspace(a, b, 50_001) for ring in shape[0] for a, b in pairwise(ring)
        ]
        return geometry.great_circle_distances_km(centre, np.concatenate(samples)).min()

    distances = [
        (i, j, compute_distance_km(c, s))
        for i, c in enumerate(centres)
        for j, s in enumerate(shapes)
    ]
    expected = [(i, j, approx(km, abs=0.01)) for i, j, km in distances if km <= 10]
    assert len(expected) == 6
    assert (
        collect_sorted_tuples(result_df, "request_id", "region_id", "distance_km")
        == expected
    )


def test_tracts_near_sites_match_densely_sampled_boundaries(spark, data_dir, snapshot):
    actual = {
        row[:2]: row.distance_km
        for row in queries.tracts_near_sites(spark, data_dir).collect()
    }
    centres = (
        snapshot.read(SEARCHES).select("request_id", "lon", "lat").dropna().collect()
    )
    tracts_df = snapshot.read(BOUNDARIES).filter(
        "layer = 'us_tracts' AND size(geom) > 0"
    )
    for region_id, shape in tracts_df.select("region_id", "geom").collect():
        edges = np.array(
            [edge for rings in shape for ring in rings for edge in pairwise(ring)]
        )
        boundary = np.linspace(edges[:, 0], edges[:, 1], 400).reshape(-1, 2)
        bbox_min = boundary.min(axis=0) - 0.5
        bbox_max = boundary.max(axis=0) + 0.5
        for request_id, *centre in centres:
            expected_km = math.inf
            if (
                bbox_min[1] < centre[1] < bbox_max[1]
                and (centre[0] - bbox_min[0]) % 360 < bbox_max[0] - bbox_min[0]
            ):
                is_outside = geometry.place(centre, shape) == "outside"
                expected_km = (
                    geometry.great_circle_distances_km(centre, boundary).min()
                    if is_outside
                    else 0
                )
            if expected_km < 9.95 or (request_id, region_id) in actual:
                assert actual[request_id, region_id] == approx(expected_km, abs=0.05)


def test_region_areas_match_equal_area_projection(spark, data_dir, snapshot):
    def shoelace_area(shape, project):
        def ring_area(ring):
            vertices = list(map(project, ring))
            return (
                abs(
                    sum(geometry.turn(vertices[0], a, b) for a, b in pairwise(vertices))
                )
                / 2
            )

        return sum(
            ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in shape
        )

    def project_equal_area(point):
        return KM_PER_DEGREE * point.lon, EARTH_RADIUS_KM * math.sin(
            math.radians(point.lat)
        )

    shapes = dict(
        snapshot.read(BOUNDARIES).select("region_id", "geom").dropna().collect()
    )
    areas_df = queries.region_areas(spark, data_dir)
    assert collect_sorted_tuples(
        areas_df, "region_id", "area_sq_deg", "area_sq_km"
    ) == [
        (
            region_id,
            approx(shoelace_area(shape, tuple)),
            approx(shoelace_area(shape, project_equal_area), rel=0.01),
        )
        for region_id, shape in sorted(shapes.items())
    ]


def test_areas_and_centroids(spark):
    with_hole = [
        [
            make_square_ring(0, 0, 4, clockwise=True),
            make_square_ring(0, 0, 2, clockwise=True),
        ]
    ]
    degenerate = [[[(0, 0), (1, 1), (2, 2), (0, 0)]]]
    hemisphere = [[[(-180, 0), (180, 0), (180, 90), (-180, 90), (-180, 0)]]]
    tiny = [[make_square_ring(170, 80, 2**-30)]]
    regions_df = regions(
        spark, [with_hole, degenerate, hemisphere, tiny, [], None, with_hole]
    )
    assert collect_sorted_tuples(
        measures.compute_centroids(regions_df), "region_id", "longitude", "latitude"
    )[:5] == [
        (0, approx(7 / 3), approx(7 / 3)),
        (1, None, None),
        (2, 0.0, 45.0),
        (3, approx(170), approx(80)),
        (4, None, None),
    ]
    areas_df = measures.compute_areas(regions_df)
    assert collect_as_dict(areas_df, "region_id", "size_rank") == {
        2: 1,
        0: 2,
        6: 3,
        3: 4,
        1: 5,
        4: 6,
    }
    assert collect_as_dict(areas_df, "region_id", "area_sq_deg")[0] == 12
    # Half of the published surface area of the GRS 80 ellipsoid.
    assert collect_as_dict(areas_df, "region_id", "area_sq_km")[2] == approx(
        510_065_621.7 / 2
    )

    pairs_df = make_df(spark, "region_a bigint, region_b bigint", [(0, 6), (0, 1)])
    assert collect_sorted_tuples(
        measures.compute_pair_distances(regions_df, pairs_df)
    ) == [(0, 1, None), (0, 6, 0.0)]


def douglas_peucker(points, tolerance):
    distances = [
        geometry.planar_distance(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return [points[0], points[-1]]
    split_index = 1 + distances.index(max(distances))
    halves = points[: split_index + 1], points[split_index:]
    return douglas_peucker(halves[0], tolerance)[:-1] + douglas_peucker(
        halves[1], tolerance
    )


def assert_within_tolerance(ring, simplified, tolerance):
    remaining = iter(ring)
    assert len(simplified) >= 4 and simplified[0] == simplified[-1]
    assert all(point in remaining for point in simplified)
    for point in ring:
        assert (
            min(geometry.planar_distance(point, a, b) for a, b in pairwise(simplified))
            <= tolerance
        )


def test_simplification_preserves_tiny_and_degenerate_rings(spark):
    circle = [(math.cos(n / 30), math.sin(n / 30)) for n in [*range(188), 0]]
    rings = [circle, [(x / 1000, y / 1000) for x, y in circle], [(1.0, 1.0)] * 6]
    simplified_df = regions(spark, [[rings], None, []]).withColumn(
        "geom", simplify_geometry("geom", 0.01)
    )
    actual = {row.region_id: row.geom for row in simplified_df.collect()}
    assert (actual[1], actual[2]) == (None, [])
    for ring, simplified in zip(rings, actual[0][0], strict=True):
        assert_within_tolerance(ring, list(map(tuple, simplified)), 0.01)
    assert list(map(len, actual[0][0])) == [len(douglas_peucker(circle, 0.01)), 4, 4]


def test_exported_counties_stay_within_tolerance_and_vertex_limit(
    spark, data_dir, snapshot
):
    county_filter = "layer = 'us_counties' AND geom IS NOT NULL AND statefp <= '56'"
    counties = {
        row.region_id: row
        for row in snapshot.read(BOUNDARIES).filter(county_filter).collect()
    }
    exported = queries.prepare_boundaries(spark, data_dir).collect()
    assert sorted(row.region_id for row in exported) == sorted(counties)
    for row in exported:
        county, feature = counties[row.region_id], json.loads(row.feature)
        property_names = ("geoid", "name", "namelsad", "statefp")
        assert feature["properties"] == {
            name.upper(): county[name] for name in property_names
        }
        original_rings = [
            list(map(tuple, ring)) for rings in county.geom for ring in rings
        ]
        simplified_rings = [
            ring for rings in feature["geometry"]["coordinates"] for ring in rings
        ]
        for ring, simplified in zip(original_rings, simplified_rings, strict=True):
            assert_within_tolerance(ring, list(map(tuple, simplified)), 0.01)
        assert row.points_before == sum(map(len, original_rings))
        assert row.points_after == sum(map(len, simplified_rings))
        assert row.points_after <= 1.25 * sum(
            max(len(douglas_peucker(r, 0.01)), 4) for r in original_rings
        )


def test_geojson_round_trip_preserves_coordinates(spark, data_dir, snapshot):
    shapes = dict(
        snapshot.read(BOUNDARIES).select("region_id", "geom").dropna().collect()
    )
    features = dict(queries.export_geojson(spark, data_dir).collect())
    assert features.keys() == shapes.keys()
    for region_id, feature in features.items():
        coordinates = json.loads(feature)["geometry"]["coordinates"]
        assert json.dumps(coordinates) == json.dumps(shapes[region_id])
    for marker in queries.series_map_data(spark, data_dir).collect():
        point = {"type": "Point", "coordinates": [marker.longitude, marker.latitude]}
        assert json.loads(marker.geojson) == point


def test_missing_locations_are_backfilled_from_publisher_once(spark, warehouse):
    source_rows = [
        {"source_id": 1, "location_wkt": "point (1 2)"},
        {"source_id": 2, "location_wkt": "?"},
    ]
    warehouse.replace(SOURCES, table(spark, SOURCES, source_rows))
    series_df = series(
        spark,
        {"location": (5.0, 6.0)},
        {"location": (5.0, None)},
        "FX1",
        {"source_id": 9},
    )
    warehouse.replace(SERIES, series_df)
    origins = [
        collect_as_dict(enrich.assign_locations(warehouse), "series_id", "origin")
        for _ in range(2)
    ]
    assert origins[0] == {1: "own", 2: "publisher", 3: "none", 4: "none"}
    assert origins[1] == {1: "own", 2: "own", 3: "none", 4: "none"}
    assert collect_as_dict(warehouse.series, "series_id", "location.lat") == {
        1: 6,
        2: 2,
        3: None,
        4: None,
    }
