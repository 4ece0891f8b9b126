"""Tests for shape containment and distances against brute-force reference implementations."""

import random
from itertools import chain, pairwise, product

import numpy as np
import pytest

from macroloom.operators.geo import box_trees, containment, distances
from macroloom.plans.places import queries
from macroloom.plans.statements import statement
from macroloom.schemas import BOUNDARIES
from tests.support import geometry
from tests.support.compare import run_sql
from tests.support.geometry import make_square_ring
from tests.support.rows import table, collect_sorted_tuples

GRID_SIZE = 12
# All edges below follow the grid or its diagonals, so every face contains one of these points.
FACE_OFFSETS = [(0.5, 0.25), (0.25, 0.5), (0.75, 0.5), (0.5, 0.75)]
FACE_POINTS = [
    (x + dx, y + dy)
    for x, y in product(range(GRID_SIZE), repeat=2)
    for dx, dy in FACE_OFFSETS
]


def make_shapes(spark, regions, lines):
    """Build a boundaries DataFrame of regions followed by lines, with IDs starting at 0."""
    rows = [
        *({"geom": geom} for geom in regions),
        *({"course": line} for line in lines),
    ]
    return table(
        spark, BOUNDARIES, [{"region_id": i, **row} for i, row in enumerate(rows)]
    )


def generate_grid_shapes():
    rng = random.Random(4)
    u_shape = [(0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9), (0, 0)]
    frame = [
        [make_square_ring(x, y, 3)]
        for x, y in product((0, 3, 6), repeat=2)
        if (x, y) != (3, 3)
    ]
    regions = [
        [[make_square_ring(0, 0, 12)]],
        [[make_square_ring(0, 0, 12, clockwise=True)]],
        [[make_square_ring(0, 0, 12), make_square_ring(4, 4, 4)]],
        [
            [make_square_ring(0, 0, 12), make_square_ring(4, 4, 4, clockwise=True)],
            [make_square_ring(5, 5, 2)],
        ],
        [
            [make_square_ring(0, 0, 12), make_square_ring(4, 4, 4)],
            [make_square_ring(4, 4, 4)],
        ],
        [[make_square_ring(2, 2, 8), make_square_ring(4, 4, 4)]],
        [[make_square_ring(2, 2, 8), make_square_ring(3, 3, 6)]],
        [[make_square_ring(4, 4, 4)]],
        [[make_square_ring(3, 3, 6)]],
        [[make_square_ring(0, 0, 12), [(6, 0), (8, 2), (6, 4), (4, 2), (6, 0)]]],
        [[u_shape]],
        [[make_square_ring(0, 0, 9)]],
        [[make_square_ring(1, 1, 7)]],
        frame,
        [[make_square_ring(0, 0, 6)], [make_square_ring(6, 0, 6, clockwise=True)]],
        [[make_square_ring(0, 0, 6)], [make_square_ring(6, 6, 6)]],
        [[make_square_ring(1, 1, 1)], [make_square_ring(10, 10, 1)]],
        [[[(5, 1), (5, 1), (7, 1), (7, 3), (6, 3), (5, 3), (5, 1)]]],
    ]
    lines = [
        [(0, 0), (12, 0)],
        [(6, 1), (6, 5)],
        [(1, 1), (11, 11)],
        [(1, 8), (8, 8)],
        [(5, 5)],
    ]
    for _ in range(25):
        size = rng.randint(1, 5)
        x, y = (rng.randint(size, GRID_SIZE - size) for _ in "xy")
        diamond = [
            (x - size, y),
            (x, y - size),
            (x + size, y),
            (x, y + size),
            (x - size, y),
        ]
        regions.append(
            [[rng.choice([diamond, diamond[::-1], make_square_ring(x, y, size)])]]
        )
        line = [(x, y)]
        for dx, dy in rng.choices(list(product((-1, 0, 1), repeat=2)), k=size):
            line.append((line[-1][0] + dx, line[-1][1] + dy))
        lines.append(line)
    return regions, lines


def contains_line(geom, line):
    def check_neighbors_inside(x, y):
        offsets = [(2, 1), (-1, 2), (-2, -1), (1, -2)]
        return [
            geometry.place((x + dx / 256, y + dy / 256), geom) == "inside"
            for dx, dy in offsets
        ]

    points = list(line)
    for a, b in pairwise(line):
        points += (
            np.linspace(a, b, 4 * np.abs(np.subtract(a, b)).max() + 1).round(2).tolist()
        )
    is_covered = all(geometry.place(point, geom) != "outside" for point in points)
    non_vertex_points = [(x, y) for x, y in points if x % 0.5 or y % 0.5]
    if not non_vertex_points:
        return geometry.place(line[0], geom) == "inside"
    return is_covered and any(
        all(check_neighbors_inside(*point)) for point in non_vertex_points
    )


def min_distance_km(left, right):
    """Return the minimum distance between two lists of lines by grid refinement per edge pair."""
    p, q = (np.array([*chain(*map(pairwise, lines))], float) for lines in (left, right))
    p, q = np.repeat(p, len(q), axis=0), np.tile(q, (len(p), 1, 1))
    centres = np.full((2, len(p)), 0.5)
    pair_idx = np.arange(len(p))
    for iteration in range(30):
        fractions = np.clip(
            centres[..., None] + np.linspace(-0.5, 0.5, 7) * 0.6**iteration, 0, 1
        )
        a, b = (
            geometry.to_unit_vectors(
                edges[:, :1] + t[..., None] * (edges[:, 1:] - edges[:, :1])
            )
            for edges, t in zip((p, q), fractions)
        )
        chords = np.linalg.norm(a[:, :, None] - b[:, None], axis=-1).reshape(len(p), -1)
        p_idx, q_idx = np.divmod(chords.argmin(axis=1), 7)
        centres = np.array(
            [fractions[0, pair_idx, p_idx], fractions[1, pair_idx, q_idx]]
        )
    return geometry.chord_to_great_circle_km(chords.min())


def distance(left, right):
    """Return the distance in km between two rows that each have a `geom` or a `course`."""
    lines = [
        sum(row.geom, []) if row.geom else [[*row.course, row.course[-1]]]
        for row in (left, right)
    ]
    for row, other_lines in ((left, lines[1]), (right, lines[0])):
        geom = row.geom or [[[*row.course, *row.course[::-1]]]]
        if any(geometry.line_intersects_region(line, geom) for line in other_lines):
            return 0
    return min_distance_km(*lines)


def test_containment_matches_brute_force_grid_face_comparison(spark):
    regions, lines = generate_grid_shapes()
    faces = [
        {p for p in FACE_POINTS if geometry.place(p, geom) == "inside"}
        for geom in regions
    ]
    expected = [
        (outer, inner)
        for outer, geom in enumerate(regions)
        for inner, is_contained in enumerate(
            [inner_faces <= faces[outer] for inner_faces in faces]
            + [contains_line(geom, line) for line in lines]
        )
        if is_contained and inner != outer
    ]
    # Edge cases: equal shapes, a shared hole, an enclave, a covered hole, an edge shared by two
    # parts of a multipolygon, and a line along the boundary.
    assert {(0, 1), (1, 0), (2, 5), (4, 8), (14, 17)} <= set(expected)
    assert not {(2, 7), (2, 8), (2, 4), (13, 12), (0, len(regions))} & set(expected)
    shapes_df = make_shapes(spark, regions, [*lines, [], None])
    assert (
        collect_sorted_tuples(
            containment.build_region_hierarchy(shapes_df), "outer_id", "inner_id"
        )
        == expected
    )


def test_counties_contain_tracts_and_states_contain_counties(spark, data_dir, snapshot):
    rows = {row.region_id: row for row in snapshot.read(BOUNDARIES).collect()}
    actual = collect_sorted_tuples(
        queries.region_containment(spark, data_dir), "outer_id", "inner_id"
    )
    for inner, outer in (("us_tracts", "us_states"), ("us_counties", "us_states")):
        contained_ids = {
            i for o, i in actual if (rows[o].layer, rows[i].layer) == (outer, inner)
        }
        assert contained_ids == {
            i for i, row in rows.items() if row.layer == inner and row.geom
        }
    polygon_rows = [row for row in rows.values() if row.geom]
    geoid_pairs = [
        (county.region_id, tract.region_id)
        for county, tract in product(polygon_rows, polygon_rows)
        if (county.layer, tract.layer) == ("us_counties", "us_tracts")
        and tract.geoid.startswith(county.geoid)
    ]
    assert geoid_pairs and set(geoid_pairs) <= set(actual)


def random_shapes(spark):
    rng = random.Random(5)
    regions = [
        [[make_square_ring(0, 40, 10), make_square_ring(3, 43, 4)]],
        [[make_square_ring(1, 41, 1)]],
        [[make_square_ring(177, -20, 2.5)], [make_square_ring(-170, 60, 3)]],
        [[make_square_ring(20, 84, 4)]],
        [[make_square_ring(-60, 70, 0.001)]],
    ]
    for _ in range(12):
        corner = rng.uniform(-170, 160), rng.uniform(-80, 60)
        regions.append([[make_square_ring(*corner, rng.uniform(0.1, 9))]])
    lines = [
        [(4, 44), (6, 45.5)],
        [(-179.9, -25), (-179.9, -10)],
        [(-160, 88), (-150, 87)],
        [(-62, 68.0015), (-58, 72.0015)],
        [(100, 0)],
        [(99, -1), (101, 1)],
        *(
            [(rng.uniform(-40, 0), rng.uniform(-60, 0)) for _ in range(3)]
            for _ in range(5)
        ),
    ]
    return make_shapes(spark, [*regions, [], None], [*lines, lines[0]])


def test_pairwise_polygon_and_line_distances_match_reference(spark):
    shapes_df = random_shapes(spark)
    rows = {row.region_id: row for row in shapes_df.collect()}
    pairs_df = spark.createDataFrame(
        list(product(rows, rows)), "left_id long, right_id long"
    )
    actual = distances.shape_distances(pairs_df.union(pairs_df), shapes_df).collect()
    assert len(actual) == len(rows) ** 2
    for left, right, km in actual:
        if all(row.geom or row.course for row in (rows[left], rows[right])):
            assert km == pytest.approx(
                distance(rows[left], rows[right]), rel=1e-3, abs=0
            )
        else:
            assert km is None


def test_finds_nearest_line_when_trees_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(box_trees, "MAX_BROADCAST_NODES", 500)
    shapes_df = random_shapes(spark)
    rows = shapes_df.collect()
    actual = collect_sorted_tuples(
        distances.nearest_shapes(shapes_df.drop("course"), shapes_df.drop("geom"))
    )
    nearest = {
        row.region_id: min(
            (distance(row, line), line.region_id) for line in rows if line.course
        )
        for row in rows
        if row.geom
    }
    assert actual == [
        (i, line, pytest.approx(km, rel=1e-3)) for i, (km, line) in nearest.items()
    ]


def test_nearest_shape_is_null_without_targets(spark):
    shapes_df = make_shapes(spark, [[[make_square_ring(0, 0, 1)]]], [])
    nearest_df = distances.nearest_shapes(
        shapes_df.drop("course"), shapes_df.drop("geom")
    )
    assert collect_sorted_tuples(nearest_df) == [(0, None, None)]


def test_finds_nearest_river_for_each_region(spark, data_dir, snapshot, duck):
    def min_vertex_distance_km(left, right):
        a, b = (
            geometry.to_unit_vectors(np.array(points, float))
            for points in (left, right)
        )
        return geometry.chord_to_great_circle_km(
            np.linalg.norm(a[:, None] - b, axis=-1).min()
        )

    rows = {row.region_id: row for row in snapshot.read(BOUNDARIES).collect()}
    intersections_sql = statement("regions_intersecting")
    min_river_id_sql = (
        f"SELECT region_id, min(river_id) FROM ({intersections_sql}) GROUP BY region_id"
    )
    intersecting_rivers = dict(
        zip(*run_sql(duck, min_river_id_sql).to_pydict().values())
    )
    river_vertices = [point for row in rows.values() for point in row.course or []]
    actual = collect_sorted_tuples(
        queries.nearest_river(spark, data_dir), "region_id", "river_id", "distance_km"
    )
    assert [region for region, *_ in actual] == sorted(
        i for i, row in rows.items() if row.geom
    )
    assert {
        region: river for region, river, km in actual if km == 0
    } == intersecting_rivers
    disjoint_rows = [row for row in actual if row[0] not in intersecting_rivers]
    for region, _, km in disjoint_rows:
        assert km <= 1.001 * min_vertex_distance_km(
            sum(sum(rows[region].geom, []), []), river_vertices
        )
    for region, river, km in [
        row for row in disjoint_rows if len(rows[row[1]].course) < 100
    ][::10]:
        assert km == pytest.approx(
            min_distance_km(sum(rows[region].geom, []), [rows[river].course]), 1e-3
        )


def test_finds_nearest_province_for_each_county(spark, data_dir, snapshot, duck):
    rows = {row.region_id: row for row in snapshot.read(BOUNDARIES).collect()}
    actual = queries.border_distances(spark, data_dir).orderBy("region_id").collect()
    counties = sorted(
        i for i, row in rows.items() if row.layer == "us_counties" and row.geom
    )
    assert [row.region_id for row in actual] == counties
    cross_border = run_sql(
        duck, f"FROM ({statement('region_neighbors')}) WHERE cross_border"
    ).to_pydict()
    border_counties = set(counties) & {
        *cross_border["region_a"],
        *cross_border["region_b"],
    }
    assert border_counties == {row.region_id for row in actual if row.distance_km == 0}
    for row in [row for row in actual if row.distance_km][:3]:
        rings = (sum(rows[i].geom, []) for i in (row.region_id, row.province_id))
        assert row.distance_km == pytest.approx(min_distance_km(*rings), rel=1e-3)
