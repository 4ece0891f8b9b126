"""Planar containment tests that find the regions and lines fully contained in each region.

Edges are split where the outlines of two shapes intersect, so each segment lies entirely inside
the other shape, outside it, or along its border. Border segments are identified by their endpoints,
which is exact for shared borders; the rest are classified by their midpoints. An outline cannot
change sides between intersections, so one point classifies a ring or line with no intersections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from macroloom.operators.geo import shapes
from macroloom.operators.geo.grid import join_overlapping_boxes
from macroloom.operators.geo.overlay import locate_points, find_intersecting_edges
from macroloom.operators.scaling.joins import SaltedRows, salted_join
from macroloom.sources.scratch import ScratchSpace, materialize

_PAIR_KEY = ["outer_id", "inner_id"]
_EXTENT_FITS = """room.west <= extent.west AND extent.east <= room.east
    AND room.south <= extent.south AND extent.north <= room.north"""


def find_contained_shapes(
    outer_shapes: DataFrame, inner_shapes: DataFrame, pair_filter: str = "true"
) -> DataFrame:
    """Return the (outer_id, inner_id) pairs in which the outer shape contains the inner shape.

    A contained shape has no point outside the outer shape and at least one strictly inside it.
    Outer shapes have a `region_id` and a `geom`; inner shapes may have a `course` instead. Shared
    borders are allowed, so equal regions contain each other. An enclave in a hole, a region that
    covers a hole and a line that only follows the border are not contained. The parts of a region
    may share edges but must not overlap. Null and empty shapes are skipped, and the orientation of
    rings and lines is ignored. `pair_filter` is a SQL predicate on the two ids that prunes pairs early.
    """
    scratch = ScratchSpace(outer_shapes.sparkSession, "containment")
    outer_outlines = scratch.table(shapes.extract_outlines(outer_shapes.drop("course")))
    inner_outlines = scratch.table(shapes.extract_outlines(inner_shapes))
    candidates = join_overlapping_boxes(
        shapes.runs(inner_outlines).selectExpr(
            "region_id AS inner_id",
            "is_area",
            "extent",
            "points AS line",
            "box AS line_box",
        ),
        "line_box",
        shapes.runs(outer_outlines).selectExpr(
            "region_id AS outer_id", "extent AS room", "points", "box"
        ),
        "box",
    )
    intersections = find_intersecting_edges(
        candidates.filter(_EXTENT_FITS).filter(pair_filter)
    ).filter("p != q AND a != b")
    intersections = scratch.table(
        intersections.select(*_PAIR_KEY, "is_area", "p", "q", "a", "b")
    )

    outer_extents = outer_outlines.selectExpr(
        "region_id AS outer_id", "extent AS room"
    ).distinct()
    classifications = _classify_inner_outlines(
        inner_outlines, intersections, outer_shapes, outer_extents, scratch
    )
    if "geom" in inner_shapes.columns:
        classifications.append(
            _find_interior_borders(outer_outlines, intersections, inner_shapes, scratch)
        )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            classifications,
        )
        .filter(pair_filter)
        .groupBy(_PAIR_KEY)
        .agg(
            expr("bool_or(enters) AND bool_or(leaves) IS NOT TRUE AS stays_in"),
            expr("count(outline_count) = max(outline_count) AS starts_in"),
        )
        .filter("stays_in AND starts_in")
        .select(_PAIR_KEY)
    )


def build_region_hierarchy(boundaries: DataFrame) -> DataFrame:
    """Pair each region with every other region or line it contains, adding their layers and geoids."""
    pairs = find_contained_shapes(boundaries, boundaries, "outer_id != inner_id")
    hierarchy = materialize(pairs, "contained")
    for role in ("outer", "inner"):
        column_names = [f"{role}_id", f"{role}_layer", f"{role}_geoid"]
        labels = boundaries.select("region_id", "layer", "geoid").toDF(*column_names)
        hierarchy = salted_join(hierarchy, labels, column_names[0])
    return hierarchy.select("outer_id", "outer_layer", "outer_geoid", *column_names)


def _classify_inner_outlines(
    inner_outlines: DataFrame,
    intersections: DataFrame,
    outer_shapes: DataFrame,
    outer_extents: DataFrame,
    scratch: ScratchSpace,
) -> list[DataFrame]:
    """Flag whether each inner outline segment and start point `enters` or `leaves` the outer shape."""
    segments = scratch.table(_pieces(intersections, edge=("p", "q"), other=("a", "b")))
    unshared_segments = segments.filter("NOT (forward OR backward)")
    start_points = inner_outlines.selectExpr(
        "region_id AS inner_id",
        "outline_count",
        "extent",
        "inline(slice(points, 1, 1))",
    )
    query_points = unshared_segments.select("lon", "lat").union(
        start_points.select("lon", "lat")
    )
    located_points = scratch.table(
        locate_points(query_points, outer_shapes).withColumnRenamed(
            "region_id", "outer_id"
        )
    )
    points_with_extents = SaltedRows(
        located_points, ["outer_id"], spread_by=["lon", "lat"]
    ).join(outer_extents)
    return [
        # A ring's interior is on its left, so two regions are on the same side of a shared border if
        # their edges have the same direction. A border line is inside only between two outer parts.
        segments.filter("forward OR backward").selectExpr(
            *_PAIR_KEY,
            "forward AND (is_area OR backward) AS enters",
            "is_area AND NOT forward AS leaves",
        ),
        unshared_segments.join(
            located_points, ["lon", "lat", "outer_id"], "left"
        ).selectExpr(
            *_PAIR_KEY, "NOT on_border AS enters", "on_border IS NULL AS leaves"
        ),
        start_points.join(points_with_extents, ["lon", "lat"])
        .filter(_EXTENT_FITS)
        .selectExpr(*_PAIR_KEY, "NOT on_border AS enters", "outline_count"),
    ]


def _find_interior_borders(
    outer_outlines: DataFrame,
    intersections: DataFrame,
    inner_shapes: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the pairs whose outer border passes through the inner region, such as around a hole."""
    edges = shapes.edges(
        outer_outlines.withColumnRenamed("region_id", "outer_id")
    ).filter("a != b")
    multi_ring_edges = edges.filter("outline_count > 1").select("outer_id", "a", "b")
    # An edge shared by two parts of the same region is not part of its border.
    shared_edges = scratch.table(
        multi_ring_edges.intersect(multi_ring_edges.select("outer_id", "b", "a"))
    )
    ring_vertices = (
        edges.join(shared_edges, shared_edges.columns, "left_anti")
        .groupBy("outer_id", "polygon_no", "ring_no")
        .agg(F.min("a").alias("corner"))
        .selectExpr("outer_id", "NULL AS inner_id", "corner.*")
    )
    border_intersections = intersections.filter("is_area").join(
        shared_edges, shared_edges.columns, "left_anti"
    )
    unshared_segments = _pieces(
        border_intersections, edge=("a", "b"), other=("p", "q")
    ).filter("NOT (forward OR backward)")
    query_points = scratch.table(
        unshared_segments.select(ring_vertices.columns).union(ring_vertices)
    )
    return (
        query_points.join(
            locate_points(query_points, inner_shapes).filter("NOT on_border"),
            ["lon", "lat"],
        )
        .filter("inner_id IS NULL OR inner_id = region_id")
        .selectExpr("outer_id", "region_id AS inner_id", "true AS leaves")
    )


def _pieces(
    intersections: DataFrame, edge: tuple[str, str], other: tuple[str, str]
) -> DataFrame:
    """Split one side's edges into segments at their intersections with the other side's edges.

    Each segment has its midpoint (`lon`, `lat`) and flags for whether another edge runs `forward`
    or `backward` along it. Positions on an edge are fractions of its length.
    """
    (start, end), (other_start, other_end) = edge, other
    dx = f"({end}.lon - {start}.lon)"
    dy = f"({end}.lat - {start}.lat)"

    def project_sql(point: str) -> str:
        dot_product = (
            f"({point}.lon - {start}.lon) * {dx} + ({point}.lat - {start}.lat) * {dy}"
        )
        return f"least(greatest(try_divide({dot_product}, {dx} * {dx} + {dy} * {dy}), 0), 1)"

    other_start_collinear, other_end_collinear = (
        f"{shapes.cross_product(start, end, point)} = 0" for point in other
    )
    start_cross, end_cross = (
        shapes.cross_product(other_start, other_end, point) for point in edge
    )
    # Project vertices so that both edges sharing a vertex give it the same position.
    crossing_fraction = f"""CASE WHEN {start_cross} = 0 THEN 0 WHEN {end_cross} = 0 THEN 1
        WHEN {other_start_collinear} THEN {project_sql(other_start)} WHEN {other_end_collinear} THEN {project_sql(other_end)}
        ELSE {start_cross} / ({start_cross} - {end_cross}) END"""
    overlap_interval = f"""if({other_start_collinear} AND {other_end_collinear},
        array({project_sql(other_start)}, {project_sql(other_end)}), array_repeat({crossing_fraction}, 2))"""
    edges_with_cuts = (
        intersections.groupBy(*_PAIR_KEY, "is_area", start, end)
        .agg(collect_set(expr(overlap_interval)).alias("contacts"))
        .withColumn(
            "cuts", expr("sort_array(array_union(flatten(contacts), array(0D, 1D)))")
        )
    )
    return (
        shapes.edges(edges_with_cuts, "cuts", ends="low, high")
        .filter("low < high")
        .selectExpr(
            *_PAIR_KEY,
            "is_area",
            f"{start}.lon + {dx} * (low + high) / 2 AS lon",
            f"{start}.lat + {dy} * (low + high) / 2 AS lat",
            "exists(contacts, c -> c[0] <= low AND high <= c[1]) AS forward",
            "exists(contacts, c -> c[1] <= low AND high <= c[0]) AS backward",
        )
    )
