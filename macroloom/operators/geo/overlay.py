"""Planar spatial joins: point-in-polygon, line-region intersection and region adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, count, expr, get

from macroloom.operators.geo import shapes
from macroloom.operators.geo.grid import (
    bounding_box,
    boxes_overlap,
    join_overlapping_boxes,
    join_points_to_boxes,
)
from macroloom.operators.geo.locations import filter_geolocated
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.scratch import ScratchSpace

# Broadcast threshold for (point, polygon) candidate rows, which are about 50 bytes each.
_MAX_BROADCAST_CANDIDATES = 250_000


def _latitude_band(lat: str) -> str:
    return f"least(greatest(floor(({lat} - band_origin) / band_height), 0), bands - 1)"


def _find_ray_cast_candidates(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each distinct `point` to the runs of its candidate polygons that an eastward ray may hit.

    Polygons are split into latitude bands, so a point is joined only to the runs at its latitude.
    """
    polygons = (
        shapes.polygons(regions)
        .withColumn("box", bounding_box(get("rings", 0)))
        .selectExpr("*", "ceil(sqrt(greatest(size(flatten(rings)), 1) / 64)) AS bands")
        .selectExpr(
            "*",
            "box.south AS band_origin",
            "greatest(box.north - box.south, 1e-9) / bands AS band_height",
        )
    )
    polygon_keys = ["region_id", "polygon_no"]
    candidates, metrics = ScratchSpace(
        points.sparkSession, "candidates"
    ).measured_table(
        join_points_to_boxes(
            points.select("lon", "lat").distinct(), polygons.drop("rings")
        ).selectExpr(
            "struct(lon, lat) AS point",
            *polygon_keys,
            f"{_latitude_band('lat')} AS band",
        ),
        rows=count("*"),
    )
    join_strategy = "merge"
    if metrics["rows"] <= _MAX_BROADCAST_CANDIDATES:
        join_strategy = "broadcast"
        polygons = polygons.join(broadcast(candidates), polygon_keys, "left_semi")
    banded_runs = shapes.runs(shapes.rings(polygons)).selectExpr(
        "*",
        f"explode(sequence({_latitude_band('box.south')}, {_latitude_band('box.north')})) AS band",
    )
    return (
        candidates.hint(join_strategy)
        .join(banded_runs, [*polygon_keys, "band"])
        .filter("point.lat BETWEEN box.south AND box.north AND point.lon <= box.east")
    )


def locate_points(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the regions that cover each distinct point, as (lon, lat, region_id, on_border).

    Uses ray casting: an eastward ray from a point inside a ring crosses it an odd number of times.
    """
    within_edge = "point.lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)"
    # Orient edges south to north so adjacent regions agree on a shared edge despite rounding error.
    ray_hits = (
        shapes.edges(_find_ray_cast_candidates(points, regions))
        .filter("point.lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)")
        .selectExpr(
            "*", "if(a.lat <= b.lat, a, b) AS low", "if(a.lat <= b.lat, b, a) AS high"
        )
        .selectExpr("*", f"{shapes.side('low', 'high', 'point')} AS side")
        .selectExpr(
            "point.*",
            "region_id",
            "polygon_no",
            "ring_no",
            "side > 0 AND point.lat < high.lat AS crosses",
            f"side = 0 AND {within_edge} AS touches",
        )
        .filter("crosses OR touches")
    )
    group_keys = ["lon", "lat", "region_id"]
    touches = bool_or("touches").alias("touches")
    return (
        ray_hits.repartition(*group_keys)
        .groupBy(*group_keys, "polygon_no", "ring_no")
        .agg(expr("count_if(crosses) % 2 = 1 AS in_ring"), touches)
        .groupBy(*group_keys, "polygon_no")
        .agg(expr("max(if(in_ring, ring_no, -1)) = 0 AS in_shell_only"), touches)
        .filter("in_shell_only OR touches")
        .groupBy(*group_keys)
        .agg(bool_or("touches").alias("on_border"))
    )


def join_series_to_regions(series: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each geolocated series to the regions that strictly contain it, excluding boundaries.

    Points are deduplicated, so a location shared by many series is tested only once.
    """
    series_points = filter_geolocated(series).select("series_id", "lon", "lat")
    containing_regions = (
        locate_points(series_points, regions)
        .filter("NOT on_border")
        .join(regions.select("region_id", "layer", "geoid"), "region_id")
    )
    return (
        SaltedRows(series_points, ["lon", "lat"], spread_by=["series_id"])
        .join(containing_regions)
        .select("series_id", "region_id", "layer", "geoid")
    )


def find_intersecting_edges(run_pairs: DataFrame) -> DataFrame:
    """Pair each edge (`p`, `q`) of `line` with the edges (`a`, `b`) of `points` it intersects.

    Each input row holds a pair of runs, and `box` is the bounding box of `points`.
    """
    line_edges = (
        shapes.edges(run_pairs, "line", ends="p, q")
        .selectExpr("*", f"{shapes.edge_box('p', 'q')} AS pq")
        .filter(boxes_overlap("pq", "box"))
    )
    # Edges with overlapping boxes intersect unless one lies strictly to one side of the other.
    return (
        shapes.edges(line_edges)
        .selectExpr("*", f"{shapes.edge_box('a', 'b')} AS ab")
        .filter(boxes_overlap("pq", "ab"))
        .filter(f"{shapes.side('a', 'b', 'p')} * {shapes.side('a', 'b', 'q')} <= 0")
        .filter(f"{shapes.side('p', 'q', 'a')} * {shapes.side('p', 'q', 'b')} <= 0")
    )


def _find_line_region_intersections(
    lines: DataFrame, regions: DataFrame, test_edges_if: str = "true"
) -> DataFrame:
    """Return intersecting (line_id, region_id) pairs, possibly with duplicates.

    `lines` must have line_id and points. A line that does not intersect a region's boundary lies
    entirely inside or entirely outside the region, so testing its first point is enough.
    """
    line_runs = shapes.runs(lines).selectExpr(
        "line_id", "points AS line", "box AS line_box"
    )
    border_runs = shapes.extract_border_runs(regions)
    candidates = join_overlapping_boxes(
        line_runs, "line_box", border_runs, "box"
    ).filter(test_edges_if)
    intersecting_edges = find_intersecting_edges(candidates)
    start_points = lines.selectExpr("line_id", "inline(slice(points, 1, 1))")
    covered_starts = start_points.join(
        locate_points(start_points, regions), ["lon", "lat"]
    )
    return intersecting_edges.select("line_id", "region_id").union(
        covered_starts.select("line_id", "region_id")
    )


def join_rivers_to_regions(rivers: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each river to the regions that its `course` touches, crosses or lies within."""
    river_lines = rivers.selectExpr("region_id AS line_id", "course AS points").dropna()
    return (
        _find_line_region_intersections(river_lines, regions)
        .distinct()
        .join(
            rivers.selectExpr("region_id AS line_id", "name AS river_name"), "line_id"
        )
        .join(regions, "region_id")
        .selectExpr("line_id AS river_id", "river_name", "region_id", "layer", "geoid")
    )


def find_intersecting_regions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return (left_id, right_id) for the regions of two layers that share at least one point."""
    right_starts = _extract_boundary_lines(right).selectExpr(
        "line_id", "inline(slice(points, 1, 1))"
    )
    covered_starts = right_starts.join(
        locate_points(right_starts, left), ["lon", "lat"]
    )
    return (
        _find_line_region_intersections(_extract_boundary_lines(left), right)
        .union(covered_starts.select("region_id", "line_id"))
        .distinct()
        .toDF("left_id", "right_id")
    )


def find_neighbors(regions: DataFrame) -> DataFrame:
    """Return the region pairs that share at least one point, with the lower id in `region_a`."""
    region_layers = regions.select("region_id", "layer")
    return (
        _find_line_region_intersections(
            _extract_boundary_lines(regions),
            regions,
            test_edges_if="line_id < region_id",
        )
        .filter("line_id != region_id")
        .selectExpr(
            "least(line_id, region_id) AS region_a",
            "greatest(line_id, region_id) AS region_b",
        )
        .distinct()
        .join(region_layers.toDF("region_a", "layer_a"), "region_a")
        .join(region_layers.toDF("region_b", "layer_b"), "region_b")
        .selectExpr("region_a", "region_b", "layer_a != layer_b AS cross_border")
    )


def _extract_boundary_lines(regions: DataFrame) -> DataFrame:
    return shapes.rings(shapes.polygons(regions)).selectExpr(
        "region_id AS line_id", "points"
    )
