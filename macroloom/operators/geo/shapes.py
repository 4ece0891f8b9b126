"""Decompose geometries into polygons, rings, runs (short chunks of consecutive vertices) and edges.

Joins operate on runs, so a geometry with thousands of vertices is distributed across many tasks
and only its nearby parts are shuffled to the matching rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, explode_outer, expr, flatten

from macroloom.operators.geo.grid import bounding_box
from macroloom.sources.parquet import ensure_parallelism

EDGES_PER_RUN = 16


def polygons(regions: DataFrame) -> DataFrame:
    """Explode each region into one (region_id, polygon_no, rings) row per polygon."""
    return regions.selectExpr("region_id", "posexplode(geom) AS (polygon_no, rings)")


def rings(polygons_df: DataFrame) -> DataFrame:
    """Explode `rings` into (ring_no, points) rows, closing any open ring. Ring 0 is the shell."""
    closed_ring = "if(get(ring, 0) <=> try_element_at(ring, -1), ring, concat(ring, slice(ring, 1, 1)))"
    return (
        polygons_df.selectExpr("*", "posexplode(rings) AS (ring_no, ring)")
        .withColumn("points", expr(closed_ring))
        .drop("rings", "ring")
    )


def extract_outlines(geometries: DataFrame) -> DataFrame:
    """Return the `points` of every `geom` ring and every `course`; either column may be absent.

    Rings are oriented with the region's interior on the left. Each row also has its `region_id`,
    `polygon_no`, `ring_no` and `is_area`, plus the whole geometry's `extent` and `outline_count`.
    """
    outline_dfs = []
    nonempty_rings = "filter(flatten(geom), ring -> size(ring) > 0)"
    if "geom" in geometries.columns:
        triangle_area = cross_product("points[0]", "a", "b")
        triangle_areas = f"zip_with(points, slice(points, 2, size(points)), (a, b) -> {triangle_area})"
        signed_area = f"aggregate({triangle_areas}, 0D, (total, triangle) -> total + coalesce(triangle, 0))"
        with_metadata = geometries.withColumn(
            "extent", bounding_box(flatten(expr(nonempty_rings)))
        ).selectExpr(
            "region_id",
            "extent",
            f"size({nonempty_rings}) AS outline_count",
            "true AS is_area",
            "geom",
        )
        raw_rings = rings(
            with_metadata.selectExpr("*", "posexplode(geom) AS (polygon_no, rings)")
        )
        oriented_points = expr(
            f"if(({signed_area} > 0) = (ring_no = 0), points, reverse(points))"
        )
        outline_dfs.append(
            raw_rings.filter("size(points) > 0")
            .withColumn("points", oriented_points)
            .drop("geom")
        )
    if "course" in geometries.columns:
        lines = geometries.filter("size(course) > 0").withColumn(
            "extent", bounding_box(col("course"))
        )
        points = "if(size(course) > 1, course, course || course) AS points"
        metadata_exprs = (
            "1 AS outline_count",
            "false AS is_area",
            "0 AS polygon_no",
            "0 AS ring_no",
        )
        outline_dfs.append(
            lines.selectExpr("region_id", "extent", *metadata_exprs, points)
        )
    return reduce(DataFrame.unionByName, outline_dfs)


def runs(lines: DataFrame) -> DataFrame:
    """Split each `points` array into short runs that share endpoints, each with its bounding `box`."""
    chunks = expr(
        f"transform(sequence(1, greatest(size(points) - 1, 1), {EDGES_PER_RUN}),"
        f" start -> slice(points, start, {EDGES_PER_RUN + 1}))"
    )
    runs_df = ensure_parallelism(lines).withColumn("points", explode(chunks))
    # Emit the box from a generator so it is computed once, however many filters reference it.
    return runs_df.withColumn("box", explode_outer(array(bounding_box(col("points")))))


def extract_border_runs(regions: DataFrame) -> DataFrame:
    """Return (region_id, points, box) for the runs of all shells and holes."""
    return runs(rings(polygons(regions)).select("region_id", "points"))


def edges(
    lines: DataFrame, points_col: str = "points", ends: str = "a, b"
) -> DataFrame:
    """Explode an array of points into one row per edge, with endpoint columns named by `ends`."""
    edge_count = f"greatest(size({points_col}) - 1, 0)"
    endpoint_pairs = f"arrays_zip(slice({points_col}, 1, {edge_count}), slice({points_col}, 2, {edge_count}))"
    return lines.selectExpr("*", f"inline({endpoint_pairs}) AS ({ends})").drop(
        points_col
    )


def cross_product(a: str, b: str, point: str) -> str:
    """Return SQL for twice a triangle's signed area, positive for counterclockwise vertices."""
    return (
        f"(({b}.lon - {a}.lon) * ({point}.lat - {a}.lat)"
        f" - ({b}.lat - {a}.lat) * ({point}.lon - {a}.lon))"
    )


def side(a: str, b: str, point: str) -> str:
    """Return SQL for a point's orientation relative to `a` -> `b`: 1 left, -1 right, 0 collinear."""
    return f"signum{cross_product(a, b, point)}"


def edge_box(a: str, b: str) -> str:
    """Return SQL for the bounding box of the edge between two points."""
    return (
        f"struct(least({a}.lon, {b}.lon) AS west, least({a}.lat, {b}.lat) AS south,"
        f" greatest({a}.lon, {b}.lon) AS east, greatest({a}.lat, {b}.lat) AS north)"
    )
