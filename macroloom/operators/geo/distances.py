"""Minimum distances between shapes, which have a `region_id` and a `geom` or a `course`.

Intersecting shapes, including those contained in one another, are exactly 0 km apart. Otherwise the
result is the minimum great-circle distance between their edges, holes included. It never
underestimates, and overestimates by at most 0.1% except within 30 km of a pole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from macroloom.functions.sphere import great_circle_sql, unit_vector_sql
from macroloom.operators.geo import shapes
from macroloom.operators.geo.box_trees import BoxForest, find_closest_segments
from macroloom.operators.geo.grid import join_overlapping_boxes
from macroloom.operators.geo.overlay import locate_points, find_intersecting_edges
from macroloom.sources.scratch import ScratchSpace

_PAIR_KEY = ["left_id", "right_id"]


def nearest_shapes(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each origin's `region_id` with the `target_id` and `distance_km` of its nearest target.

    The search radius is unlimited, and ties are broken by lowest id. Null and empty shapes are
    skipped. If there are no targets, `target_id` and `distance_km` are null.
    """
    scratch = ScratchSpace(origins.sparkSession, "nearest-shapes")
    left, right = (
        scratch.table(shapes.extract_outlines(df)) for df in (origins, targets)
    )
    min_target_ids = (
        _find_intersecting_pairs(left, origins, right, targets)
        .groupBy("left_id")
        .agg(F.min("right_id"))
    )
    intersecting = scratch.table(
        min_target_ids.toDF(*_PAIR_KEY).withColumn("distance_km", lit(0.0))
    )
    disjoint = left.join(intersecting, col("region_id") == col("left_id"), "left_anti")
    # Index all targets in one tree so that nearby targets prune distant ones.
    distances = _compute_min_distances(
        disjoint.selectExpr("region_id AS left_tree", "0 AS right_tree").distinct(),
        BoxForest(disjoint.withColumn("tree", col("region_id")), scratch),
        BoxForest(right.withColumn("tree", lit(0)), scratch),
    )
    nearest_targets = intersecting.union(distances).toDF(
        "region_id", "target_id", "distance_km"
    )
    return (
        left.select("region_id").distinct().join(nearest_targets, "region_id", "left")
    )


def shape_distances(pairs: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return `distance_km` for each distinct (left_id, right_id), or null if either has no shape."""
    scratch = ScratchSpace(pairs.sparkSession, "shape-distances")
    pairs = scratch.table(pairs.select(_PAIR_KEY).distinct())
    left_shapes, right_shapes = (
        boundaries.join(
            pairs.select(id_col).toDF("region_id").distinct(), "region_id", "left_semi"
        )
        for id_col in _PAIR_KEY
    )
    left, right = (
        scratch.table(shapes.extract_outlines(df)) for df in (left_shapes, right_shapes)
    )
    intersecting = scratch.table(
        pairs.intersect(
            _find_intersecting_pairs(left, left_shapes, right, right_shapes)
        )
    )
    keyed_outlines = (df.withColumn("tree", col("region_id")) for df in (left, right))
    forests = (BoxForest(outlines, scratch) for outlines in keyed_outlines)
    distances = _compute_min_distances(
        pairs.subtract(intersecting).toDF("left_tree", "right_tree"), *forests
    )
    return pairs.join(
        distances.union(intersecting.select("*", lit(0.0))), _PAIR_KEY, "left"
    )


def _find_intersecting_pairs(
    left: DataFrame, left_shapes: DataFrame, right: DataFrame, right_shapes: DataFrame
) -> DataFrame:
    """Return intersecting pairs, possibly with duplicates. `left` and `right` are the shapes' outlines."""
    candidates = join_overlapping_boxes(
        shapes.runs(right).selectExpr(
            "region_id AS right_id", "points AS line", "box AS line_box"
        ),
        "line_box",
        shapes.runs(left).selectExpr("region_id AS left_id", "points", "box"),
        "box",
    )
    pairs = find_intersecting_edges(candidates).select(_PAIR_KEY)
    for outlines, other_shapes, id_cols in (
        (left, right_shapes, _PAIR_KEY),
        (right, left_shapes, _PAIR_KEY[::-1]),
    ):
        if "geom" in other_shapes.columns:
            start_points = outlines.selectExpr(
                "region_id AS start_of", "inline(slice(points, 1, 1))"
            )
            contained_points = start_points.join(
                locate_points(start_points, other_shapes), ["lon", "lat"]
            )
            pairs = pairs.unionByName(
                contained_points.select("start_of", "region_id").toDF(*id_cols)
            )
    return pairs


def _compute_min_distances(
    tree_pairs: DataFrame, left: BoxForest, right: BoxForest
) -> DataFrame:
    """Compute the minimum distance for each pair of trees.

    Two short, disjoint segments are closest at an endpoint of one of them, so only
    endpoint-to-segment distances are checked.
    """
    endpoint_structs = ", ".join(
        f"struct({side}.{endpoint} AS p, {other}.a AS a, {other}.b AS b)"
        for side, other in (("left", "right"), ("right", "left"))
        for endpoint in "ab"
    )
    closest_point = (
        f"(a.{c} + (b.{c} - a.{c}) * least(greatest(share, 0), 1))"
        for c in ("lon", "lat")
    )
    return (
        find_closest_segments(tree_pairs, left, right)
        .selectExpr(
            "left_tree", "right_tree", "right.id", f"inline(array({endpoint_structs}))"
        )
        .selectExpr(
            "*",
            f"explode(array({_planar_projection_fraction()}, {_chord_projection_fraction()})) AS share",
        )
        .groupBy("left_tree", "right_tree")
        .agg(
            expr(
                f"min(struct({great_circle_sql('p.lon', 'p.lat', *closest_point)} AS km, id)) AS best"
            )
        )
        .selectExpr(
            "left_tree AS left_id", "best.id AS right_id", "best.km AS distance_km"
        )
    )


def _planar_projection_fraction() -> str:
    """Return SQL for the fraction along `a`-`b` of `p`'s local planar projection. Best at short range."""
    dx, dy = "(b.lon - a.lon)", "(b.lat - a.lat)"
    scaled_dx = f"pow(cos(radians(p.lat)), 2) * {dx}"
    dot_product = (
        f"(pmod(p.lon - a.lon + 180, 360) - 180) * {scaled_dx} + (p.lat - a.lat) * {dy}"
    )
    return f"try_divide({dot_product}, {dx} * {scaled_dx} + {dy} * {dy})"


def _chord_projection_fraction() -> str:
    """Return SQL for the fraction along the 3D chord `a`-`b` of `p`'s projection. Best at long range."""
    p, a, b = (unit_vector_sql(f"{point}.lon", f"{point}.lat") for point in "pab")
    dot_product = " + ".join(
        f"({p[axis]} - {a[axis]}) * ({b[axis]} - {a[axis]})" for axis in "xyz"
    )
    length_sq = " + ".join(f"pow({b[axis]} - {a[axis]}, 2)" for axis in "xyz")
    return f"try_divide({dot_product}, {length_sq})"
