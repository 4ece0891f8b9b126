"""Bounding volume hierarchies over outlines, stored as tables, with dual-tree traversal.

Outlines are split into short segments and sorted along a Z-order curve. Every eight consecutive
nodes share a parent, so trees stay balanced regardless of spatial skew. Bounding boxes use 3D
coordinates on the unit sphere, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    shiftright,
    struct,
)

from macroloom.functions.sphere import unit_vector_sql
from macroloom.operators.geo import shapes
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.operators.scaling.ranking import with_group_row_number
from macroloom.session import shuffle_partitions
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import ScratchSpace

_SEGMENT_DEGREES = 0.25
_CHILD_BITS = 3
# Each node is about 150 bytes.
MAX_BROADCAST_NODES = 200_000
_TREE_PAIR_KEY = ["left_tree", "right_tree"]


class BoxForest:
    """One bounding box hierarchy per `tree` value, built from outlines with `region_id` and `points`.

    Segments are deduplicated within each tree, keeping the lowest region id.
    """

    def __init__(self, outlines: DataFrame, scratch: ScratchSpace) -> None:
        self._scratch = scratch
        segments = (
            _split_into_segments(outlines)
            .groupBy("tree", "a", "b")
            .agg(F.min("region_id").alias("id"))
        )
        sort_keys = [expr(_z_order("a")), "a", "b"]
        self._leaves, self._sizes = scratch.measured_table(
            with_group_row_number(
                scratch.table(segments), ["tree"], sort_keys, "position"
            ).selectExpr(
                "tree", "position - 1 AS node", "id", "a", "b", *_segment_bounds()
            ),
            leaves=count("*"),
            trees=expr("count_if(node = 0)"),
            last_node=F.max("node"),
        )
        self.height = max(
            math.ceil((self._sizes["last_node"] or 0).bit_length() / _CHILD_BITS), 1
        )
        self._inner = scratch.table(
            self._leaves.selectExpr(
                "*", f"explode(sequence(1, {self.height})) AS level"
            )
            .groupBy(
                "tree",
                "level",
                expr(f"shiftright(node, {_CHILD_BITS} * level) AS node"),
            )
            .agg(
                *(F.min(f"low_{axis}").alias(f"low_{axis}") for axis in "xyz"),
                *(F.max(f"high_{axis}").alias(f"high_{axis}") for axis in "xyz"),
                *(min_by(axis, "node").alias(axis) for axis in "xyz"),
            )
        )

    def descend(self, pairs: DataFrame, side: str, level: int) -> DataFrame:
        """Replace each pair's `side` node with its children at `level`. Level 0 holds the segments."""
        nodes = self._inner.filter(col("level") == level) if level else self._leaves
        join_key = [f"{side}_tree", "parent"]
        children = nodes.select(
            "tree",
            shiftright("node", _CHILD_BITS),
            struct(nodes.drop("tree", "level").columns),
        ).toDF(*join_key, side)
        parent = col(side)["node"] if level < self.height else lit(0).cast("bigint")
        pairs = pairs.withColumn("parent", parent).drop(side)
        max_node_count = (self._sizes["leaves"] >> _CHILD_BITS * level) + self._sizes[
            "trees"
        ]
        if max_node_count <= MAX_BROADCAST_NODES:
            return pairs.join(broadcast(children), join_key)
        return SaltedRows.of_table(self._scratch.table(pairs), join_key).join(
            children.hint("merge")
        )


def find_closest_segments(
    tree_pairs: DataFrame, left: BoxForest, right: BoxForest
) -> DataFrame:
    """Return candidate `left`/`right` segment pairs per (left_tree, right_tree), including the closest.

    Both trees are traversed together using branch and bound. Each node stores a representative
    point, and the distance between two such points is an upper bound on the minimum distance.
    Pairs whose boxes are further apart than that bound are pruned.
    """
    box_distance_sq = " + ".join(
        f"pow(greatest(left.low_{axis} - right.high_{axis}, right.low_{axis} - left.high_{axis}, 0), 2)"
        for axis in "xyz"
    )
    point_distance_sq = " + ".join(
        f"pow(left.{axis} - right.{axis}, 2)" for axis in "xyz"
    )
    upper_bound = expr(
        f"min({point_distance_sq}) OVER (PARTITION BY {', '.join(_TREE_PAIR_KEY)})"
    )
    forests = {"right": right, "left": left}
    pairs = tree_pairs
    for side, forest in forests.items():
        pairs = forest.descend(pairs, side, forest.height)
    pairs = pairs.repartition(
        shuffle_partitions(tree_pairs.sparkSession), *_TREE_PAIR_KEY
    )
    for level in reversed(range(max(left.height, right.height))):
        for side, forest in forests.items():
            if level < forest.height:
                pairs = forest.descend(pairs, side, level).withColumn(
                    "bound", upper_bound
                )
                pairs = pairs.filter(f"{box_distance_sq} <= bound")
    return pairs.select(*_TREE_PAIR_KEY, "left", "right")


def _split_into_segments(outlines: DataFrame) -> DataFrame:
    """Split straight lon/lat edges into segments short enough to have negligible curvature on the sphere."""

    def interpolate_sql(step: str) -> str:
        lon, lat = (
            f"p.{c} + (q.{c} - p.{c}) * {step} / steps AS {c}" for c in ("lon", "lat")
        )
        return f"if({step} = steps, q, struct({lon}, {lat}))"

    span = "greatest(abs(q.lon - p.lon), abs(q.lat - p.lat))"
    return (
        shapes.edges(ensure_parallelism(outlines), ends="p, q")
        .filter("abs(p.lon + p.lat + q.lon + q.lat) < double('inf')")
        .selectExpr("*", f"greatest(ceil({span} / {_SEGMENT_DEGREES}), 1) AS steps")
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .selectExpr(
            "tree",
            "region_id",
            f"{interpolate_sql('step')} AS a",
            f"{interpolate_sql('(step + 1)')} AS b",
        )
    )


def _segment_bounds() -> list[str]:
    """Return SQL for a segment's 3D start point and bounding box, padded for curvature and rounding."""
    padding = "(pow(radians(abs(b.lon - a.lon) + abs(b.lat - a.lat)), 2) / 8 + 1e-15)"
    start = unit_vector_sql("a.lon", "a.lat")
    end = unit_vector_sql("b.lon", "b.lat")
    return [
        column
        for axis in "xyz"
        for column in (
            f"{start[axis]} AS {axis}",
            f"least({start[axis]}, {end[axis]}) - {padding} AS low_{axis}",
            f"greatest({start[axis]}, {end[axis]}) + {padding} AS high_{axis}",
        )
    ]


def _z_order(point: str) -> str:
    """Return SQL for a point's Z-order key. Parsing bits as base 4 spaces them out for interleaving."""
    lon_bits, lat_bits = (
        f"bigint(conv(bin(floor(pmod({point}.{c} + 180, 360) * 65536)), 4, 10))"
        for c in ("lon", "lat")
    )
    return f"2 * {lon_bits} + {lat_bits}"
