"""Spatial joins on bounding boxes, implemented as equi-joins on grid cells.

No single cell size suits both census tracts and provinces, so the grid is hierarchical, with each
level four times as coarse as the one below. A box's home level is the one whose cells are about its
own size. It is also replicated to the coarser levels at which the other side has boxes, and two
boxes are joined at the home level of the larger one. Replicas are never joined to each other, which
avoids a Cartesian product of the small boxes within a coarse cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, broadcast, explode, lit, struct

from macroloom.operators.scaling.joins import SaltedRows

_FINEST_LEVEL = -10
_MAX_BROADCAST_BOXES = 5_000


def bounding_box(points: Column) -> Column:
    """Return the (west, south, east, north) bounding box of an array of points."""
    return struct(
        array_min(points["lon"]).alias("west"),
        array_min(points["lat"]).alias("south"),
        array_max(points["lon"]).alias("east"),
        array_max(points["lat"]).alias("north"),
    )


def boxes_overlap(a: str, b: str) -> str:
    """Return a SQL predicate for whether the boxes in two columns overlap or touch."""
    return (
        f"{a}.west <= {b}.east AND {b}.west <= {a}.east"
        f" AND {a}.south <= {b}.north AND {b}.south <= {a}.north"
    )


def _with_grid_level(df: DataFrame, box: str) -> DataFrame:
    """Add `_home`, the level at which a box spans at most three cells per axis, or null if unbounded."""
    extent = f"greatest({box}.east - {box}.west, {box}.north - {box}.south)"
    level = f"greatest(ceil(log(4, {extent} / 2)), {_FINEST_LEVEL})"
    return df.selectExpr(
        "*", f"if({extent} < double('inf'), int({level}), NULL) AS _home"
    )


def _count_boxes_per_level(df: DataFrame) -> dict[int, int]:
    counts = df.groupBy("_home").count().collect()
    return dict(sorted((level, count) for level, count in counts if level is not None))


def _place(
    df: DataFrame, box: str, grids: list[tuple[int, bool]], grid_filter: str
) -> DataFrame:
    """Explode each box into one row per cell it touches, on every grid matching `grid_filter`.

    Each grid is a level and a flag for whether it is the right side's home level.
    """
    grid_structs = ", ".join(
        f"struct({level} AS _level, {4.0**level!r}D AS _size, {is_right_home} AS _right_hosts)"
        for level, is_right_home in grids or [(0, True)]
    )

    def explode_cells_sql(low: str, high: str) -> str:
        return f"explode(sequence(floor({box}.{low} / _size), floor({box}.{high} / _size)))"

    return (
        df.selectExpr("*", f"inline(array({grid_structs}))")
        .filter(grid_filter)
        .selectExpr("*", f"{explode_cells_sql('west', 'east')} AS _x")
        .selectExpr("*", f"{explode_cells_sql('south', 'north')} AS _y")
        .drop("_home", "_level")
    )


def join_overlapping_boxes(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> DataFrame:
    """Return each pair of rows whose boxes intersect, once. The inputs must not share column names.

    The left side is broadcast if it has few rows. Otherwise a sort-merge join is forced, because
    Spark would estimate its size from the compressed files, before shapes are exploded into cells.
    """
    left = _with_grid_level(left, left_box)
    right = _with_grid_level(right, right_box)
    left_levels = _count_boxes_per_level(left)
    right_levels = _count_boxes_per_level(right)
    grids = [
        (level, True) for level in right_levels if level >= min(left_levels, default=0)
    ]
    grids += [
        (level, False) for level in left_levels if level > min(right_levels, default=0)
    ]
    left = _place(
        left, left_box, grids, "if(_right_hosts, _level >= _home, _level = _home)"
    )
    right = _place(
        right, right_box, grids, "if(_right_hosts, _level = _home, _level > _home)"
    )
    cell_key = ["_right_hosts", "_size", "_x", "_y"]
    # Boxes may share several cells; deduplicate by keeping only the cell where their overlap starts.
    is_first_shared_cell = (
        f"_x = floor(greatest({left_box}.west, {right_box}.west) / _size)"
        f" AND _y = floor(greatest({left_box}.south, {right_box}.south) / _size)"
    )
    return (
        left.hint(
            "broadcast"
            if sum(left_levels.values()) <= _MAX_BROADCAST_BOXES
            else "merge"
        )
        .join(right, cell_key)
        .filter(f"{boxes_overlap(left_box, right_box)} AND {is_first_shared_cell}")
        .drop(*cell_key)
    )


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, lon: str = "lon"
) -> DataFrame:
    """Join each point (`lon`, `lat`) to the rows of `boxes` whose `box` contains it, edges included.

    The boxes are broadcast if there are few of them. Otherwise heavily skewed cells are salted.
    """
    boxes = _with_grid_level(boxes, "box")
    levels = _count_boxes_per_level(boxes) or {0: 0}
    box_cells = _place(
        boxes, "box", [(level, True) for level in levels], "_level <=> _home"
    )
    point_cells = points.withColumn(
        "_size", explode(lit([4.0**level for level in levels]))
    )
    cell_key = ["_size", "_x", "_y"]
    point_cells = point_cells.selectExpr(
        "*", f"floor({lon} / _size) AS _x", "floor(lat / _size) AS _y"
    )
    if sum(levels.values()) <= _MAX_BROADCAST_BOXES:
        candidates = point_cells.join(broadcast(box_cells), cell_key)
    else:
        candidates = SaltedRows(point_cells, cell_key, spread_by=points.columns).join(
            box_cells.hint("merge")
        )
    is_in_box = (
        f"{lon} BETWEEN box.west AND box.east AND lat BETWEEN box.south AND box.north"
    )
    return candidates.filter(is_in_box).drop("_right_hosts", *cell_key)
