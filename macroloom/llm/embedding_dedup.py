"""Find near-duplicate vectors with the epsilon grid order join (Boehm et al., SIGMOD 2001).

Unit vectors with a cosine similarity of at least t are within epsilon = sqrt(2 - 2t) of each other,
as are their projections onto the leading principal axes. Vectors are sorted by their grid cell on
those axes, then by progressively finer cells. Two intervals of the sorted sequence are joined by
recursively joining their subintervals, pruning pairs whose bounding boxes are too far apart. Spark
recurses down to block pairs, and tasks continue the recursion within each pair. A vector is
shuffled to a block, or compared with an interval, only if it is within epsilon of its bounding box.
The join is exact, but pruning is ineffective when the vectors have no dominant principal axes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from macroloom.functions.arrays import from_matrix, list_lengths, to_matrix
from macroloom.llm.arrays import spanning_forest_edges
from macroloom.llm.packets import Batches, shard_count
from macroloom.operators.graph.components import connected_components
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.operators.scaling.ranking import with_row_number
from macroloom.sources.scratch import ScratchSpace

# PCA uses at most this many leading dimensions; cosine similarity always uses the full vector.
_AXIS_COMPONENTS = 1024
# The cell width is epsilon at the first level and halves at each subsequent level.
_GRID_LEVELS = 3
_PARTS_PER_INTERVAL = 16
_LEAF_ROWS = 256
_BLOCK_PAIRS_PER_TASK = 256
_ROUNDING_MARGIN = 1e-9


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, axes: int = 8, block_rows: int = 4096
) -> DataFrame:
    """Cluster similar vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `label`, the same `embedding` length, and a cosine
    similarity of at least `threshold` in double precision. `component_id` is the minimum id in the
    connected component, and rows with that id are marked `kept`. A row has no links if its label is
    null, or its vector is null, empty, all zeros, or contains a null or non-finite element.

    Each row counts as a separate vector: duplicate rows link to each other, and a duplicate id may
    appear in multiple components. A null id never identifies a component and is never kept. Other
    columns are ignored, and empty input produces empty output. `axes` and `block_rows` do not
    affect the result.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must lie in [-1, 1)")
    scratch = ScratchSpace(vectors.sparkSession, "vector-groups")
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    digest = array(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2)))
    hashed = vectors["vec_id", "label", "embedding"].withColumn(
        "digest", when(is_valid, digest)
    )
    group_key = struct("label", size("embedding").alias("length")).alias("group")
    deduped, metrics = scratch.measured_table(
        hashed.filter(is_valid)
        .groupBy("digest", group_key, "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        rows=count("*"),
        length=F.max("group.length"),
    )
    dim = min(metrics["length"] or 1, _AXIS_COMPONENTS)
    ordered = _with_grid_order(
        deduped, _compute_principal_axes(deduped, dim, axes), threshold
    )
    blocks = ordered.withColumn("block", expr(f"(node - 1) DIV {block_rows:d}"))
    pairs = _find_candidate_block_pairs(
        blocks, math.ceil(metrics["rows"] / block_rows), axes, threshold, scratch
    )
    matches = scratch.table(_join_blocks(blocks, pairs, axes, threshold, scratch))

    components = connected_components(
        ordered.select("node"), matches.select("node", "root")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    nodes = ordered.join(components, "node").join(link_counts, "node", "left")
    nodes = scratch.table(nodes.select("digest", "first_id", "lowest", n_links))
    component_ids = nodes.groupBy("lowest").agg(F.min("first_id").alias("component_id"))
    assignments = SaltedRows.of_table(nodes, ["lowest"]).join(component_ids)

    row_digests = scratch.table(hashed.select("vec_id", "digest"))
    component_id = coalesce("component_id", "vec_id")
    return (
        SaltedRows.of_table(row_digests, ["digest"])
        .join(assignments, "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        )
    )


def find_nearby_intervals(
    points: np.ndarray, left: range, right: range, reach: float
) -> Iterator[tuple[range, range]]:
    """Recursively bisect two intervals, yielding the leaf pairs with nearby bounding boxes.

    `reach` is the maximum squared distance between boxes. The intervals must be equal or disjoint.
    """
    if not (left and right):
        return
    a = points[left.start : left.stop]
    b = points[right.start : right.stop]
    gaps = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    if gaps @ gaps > reach:
        return
    shorter, longer = sorted((left, right), key=len)
    if len(longer) <= _LEAF_ROWS:
        yield left, right
        return
    head = longer[: len(longer) // 2]
    tail = longer[len(longer) // 2 :]
    if left == right:
        child_pairs = [(head, head), (head, tail), (tail, tail)]
    else:
        child_pairs = [(head, shorter), (tail, shorter)]
    for pair in child_pairs:
        yield from find_nearby_intervals(points, *pair, reach)


def filter_near_box(
    points: np.ndarray, rows: range, other: range, reach: float
) -> np.ndarray:
    """Return the `rows` within squared distance `reach` of the bounding box of `other`."""
    candidates = points[rows.start : rows.stop]
    box_points = points[other.start : other.stop]
    gaps = candidates - candidates.clip(box_points.min(0), box_points.max(0))
    return rows.start + np.flatnonzero((gaps * gaps).sum(axis=1) <= reach)


def _squared_box_distance(left: str, right: str, num_axes: int) -> Column:
    """Return the squared distance between two boxes, each a struct of `low` and `high` corners."""
    gaps = (
        f"greatest({left}.low[{i}] - {right}.high[{i}], {right}.low[{i}] - {left}.high[{i}], 0)"
        for i in range(num_axes)
    )
    return expr(" + ".join(f"pow({gap}, 2)" for gap in gaps))


def _squared_epsilon(threshold: float) -> float:
    return 2 - 2 * threshold + _ROUNDING_MARGIN


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _leading_components(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to `dim` dimensions.

    Resizing never increases the distance between two vectors.
    """
    lengths = list_lengths(embeddings)
    matrix = np.zeros((len(embeddings), dim))
    for length in np.unique(lengths):
        mask = lengths == length
        matrix[mask, :length] = _to_unit_vectors(embeddings.filter(mask))[:, :dim]
    return matrix


def _compute_principal_axes(vectors: DataFrame, dim: int, num_axes: int) -> Broadcast:
    """Run PCA on the unit vectors and broadcast the top `num_axes` axes as matrix columns."""

    def compute_moments(batches: Batches) -> Batches:
        for batch in batches:
            components = _leading_components(batch["embedding"], dim)
            rows = np.column_stack([components, np.ones(len(batch))])
            yield pa.record_batch(
                {"row": np.arange(dim + 1), "sums": from_matrix(rows.T @ rows)}
            )

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = total + to_matrix(batch["sums"]).sum(axis=0, keepdims=True)
        yield pa.record_batch([batch["row"][:1], from_matrix(total)], ["row", "sums"])

    schema = "row long, sums array<double>"
    partial_sums = vectors.select("embedding").mapInArrow(compute_moments, schema)
    sums = np.zeros((dim + 1, dim + 1))
    for row, values in (
        partial_sums.groupBy("row").applyInArrow(sum_moments, schema).collect()
    ):
        sums[row] = values
    means = sums / max(sums[-1, -1], 1)
    _, eigenvectors = np.linalg.eigh(
        means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    )
    top_axes = np.pad(eigenvectors[:, ::-1], ((0, 0), (0, num_axes)))[:, :num_axes]
    return vectors.sparkSession.sparkContext.broadcast(top_axes.copy())


def _with_grid_order(
    vectors: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Add `point`, the projection onto `axes`, and `node`, the row number in grid order."""

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return from_matrix(
            _leading_components(embeddings, len(axes.value)) @ axes.value
        )

    def grid_cell(level: int) -> Column:
        cell_width = math.sqrt(_squared_epsilon(threshold)) / 2**level
        return transform("point", lambda x: floor(x / cell_width))

    projected = vectors.withColumn("point", project("embedding"))
    sort_keys = ["group", *map(grid_cell, range(_GRID_LEVELS)), "point", "digest"]
    return with_row_number(projected, sort_keys, "node")


def _find_candidate_block_pairs(
    blocks: DataFrame,
    num_blocks: int,
    num_axes: int,
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each group's block pairs `a` <= `b` that pass bounding-box pruning at every level."""

    def bounding_box_aggs(low_col: str, high_col: str) -> list:
        return [
            array(*(F.min(col(low_col)[axis]) for axis in range(num_axes))).alias(
                "low"
            ),
            array(*(F.max(col(high_col)[axis]) for axis in range(num_axes))).alias(
                "high"
            ),
        ]

    def merge_boxes(side: str, span: int) -> DataFrame:
        return (
            boxes.groupBy("group", expr(f"block DIV {span}").alias("part"))
            .agg(*bounding_box_aggs("low", "high"))
            .selectExpr(
                "group",
                f"part DIV {_PARTS_PER_INTERVAL} AS {side}",
                f"struct(part, low, high) AS in_{side}",
            )
        )

    boxes = scratch.table(
        blocks.groupBy("group", "block").agg(*bounding_box_aggs("point", "point"))
    )
    spans = [1]
    while spans[-1] * _PARTS_PER_INTERVAL < num_blocks:
        spans.append(spans[-1] * _PARTS_PER_INTERVAL)
    pairs = boxes.selectExpr("group", "0L AS a", "0L AS b").distinct()
    for span in reversed(spans):
        pairs = (
            pairs.join(merge_boxes("a", span), ["group", "a"])
            .join(merge_boxes("b", span), ["group", "b"])
            .filter("in_a.part <= in_b.part")
            .filter(
                _squared_box_distance("in_a", "in_b", num_axes)
                <= _squared_epsilon(threshold)
            )
            .selectExpr(
                "group",
                "in_a.part AS a",
                "in_b.part AS b",
                "struct(in_a, in_b) AS boxes",
            )
        )
    return pairs


def _join_blocks(
    blocks: DataFrame,
    pairs: DataFrame,
    num_axes: int,
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per block pair."""

    def link_pair(pair: pa.Table) -> pa.Table:
        return _link_block_pair(pair.sort_by("node"), threshold)

    pairs, metrics = scratch.measured_table(pairs, pairs=count("*"))
    num_partitions = shard_count(
        blocks.sparkSession, metrics["pairs"], _BLOCK_PAIRS_PER_TASK
    )
    pairs_by_block = pairs.withColumn("block", explode(array_distinct(array("a", "b"))))
    return (
        blocks.select("group", "block", "node", "copies", "point", "embedding")
        .join(pairs_by_block, ["group", "block"])
        .withColumn("own", expr("struct(point AS low, point AS high)"))
        .withColumn("other", expr("if(block = a, boxes.in_b, boxes.in_a)"))
        .filter(
            _squared_box_distance("own", "other", num_axes)
            <= _squared_epsilon(threshold)
        )
        .drop("own", "other", "boxes")
        .repartition(num_partitions, "group", "a", "b")
        .groupBy("group", "a", "b")
        .applyInArrow(link_pair, "node long, links long, root long")
    )


def _link_block_pair(pair: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _to_unit_vectors(pair["embedding"])
    points = to_matrix(pair["point"])
    copies = pair["copies"].to_numpy()
    squared_epsilon = _squared_epsilon(threshold)
    a_rows = range(np.count_nonzero(pair["block"].to_numpy() == pair["a"].to_numpy()))
    b_rows = a_rows if pair["a"][0] == pair["b"][0] else range(len(a_rows), len(pair))
    link_counts = np.zeros(len(pair), np.int64)
    forests = [np.empty((0, 2), np.int64)]
    for left, right in find_nearby_intervals(points, a_rows, b_rows, squared_epsilon):
        left_rows = filter_near_box(points, left, right, squared_epsilon)
        right_rows = filter_near_box(points, right, left, squared_epsilon)
        is_similar = unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
        left_idx, right_idx = np.nonzero(
            np.triu(is_similar, 1) if left == right else is_similar
        )
        edges = np.column_stack([left_rows[left_idx], right_rows[right_idx]])
        np.add.at(link_counts, edges.ravel(), copies[edges[:, ::-1]].ravel())
        forests.append(spanning_forest_edges(edges))
    roots, (src, dst) = (
        np.arange(len(pair)),
        spanning_forest_edges(np.concatenate(forests)).T,
    )
    roots[src] = dst
    result = pa.table(
        {"node": pair["node"], "links": link_counts, "root": pair["node"].take(roots)}
    )
    return result.filter(link_counts > 0)
