"""Approximate nearest-neighbour search using inverted file (IVF) indexes."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, row_number, xxhash64

from macroloom.operators.scaling.tiles import compare_within_groups
from macroloom.operators.search import kernels
from macroloom.operators.search.clustering import (
    assign_lists,
    train_centroids,
    with_nearest_lists,
)
from macroloom.operators.search.kernels import COSINE
from macroloom.operators.search.vectors import MATCH_COLUMNS, top_k_matches
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import checkpoint_rows

DEFAULT_LISTS = 100
# Maximum growth factor in the number of lists between consecutive levels of `approximate_knn`.
_BRANCHING_FACTOR = 128


class VectorIndex(NamedTuple):
    """IVF index of unit-length centroids and (id, vector, list_id, centre_similarity) rows."""

    centres: np.ndarray
    members: DataFrame


def build_index(vectors: DataFrame, num_lists: int = DEFAULT_LISTS) -> VectorIndex:
    """Cluster vectors into at most `num_lists` inverted lists."""
    vectors = checkpoint_rows(ensure_parallelism(vectors))
    centroids = train_centroids(vectors, num_lists)
    return VectorIndex(centroids, assign_lists(vectors, centroids))


def search_index(
    index: VectorIndex, probes: DataFrame, count: int = 10, lists_per_probe: int = 20
) -> DataFrame:
    """Search each probe's nearest lists and return (probe_id, rank, id, score) by exact cosine."""
    probed_lists = _explode_probed_lists(
        checkpoint_rows(with_nearest_lists(probes, index.centres, lists_per_probe))
    )
    list_ids = [
        list_id for (list_id,) in probed_lists.select("list_id").distinct().collect()
    ]
    return _top_k_in_lists(
        probed_lists, index.members.filter(col("list_id").isin(list_ids)), count
    )


def _explode_probed_lists(assignments: DataFrame) -> DataFrame:
    return assignments.select("id", "vector", explode("lists.list_id").alias("list_id"))


def _top_k_in_lists(
    probed_lists: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    kernel = kernels.make_top_k_kernel(COSINE, count)
    candidates = compare_within_groups(
        probed_lists, members, "list_id", kernel, MATCH_COLUMNS
    )
    return top_k_matches(candidates, COSINE, count)


def approximate_knn(
    vectors: DataFrame,
    count: int = 10,
    lists_per_probe: int = 8,
    max_list_size: int = 200,
) -> DataFrame:
    """Find each vector's `count` approximate nearest neighbours, excluding itself.

    All vectors start in one list. Each level samples pivot vectors to define finer lists and uses
    the previous level's lists to find each vector's nearest pivots. Finally, each vector probes
    its nearest lists, whose average size is a quarter of `max_list_size`. The same algorithm runs
    at every input size, at a cost of roughly O(n log n).

    Returns (probe_id, rank, id, score) rows.
    """
    if max_list_size <= count:
        raise ValueError("a list must have room for more than `count` vectors")
    root_list = "array(struct(1 AS rank, 0L AS list_id)) AS lists"
    assignments = checkpoint_rows(
        ensure_parallelism(vectors).selectExpr("id", "vector", root_list)
    )
    distinct_count = assignments.select(xxhash64("vector")).distinct().count()
    list_counts = [math.ceil(4 * distinct_count / max_list_size)]
    while list_counts[-1] > _BRANCHING_FACTOR:
        list_counts.append(math.ceil(list_counts[-1] / _BRANCHING_FACTOR))
    for list_count in reversed(list_counts):
        pivots = assignments.filter(
            pmod(xxhash64("vector"), max(distinct_count, 1)) < list_count
        )
        assignments = _assign_to_pivots(
            assignments, _members(pivots, copies=1), lists_per_probe
        )
    matches = _top_k_in_lists(
        _explode_probed_lists(assignments), _members(assignments, count + 1), count + 1
    )
    return top_k_matches(matches.filter("probe_id != id"), COSINE, count)


def _members(assignments: DataFrame, copies: int) -> DataFrame:
    """Assign vectors to their nearest list, keeping at most `copies` rows per distinct vector.

    Ties are broken by lowest id, so additional duplicates could never be selected.
    """
    copy_number = row_number().over(
        Window.partitionBy(F.hash("vector"), "vector").orderBy("id")
    )
    return checkpoint_rows(
        assignments.withColumn("copy", copy_number)
        .filter(col("copy") <= copies)
        .selectExpr("id", "vector", "lists[0].list_id AS list_id")
    )


def _assign_to_pivots(
    assignments: DataFrame, pivots: DataFrame, count: int
) -> DataFrame:
    """Assign each vector to the lists of its nearest pivots.

    Vectors with no pivot in any probed list stay grouped by their previous nearest list.
    """
    nearest_pivots = (
        _top_k_in_lists(_explode_probed_lists(assignments), pivots, count)
        .groupBy(col("probe_id").alias("id"))
        .agg(expr("sort_array(collect_list(struct(rank, id AS list_id))) AS finer"))
    )
    fallback = "array(struct(1 AS rank, xxhash64(lists[0].list_id) AS list_id))"
    joined = assignments.join(nearest_pivots, "id", "left")
    return checkpoint_rows(
        joined.selectExpr("id", "vector", f"coalesce(finer, {fallback}) AS lists")
    )
