"""Spherical k-means for clustering (id, vector) rows into inverted lists by cosine similarity.

Unit vectors are quantized to fixed point before they are multiplied or added. That arithmetic is
exact, so the clusters are deterministic regardless of row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline_outer, xxhash64

from macroloom.functions.arrays import build_list_array, to_matrix
from macroloom.operators.search.kernels import COSINE, normalize_rows

_QUANTIZATION_SCALE = 2.0**25
_SEEDING_ROUNDS = 2
_SAMPLES_PER_LIST = 4
# Vectors within this cosine distance are treated as identical after quantization.
_MIN_DISTANCE = 1e-6


def train_centroids(
    vectors: DataFrame, num_lists: int, min_gain: float = 0.003
) -> np.ndarray:
    """Train `num_lists` unit centroids, or one per distinct direction if there are fewer.

    Centroids are initialized with k-means|| (Bahmani et al., 2012) over all vectors. Each iteration
    updates them and reseeds empty clusters, until the relative gain in mean cosine similarity is at
    most `min_gain`. `vectors` is read once per iteration, so it should be checkpointed.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    centroids = _init_centroids(vectors, num_lists)
    objective = 0.0
    while len(centroids):
        totals = _aggregate_by_centroid(vectors, centroids)
        norms = np.linalg.norm(totals, axis=1)
        centroids = normalize_rows(totals[norms > 0]) if norms.any() else centroids
        if num_empty := len(norms) - len(centroids):
            centroids = np.vstack(
                [centroids, *_sample_candidates(vectors, centroids, num_empty)]
            )
        objective, previous_objective = norms.sum(), objective
        if objective <= previous_objective * (1 + min_gain):
            break
    return centroids


def with_nearest_lists(vectors: DataFrame, centroids: np.ndarray, k: int) -> DataFrame:
    """Add `lists`: the (list_id, centre_similarity) of each vector's `k` nearest centroids."""
    k = min(k, len(centroids))

    @arrow_udf("array<struct<list_id:int,centre_similarity:double>>")
    def nearest_lists(column: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(column))
        scores = (
            _quantize(unit_vectors)
            @ _quantize(centroids).reshape(-1, unit_vectors.shape[1]).T
        )
        list_ids = np.empty((len(unit_vectors), k), np.int32)
        cosines = np.empty((len(unit_vectors), k))
        for rank in range(k):
            list_ids[:, rank] = nearest = scores.argmax(axis=1)
            cosines[:, rank] = COSINE.score(unit_vectors, centroids[nearest])
            scores[np.arange(len(unit_vectors)), nearest] = -np.inf
        names = ["list_id", "centre_similarity"]
        pairs = pa.StructArray.from_arrays([list_ids.ravel(), cosines.ravel()], names)
        return build_list_array(pairs, np.full(len(unit_vectors), k))

    return vectors.select("id", "vector", nearest_lists("vector").alias("lists"))


def assign_lists(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `list_id` and `centre_similarity` of each vector's nearest centroid."""
    return with_nearest_lists(vectors, centroids, 1).select(
        "id", "vector", inline_outer("lists")
    )


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors * _QUANTIZATION_SCALE)


def _init_centroids(vectors: DataFrame, num_lists: int) -> np.ndarray:
    """Sample candidates until they yield `num_lists` seeds or cover every distinct direction."""
    candidates, seeds = [], np.empty((0, 0))
    while len(seeds) < num_lists:
        previous_count = len(candidates)
        for _ in range(_SEEDING_ROUNDS):
            candidates += _sample_candidates(
                vectors, np.array(candidates), _SAMPLES_PER_LIST * num_lists
            )
        if len(candidates) == previous_count:
            break
        weights = _aggregate_by_centroid(
            vectors, np.array(candidates), counting=True
        ).ravel()
        seeds = _weighted_kmeans_plus_plus(
            np.array(candidates), np.maximum(weights, 1), num_lists
        )
    return seeds


def _sample_candidates(
    vectors: DataFrame, centroids: np.ndarray, count: int
) -> list[np.ndarray]:
    """Sample up to `count` distinct unit vectors, weighted by distance to the nearest centroid.

    Each vector's random draw comes from its hash, so duplicates share a draw and cannot dominate
    the sample.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = np.ones(len(batch))
            if len(centroids):
                quantized = _quantize(normalize_rows(to_matrix(batch["vector"])))
                distances -= (quantized @ _quantize(centroids).T).max(
                    axis=1
                ) / _QUANTIZATION_SCALE**2
            eligible = np.flatnonzero(distances > _MIN_DISTANCE)
            uniform_draws = (
                batch["lot"].to_numpy()[eligible].view(np.uint64) + 1.0
            ) / 2**64
            sample_keys, indices = np.unique(
                -np.log(uniform_draws) / distances[eligible], return_index=True
            )
            yield batch.take(eligible[indices[:count]]).append_column(
                "wait", pa.array(sample_keys[:count])
            )

    sampled = (
        vectors.select(
            xxhash64("vector").alias("lot"), col("vector").cast("array<double>")
        )
        .mapInArrow(sample_batches, "lot bigint, vector array<double>, wait double")
        .dropDuplicates(["lot"])
        .orderBy("wait", "lot")
        .limit(count)
        .toArrow()
    )
    return list(normalize_rows(to_matrix(sampled["vector"]))) if len(sampled) else []


def _weighted_kmeans_plus_plus(
    unit_vectors: np.ndarray, weights: np.ndarray, num_lists: int
) -> np.ndarray:
    """Run weighted greedy k-means++ (Arthur and Vassilvitskii, 2007) with a fixed random seed."""
    rng = np.random.default_rng(0)
    chosen = [weights.argmax()]
    distances = np.maximum(1 - unit_vectors @ unit_vectors[chosen[0]], 0)
    while len(chosen) < num_lists and distances.max() > 1e-12:
        costs = weights * distances * (distances > 1e-12)
        candidates = rng.choice(
            len(unit_vectors), 2 + int(math.log(num_lists)), p=costs / costs.sum()
        )
        candidate_distances = np.clip(
            1 - unit_vectors[candidates] @ unit_vectors.T, 0, distances
        )
        best = (candidate_distances @ weights).argmin()
        chosen.append(candidates[best])
        distances = candidate_distances[best]
    return unit_vectors[chosen]


def _aggregate_by_centroid(
    vectors: DataFrame, centroids: np.ndarray, counting: bool = False
) -> np.ndarray:
    """Sum or count the quantized unit vectors by nearest centroid, with map-side aggregation."""
    shape = (len(centroids), 1) if counting else centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            quantized = _quantize(normalize_rows(to_matrix(batch["vector"])))
            list_ids = (quantized @ _quantize(centroids).T).argmax(axis=1)
            order = list_ids.argsort()
            non_empty, starts = np.unique(list_ids[order], return_index=True)
            terms = np.ones((len(quantized), 1)) if counting else quantized[order]
            sums[non_empty] += np.add.reduceat(terms, starts).astype(np.int64)
        cells = np.flatnonzero(sums)
        yield pa.record_batch([cells, sums.ravel()[cells]], ["cell", "total"])

    partial_sums = vectors.select("vector").mapInArrow(
        aggregate_partition, "cell bigint, total bigint"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(totals["cell"], totals["total"], math.prod(shape)).reshape(shape)
