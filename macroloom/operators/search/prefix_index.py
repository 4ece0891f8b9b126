"""Exact cosine similarity join using prefix filtering and L2-norm bounds.

Based on L2AP (Anastasiu and Karypis, 2014). After projection onto the principal axes, most of an
embedding's norm lies in a few leading dimensions. The remaining dimensions contribute at most the
product of the residual norms to the dot product of two unit vectors. A *sketch* (the prefix
followed by the residual norm) is therefore a unit vector, and the dot product of two sketches is
an upper bound on the cosine similarity.

Short sketches are indexed in narrow cones, and nearby cones share a block. Each probe is routed
only to blocks with a cone within its search radius. Within a block, longer sketches prune most
pairs, and the remaining candidates are verified on the full vectors. Axes and cones are fitted on
a sample of `sample_rows` vectors; they affect pruning efficiency but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from macroloom.functions.arrays import build_list_array, to_matrix
from macroloom.functions.columns import map_lookup
from macroloom.operators.scaling.tiles import BLOCK_ROWS, Kernel, compare_within_groups
from macroloom.operators.search.kernels import COSINE, rescore, normalize_rows
from macroloom.operators.search.vectors import MATCH_COLUMNS
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import checkpoint_rows

SAMPLE_ROWS = 8192
_MAX_CENTROIDS = 256
_SAMPLES_PER_CENTROID = 16
_LLOYD_ROUNDS = 6
# Ring width in radians. Clusters are bucketed into rings so an outlier widens only its own cone.
_RING_ANGLE = 0.1
_RINGS = math.ceil(math.pi / _RING_ANGLE)
_ANGLE_MARGIN = 1e-5
_PROBE_BATCH_SIZE = 256


class ComparisonStats(NamedTuple):
    """Counts of all pairs, pairs compared by sketch, and pairs verified on the full vectors."""

    pairs: int
    compared: int
    verified: int


class PrefixIndex:
    """Index over valid (id, vector) rows for finding cosine similarities above a threshold."""

    def __init__(
        self,
        vectors: DataFrame,
        threshold: float,
        block_rows: int = BLOCK_ROWS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> None:
        self._block_rows = block_rows
        sample = vectors.orderBy(xxhash64("id")).limit(sample_rows).toArrow()
        unit_vectors = (
            normalize_rows(to_matrix(sample["vector"]))
            if len(sample)
            else np.ones((1, 1))
        )
        self._model = model = _IndexModel.fit(unit_vectors, threshold)
        cone_udf = arrow_udf(
            lambda column: model.cones(column), "cone long, angle double"
        )
        members = checkpoint_rows(
            ensure_parallelism(vectors).select("*", cone_udf("vector").alias("place"))
        )

        # Safe to collect: there are at most _MAX_CENTROIDS * _RINGS cones.
        cone_stats = members.groupBy("place.cone").agg(count("*"), F.max("place.angle"))
        cone_ids, sizes, angles = (
            np.array(sorted(cone_stats.collect())).reshape(-1, 3).T
        )
        cone_ids = cone_ids.astype(np.int64)
        sizes = sizes.astype(np.int64)
        offsets = np.cumsum(sizes) - sizes
        self.size = int(sizes.sum())
        block_ranges = np.array([offsets, offsets + sizes - 1]) // block_rows
        self._cones = _Cones(cone_ids // _RINGS, angles, *block_ranges)
        spans = dict(zip(cone_ids.tolist(), np.column_stack([offsets, sizes]).tolist()))
        span = map_lookup(col("place.cone").cast("string"), spans, "array<bigint>")
        block_id = floor((span[0] + pmod(xxhash64("id", lit(0)), span[1])) / block_rows)
        self._members = members.select("id", "vector", block_id.alias("block"))

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Return (probe_id, id, score) for all pairs with cosine similarity above the threshold."""
        return self._in_blocks(probes, self._model.matches, MATCH_COLUMNS)

    def work(self, probes: DataFrame) -> ComparisonStats:
        """Count the comparisons `pairs` performs for these probes, versus a full cross join."""
        counts = self._in_blocks(
            probes, self._model.count_work, "compared long, verified long"
        )
        totals = counts.select(
            *(zeroifnull(F.sum(name)) for name in counts.columns)
        ).first()
        return ComparisonStats(probes.count() * self.size, *totals)

    def _in_blocks(self, probes: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        find_blocks = partial(self._model.blocks_in_reach, self._cones)
        block_ids = arrow_udf(lambda column: find_blocks(column), "array<bigint>")(
            "vector"
        )
        routed = (
            ensure_parallelism(probes)
            .filter(lit(self.size > 0))
            .withColumn("block", block_ids)
        )
        probed_blocks = checkpoint_rows(routed).withColumn("block", explode("block"))
        # Hashing makes block sizes slightly uneven; add headroom to avoid splitting them in two.
        tile_rows = self._block_rows * 5 // 4
        return compare_within_groups(
            probed_blocks, self._members, "block", kernel, schema, tile_rows
        )


class _Cones(NamedTuple):
    centre: np.ndarray
    angle: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray


@dataclass(frozen=True)
class _IndexModel:
    """Projection axes for the long and short sketches, and the ordered cone centroids."""

    threshold: float
    long_axes: np.ndarray
    short_axes: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, threshold: float) -> _IndexModel:
        """Fit the projection axes and centroids on a sample of unit vectors.

        Long sketches keep enough axes to limit the residual energy to a third of the threshold.
        Short sketches use the prefix length that prunes the most pairs in the sample.
        """
        eigenvalues, axes = np.linalg.eigh(
            unit_vectors.T @ unit_vectors / len(unit_vectors)
        )
        axes = axes[:, ::-1]
        long_axes = axes[
            :, : max(np.count_nonzero(np.cumsum(eigenvalues) > threshold / 3), 1)
        ]
        num_centroids = min(
            math.ceil(len(unit_vectors) / _SAMPLES_PER_CENTROID), _MAX_CENTROIDS
        )
        prefixes = (axes[:, : 2**power] for power in range(len(axes).bit_length() + 1))
        models = (
            cls(
                threshold,
                long_axes,
                prefix,
                _train_centroids(_sketch(unit_vectors, prefix), num_centroids),
            )
            for prefix in prefixes
        )
        return min(models, key=lambda model: model._pairs_in_reach(unit_vectors))

    def cones(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's cone id and its angle to that cone's centroid."""
        angles = self._angles(normalize_rows(to_matrix(vectors)))
        min_angles = angles.min(axis=1)
        cone_ids = angles.argmin(axis=1) * _RINGS + (min_angles / _RING_ANGLE).astype(
            np.int64
        )
        return pa.StructArray.from_arrays([cone_ids, min_angles], ["cone", "angle"])

    def blocks_in_reach(self, cones: _Cones, vectors: pa.Array) -> pa.Array:
        """Return each probe's candidate blocks, pruned using the triangle inequality."""
        block_ids = np.arange(cones.last_block[-1] + 1)
        first_cones = np.searchsorted(cones.last_block, block_ids)
        end_cones = np.searchsorted(cones.first_block, block_ids, "right")
        chunks = []
        for start in range(0, len(vectors), _PROBE_BATCH_SIZE):
            angles = self._angles(
                normalize_rows(to_matrix(vectors[start : start + _PROBE_BATCH_SIZE]))
            )
            in_radius = angles[:, cones.centre] <= cones.angle + self._reach
            prefix_sums = np.cumulative_sum(
                in_radius, axis=1, dtype=np.int32, include_initial=True
            )
            block_mask = prefix_sums[:, end_cones] > prefix_sums[:, first_cones]
            chunks.append(
                build_list_array(
                    pa.array(np.nonzero(block_mask)[1]), block_mask.sum(axis=1)
                )
            )
        return pa.concat_arrays(chunks)

    def matches(self, probe_block: pa.Table, block: pa.Table) -> Iterator[list]:
        """Yield (probe id, id, cosine similarity) for a tile's pairs above the threshold."""
        probe_ids = probe_block["id"].to_numpy()
        ids = block["id"].to_numpy()
        probes, members = (
            normalize_rows(to_matrix(side["vector"])) for side in (probe_block, block)
        )
        for rows, columns in self._survivors(probes, members):
            scores = rescore(COSINE, probes, members, rows, columns)
            is_match = scores > self.threshold
            yield [probe_ids[rows[is_match]], ids[columns[is_match]], scores[is_match]]

    def count_work(self, probe_block: pa.Table, block: pa.Table) -> Iterator[list]:
        """Yield a tile's total pair count and the number of candidates that `matches` verifies."""
        probes, members = (
            normalize_rows(to_matrix(side["vector"])) for side in (probe_block, block)
        )
        verified_count = sum(len(rows) for rows, _ in self._survivors(probes, members))
        yield [[len(probes) * len(members)], [verified_count]]

    @property
    def _reach(self) -> float:
        return math.acos(min(max(self.threshold, -1), 1)) + _ANGLE_MARGIN

    def _angles(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.arccos(
            np.clip(_sketch(unit_vectors, self.short_axes) @ self.centres.T, -1, 1)
        )

    def _pairs_in_reach(self, unit_vectors: np.ndarray) -> int:
        angles = self._angles(unit_vectors)
        nearest = angles.argmin(axis=1)
        radii = angles.min(axis=1) + _RING_ANGLE
        return np.count_nonzero(
            angles[:_PROBE_BATCH_SIZE, nearest] <= radii + self._reach
        )

    def _survivors(self, probes: np.ndarray, members: np.ndarray) -> Iterator[tuple]:
        left, right = (
            np.float32(_sketch(side, self.long_axes)) for side in (probes, members)
        )
        cutoff = self.threshold - 4 * left.shape[1] * np.finfo(np.float32).eps
        for start in range(0, len(left), _PROBE_BATCH_SIZE):
            rows, columns = np.nonzero(
                left[start : start + _PROBE_BATCH_SIZE] @ right.T > cutoff
            )
            yield start + rows, columns


def _sketch(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    prefix = unit_vectors @ axes
    return np.column_stack(
        [prefix, np.sqrt(np.maximum(1 - (prefix * prefix).sum(axis=1), 0))]
    )


def _train_centroids(sketches: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means and return the centroids in greedy nearest-neighbour order."""
    centroids = sketches[:num_centroids]
    for _ in range(_LLOYD_ROUNDS):
        is_nearest = np.arange(len(centroids))[:, None] == (
            centroids @ sketches.T
        ).argmax(axis=0)
        sums = is_nearest @ sketches
        centroids = normalize_rows(sums[sums.any(axis=1)]) if sums.any() else centroids
    similarity, order = centroids @ centroids.T, [0]
    while len(order) < len(centroids):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return centroids[order]
