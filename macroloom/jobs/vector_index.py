"""Store the vector index: centroids, and embeddings partitioned by inverted list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from macroloom.functions.arrays import from_matrix, to_matrix
from macroloom.operators.search.index import DEFAULT_LISTS, VectorIndex, build_index
from macroloom.operators.search.vectors import series_vectors
from macroloom.schemas import Table
from macroloom.sources.warehouse import Warehouse

CENTRES = Table(
    "vector_centres", {"list_id": "int", "centre": "array<double>"}, key=("list_id",)
)
LISTS = Table(
    "vector_lists",
    {
        "id": "bigint",
        "vector": "array<float>",
        "centre_similarity": "double",
        "list_id": "int",
    },
    key=("id",),
    partitioning={"list_id": "list_id"},
)


def build_vector_index(
    warehouse: Warehouse, num_lists: int = DEFAULT_LISTS
) -> VectorIndex:
    """Train an index on the series embeddings and overwrite the stored index."""
    centroids, members = build_index(series_vectors(warehouse.series), num_lists)
    stored_members = warehouse.replace(LISTS, members)
    centroid_table = pa.table(
        {
            "list_id": np.arange(len(centroids), dtype=np.int32),
            "centre": from_matrix(centroids),
        }
    )
    warehouse.replace(CENTRES, warehouse.spark.createDataFrame(centroid_table))
    return VectorIndex(centroids, stored_members)


def read_vector_index(warehouse: Warehouse) -> VectorIndex:
    """Read the vector index from the warehouse."""
    centroid_table = warehouse.read(CENTRES).toArrow().sort_by("list_id")
    centroids = (
        to_matrix(centroid_table["centre"])
        if centroid_table.num_rows
        else np.empty((0, 0))
    )
    return VectorIndex(centroids, warehouse.read(LISTS))


def list_assignments(index: VectorIndex) -> DataFrame:
    """Return each series with its list id, cosine similarity to the centroid, and list size."""
    # One row per list, so it is safe to broadcast.
    list_sizes = broadcast(index.members.groupBy("list_id").count())
    return index.members.join(list_sizes, "list_id").selectExpr(
        "id AS series_id", "list_id", "centre_similarity", "count AS list_size"
    )
