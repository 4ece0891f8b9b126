"""Semantic search over series, with embeddings cached per encoder.

Embeddings are comparable only within one model, and a series' `description_embedding` does not
record which model produced it. This job therefore maintains a separate table keyed by encoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nullif, xxhash64

from macroloom.operators.search.encoders import Encoder, default_encoder, encoded
from macroloom.operators.search.vectors import text_search
from macroloom.schemas import Table
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.warehouse import Warehouse

TEXT_VECTORS = Table(
    "text_vectors",
    {
        "encoder": "string",
        "series_id": "bigint",
        "text_hash": "bigint",
        "vector": "array<float>",
    },
    key=("encoder", "series_id", "text_hash"),
)


def search_by_text(
    warehouse: Warehouse,
    queries: DataFrame,
    encoder: Encoder | None = None,
    top_k: int = 10,
) -> DataFrame:
    """Return the `top_k` series most semantically similar to each `query_text`.

    Each series is embedded from its description, falling back to its name. Apart from the queries,
    only texts that are new or changed since this encoder's last search are encoded.
    """
    encoder = encoder or default_encoder()
    key = list(TEXT_VECTORS.key)
    text = coalesce(nullif("series_description", lit("")), "series_name")
    series = warehouse.series.drop("description_embedding").withColumns(
        {"encoder": lit(encoder.name), "text_hash": xxhash64(text)}
    )
    missing = ensure_parallelism(series).join(
        warehouse.read(TEXT_VECTORS), key, "left_anti"
    )
    if not missing.isEmpty():
        warehouse.append(
            TEXT_VECTORS, missing.withColumn("vector", encoded(text, encoder))
        )
    vectors = warehouse.read(TEXT_VECTORS).withColumnRenamed(
        "vector", "description_embedding"
    )
    return text_search(queries, series.join(vectors, key), encoder, top_k)
