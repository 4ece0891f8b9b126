"""Fuzzy text search and semantic search over series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs import enrich, text_search, vector_index
from macroloom.operators.search import edit_distance, index, trigrams, vectors
from macroloom.operators.search.prefix_index import PrefixIndex
from macroloom.plans.defaults import create_temp_warehouse
from macroloom.schemas import CATALOG_LINES, SEARCHES
from macroloom.sources.tables import Snapshot


def trigram_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per saved search by trigram similarity of name or description."""
    tables = Snapshot(spark, data_dir)
    return trigrams.search(tables.read(SEARCHES), tables.series)


def edit_distance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered catalog names to series names within an edit distance of two."""
    tables = Snapshot(spark, data_dir)
    return edit_distance.match_catalog_names(tables.read(CATALOG_LINES), tables.series)


def embed_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing description embeddings and return the action taken for each series."""
    return enrich.embed_missing(create_temp_warehouse(spark, data_dir)).selectExpr(
        "series_id",
        "action",
        "array_size(description_embedding) AS dimensions",
        "description_embedding",
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar series for each saved query vector, using exact search."""
    tables = Snapshot(spark, data_dir)
    return vectors.semantic_search(tables.read(SEARCHES), tables.series)


def semantic_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most semantically similar series for each saved text query."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return text_search.search_by_text(warehouse, warehouse.read(SEARCHES))


def l2_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ten nearest series to each saved query vector by Euclidean distance."""
    tables = Snapshot(spark, data_dir)
    return vectors.l2_neighbors(tables.read(SEARCHES), tables.series)


def vector_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an IVF index with 100 lists, and return each series' list assignment."""
    ivf_index = vector_index.build_vector_index(create_temp_warehouse(spark, data_dir))
    return vector_index.list_assignments(ivf_index)


def ivf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the IVF index, then probe the 20 nearest lists for each saved query vector."""
    warehouse = create_temp_warehouse(spark, data_dir)
    query_vectors = vectors.request_vectors(warehouse.read(SEARCHES))
    neighbors = index.search_index(
        vector_index.build_vector_index(warehouse), query_vectors
    )
    return neighbors.toDF("request_id", "rank", "series_id", "similarity")


def semantic_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all FRED/VALET series pairs whose embeddings have cosine similarity above 0.8."""
    series = Snapshot(spark, data_dir).sourced_series
    fred_vectors = vectors.series_vectors(series.filter("source_name = 'FRED'"))
    valet_vectors = vectors.series_vectors(series.filter("source_name = 'VALET'"))
    pairs = PrefixIndex(valet_vectors, threshold=0.8).pairs(fred_vectors)
    return pairs.toDF("fred_series_id", "valet_series_id", "similarity")


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' ten approximate nearest neighbors for a 'more like this' list."""
    neighbors = index.approximate_knn(
        vectors.series_vectors(Snapshot(spark, data_dir).series)
    )
    return neighbors.toDF("series_id", "rank", "neighbor_id", "similarity")
