"""Exact nearest-neighbour search over DataFrames of (id, vector) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from macroloom.operators.scaling.tiles import BLOCK_ROWS, compare_all
from macroloom.operators.search import kernels
from macroloom.operators.search.encoders import Encoder, encoded
from macroloom.operators.search.kernels import COSINE, EUCLIDEAN, Metric
from macroloom.schemas import EMBEDDING_DIMENSIONS

MATCH_COLUMNS = "probe_id bigint, id bigint, score double"


def select_valid_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    allow_zero: bool = False,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Select finite vectors of the expected dimension, excluding zero vectors by default."""
    vectors = df.selectExpr(f"{id_column} AS id", f"{vector_column} AS vector").filter(
        # Also rejects null elements: array_contains returns null if it finds a null but no match.
        f"size(vector) = {dimensions} AND NOT array_contains(vector, float('-inf'))"
        " AND array_max(vector) < float('inf')"
    )
    if allow_zero:
        return vectors
    return vectors.filter("array_max(vector) > 0 OR array_min(vector) < 0")


def series_vectors(series: DataFrame, allow_zero: bool = False) -> DataFrame:
    """Return the valid description embeddings."""
    return select_valid_vectors(
        series, "series_id", "description_embedding", allow_zero
    )


def request_vectors(requests: DataFrame, allow_zero: bool = False) -> DataFrame:
    """Return the valid query embeddings."""
    return select_valid_vectors(requests, "request_id", "query_embedding", allow_zero)


def top_k_matches(matches: DataFrame, metric: Metric, count: int) -> DataFrame:
    """Return each probe's top `count` matches with their `rank`, breaking ties by lowest id."""
    score_order = desc("score") if metric.higher_is_closer else asc("score")
    rank = row_number().over(Window.partitionBy("probe_id").orderBy(score_order, "id"))
    return matches.select("probe_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= count
    )


def exact_knn(
    probes: DataFrame,
    corpus: DataFrame,
    metric: Metric,
    count: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact nearest neighbours as (probe_id, rank, id, score).

    Each block emits only its local top `count` matches per probe for the global ranking.
    """
    candidates = compare_all(
        probes,
        corpus,
        kernels.make_top_k_kernel(metric, count),
        MATCH_COLUMNS,
        block_rows,
    )
    return top_k_matches(candidates, metric, count)


def semantic_search(
    requests: DataFrame, series: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` series by cosine similarity to each `query_embedding`."""
    return (
        exact_knn(request_vectors(requests), series_vectors(series), COSINE, count)
        .toDF("request_id", "rank", "series_id", "similarity")
        .join(series, "series_id")
        .select(
            "request_id",
            "rank",
            "series_id",
            "source_series_id",
            "series_name",
            "similarity",
        )
    )


def text_search(
    requests: DataFrame, series: DataFrame, encoder: Encoder, count: int = 10
) -> DataFrame:
    """Embed each `query_text` and run `semantic_search`.

    The series embeddings must have been produced by the same encoder.
    """
    queries = requests.withColumn("query_embedding", encoded("query_text", encoder))
    return semantic_search(queries, series, count)


def l2_neighbors(requests: DataFrame, series: DataFrame, count: int = 10) -> DataFrame:
    """Return the series nearest to each `query_embedding` by L2 distance, without normalizing."""
    probes = request_vectors(requests, True)
    corpus = series_vectors(series, True)
    return exact_knn(probes, corpus, EUCLIDEAN, count).toDF(
        "request_id", "rank", "series_id", "distance"
    )
