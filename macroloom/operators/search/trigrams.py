"""Fuzzy search by the Jaccard similarity of trigram sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    desc,
    expr,
    row_number,
    size,
    when,
)

from macroloom.functions.text import trigrams
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.parquet import ensure_parallelism
from macroloom.sources.scratch import ScratchSpace


def search(
    requests: DataFrame, series: DataFrame, count: int = 10, threshold: float = 0.3
) -> DataFrame:
    """Return the series whose name or description is most similar to each `query_text`.

    Uses prefix filtering: sets of sizes a and b with similarity at least t share at least
    t(a + b) / (1 + t) trigrams. One fewer than that many query trigrams can therefore be excluded
    from the join, so the most frequent are dropped. Candidate pairs are then verified against
    their full trigram sets.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    scratch = ScratchSpace(series.sparkSession, "trigrams")
    queries, query_stats = scratch.measured_table(
        requests.select("request_id", trigrams("query_text").alias("wanted")),
        longest=F.max(array_size("wanted")),
    )
    fields = ensure_parallelism(series).selectExpr(
        "series_id",
        "posexplode(array(series_name, series_description)) AS (field, text)",
    )
    # Null out texts too long to match any query; filtering them would recompute the trigrams.
    within_limit = array_size("held") <= (query_stats["longest"] or 0) / threshold + 1
    trigram_sets = fields.select("series_id", "field", trigrams("text").alias("held"))
    texts = scratch.table(
        trigram_sets.withColumn("held", when(within_limit, col("held")))
    )

    postings = texts.selectExpr(
        "series_id", "field", "size(held) AS b", "explode(held) AS trigram"
    )
    trigram_counts = scratch.table(postings.groupBy("trigram").count())
    frequency_window = Window.partitionBy("request_id").orderBy(
        desc("count"), "trigram"
    )
    probes = (
        queries.selectExpr(
            "request_id", "size(wanted) AS a", "explode(wanted) AS trigram"
        )
        .join(trigram_counts, "trigram")
        .withColumn("place", row_number().over(frequency_window))
        .filter(expr("place / a") >= threshold)
    )
    # If this is the pair's least frequent shared trigram, their overlap is at most `place`.
    similarity_upper_bound = expr("least(place, b) / (a + b - least(place, b))")
    overlap = size(array_intersect("wanted", "held"))
    rank_window = Window.partitionBy("request_id").orderBy(
        desc("similarity"), "series_id"
    )
    return (
        SaltedRows(
            postings, ["trigram"], spread_by=["series_id"], counts=trigram_counts
        )
        .join(probes)
        .filter(similarity_upper_bound >= threshold)
        .select("request_id", "series_id", "field")
        .distinct()
        .join(texts, ["series_id", "field"])
        .join(queries, "request_id")
        .withColumn("similarity", overlap / (size("wanted") + size("held") - overlap))
        .groupBy("request_id", "series_id")
        .agg(F.max("similarity").alias("similarity"))
        .filter(col("similarity") >= threshold)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
        .join(series, "series_id")
        .select("request_id", "rank", "series_id", "series_name", "similarity")
    )
