"""Reachability and path strength along influence links between indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from macroloom.operators.graph.model import filter_valid_links
from macroloom.operators.graph.routes import SaltedEdges
from macroloom.sources.scratch import ScratchSpace, materialize

_STEPS_PER_TABLE = 6


def transmission(
    links: DataFrame, series: DataFrame, origins: DataFrame, min_strength: float = 0.7
) -> DataFrame:
    """Find all series reachable from `origins` via INFLUENCES links above `min_strength`.

    `hops` is the shortest path length and `path_strength` is the maximum product of strengths
    along any path. Only series whose values improved in the previous step send messages.
    """
    strong_links = links.filter("link_type = 'INFLUENCES' AND strength <= 1").filter(
        col("strength") > min_strength
    )
    edges = (
        filter_valid_links(strong_links, series)
        .groupBy(
            col("src_series_id").alias("node"), col("dst_series_id").alias("target")
        )
        .agg(F.max("strength").alias("weight"))
    )
    max_strength_sql = "max(if(stays, path_strength, path_strength * weight))"
    aggregates = [
        "min(if(stays, hops, hops + 1)) AS hops",
        f"{max_strength_sql} AS path_strength",
        f"NOT ({max_strength_sql} <=> max(if(stays, path_strength, NULL))) AS improved",
    ]
    state = origins.selectExpr(
        "series_id AS node", "0 AS hops", "1D AS path_strength", "true AS improved"
    )
    with ScratchSpace(links.sparkSession, "transmission") as scratch:
        salted_edges = SaltedEdges(
            scratch, edges, series.selectExpr("series_id AS node")
        )
        metrics = {"improved": 1}
        while metrics["improved"]:
            for _ in range(_STEPS_PER_TABLE):
                state = salted_edges.step(state, aggregates, sends="improved")
            state, metrics = scratch.measured_table(
                state, improved=count_if("improved")
            )
        return materialize(
            state.selectExpr("node AS series_id", "hops", "path_strength"), "reach"
        )
