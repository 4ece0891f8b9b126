"""Queries that build, search and analyse the indicator graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs import graph as graph_jobs
from macroloom.operators import correlation
from macroloom.operators.graph import centrality, components, model, reach
from macroloom.operators.selection import SeriesName
from macroloom.plans.defaults import create_temp_warehouse
from macroloom.schemas import LINKS
from macroloom.sources.tables import Snapshot

POLICY_RATE = SeriesName("FRED", "FEDFUNDS")


def _build_indicator_graph(spark: SparkSession, data_dir: str) -> model.Graph:
    tables = Snapshot(spark, data_dir)
    edges = model.build_link_edges(tables.read(LINKS))
    return model.Graph(model.build_indicator_vertices(tables.series), edges)


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph, and return its vertex and edge counts."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return graph_jobs.build_graph(warehouse, warehouse.read(LINKS))


def graph_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices across all labels."""
    tables = Snapshot(spark, data_dir)
    return model.build_vertices(tables.series, tables.sources).selectExpr(
        "count(*) AS node_count"
    )


def graph_find_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten FX indicators, ordered by series ID."""
    fx_nodes = _build_indicator_graph(spark, data_dir).find("Indicator", type="FX")
    return (
        fx_nodes.select("series_id", "name", "geography").orderBy("series_id").limit(10)
    )


def graph_match_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return INFLUENCES edges with strength above 0.7, including source and target names."""
    influences = _build_indicator_graph(spark, data_dir).match("INFLUENCES")
    return influences.filter(
        "edge.strength > 0.7 AND NOT isnan(edge.strength)"
    ).selectExpr(
        "edge.link_id",
        "source.name AS source_name",
        "edge.strength",
        "edge.lag_months",
        "target.name AS target_name",
        "target.type AS target_type",
    )


def correlation_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save edges between correlated US and Canadian monetary indicators."""
    return graph_jobs.build_monetary_network(
        create_temp_warehouse(spark, data_dir)
    ).selectExpr(
        "left_id AS fred_series_id",
        "right_id AS valet_series_id",
        "month_count",
        "correlation",
    )


def lead_lag_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which indicator leads in each linked pair, and by how many months."""
    tables = Snapshot(spark, data_dir)
    return correlation.compute_lead_lag(tables.observations, tables.read(LINKS))


def indicator_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each indicator's impact on the network using PageRank over influence and lead edges."""
    tables = Snapshot(spark, data_dir)
    return centrality.pagerank(tables.read(LINKS), tables.series)


def policy_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicators reachable from the federal funds rate, with hop count and strength."""
    tables = Snapshot(spark, data_dir)
    origin = tables.sourced_series.filter(POLICY_RATE.matches())
    return reach.transmission(tables.read(LINKS), tables.series, origin)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of indicators linked by strong correlations."""
    tables = Snapshot(spark, data_dir)
    return components.find_correlation_groups(tables.read(LINKS), tables.series)
