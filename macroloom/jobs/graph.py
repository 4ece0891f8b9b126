"""Jobs that build and store the economic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from macroloom.operators.correlation import find_correlated_pairs
from macroloom.operators.graph import model
from macroloom.operators.graph.model import Graph
from macroloom.schemas import Table
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.warehouse import Warehouse

VERTICES = Table(
    "graph_vertices",
    {
        "id": "string",
        "label": "string",
        "name": "string",
        "type": "string",
        "geography": "string",
        "series_id": "bigint",
    },
    key=("id",),
)
EDGES = Table(
    "graph_edges",
    {
        "src": "string",
        "dst": "string",
        "type": "string",
        "strength": "double",
        "lag_months": "int",
        "correlation": "double",
        "link_id": "bigint",
    },
)
REJECTED_EDGES = Table("graph_rejected_edges", EDGES.columns)


def read_graph(warehouse: Warehouse) -> Graph:
    """Read the graph from the warehouse."""
    return Graph(warehouse.read(VERTICES), warehouse.read(EDGES))


def build_graph(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Rebuild the graph, quarantine dangling edges and return the stored row counts."""
    series = warehouse.series
    sources = warehouse.sources
    warehouse.replace(VERTICES, model.build_vertices(series, sources))
    with ScratchSpace(warehouse.spark, "edges") as scratch:
        edges = scratch.table(model.build_candidate_edges(series, sources, links))
        warehouse.replace(EDGES, edges.filter("has_both_ends"))
        rejected = warehouse.replace(REJECTED_EDGES, edges.filter("NOT has_both_ends"))
    return read_graph(warehouse).census(rejected)


def build_monetary_network(warehouse: Warehouse, threshold: float = 0.7) -> DataFrame:
    """Store an edge from each US monetary indicator to every correlated Canadian one."""
    series = warehouse.sourced_series
    pairs = find_correlated_pairs(
        warehouse.observations,
        series.filter(
            "source_name = 'FRED' AND series_type IN ('Interest Rate', 'Monetary')"
        ),
        series.filter("source_name = 'VALET' AND series_type IN ('FX', 'Monetary')"),
        threshold,
    )
    return warehouse.save(
        "graph_correlation_edges", model.build_correlation_edges(pairs)
    )
