"""Connected components of indicators, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, min_by

from macroloom.operators.graph.model import filter_valid_links
from macroloom.operators.scaling.joins import ROWS_PER_SALT, SaltedRows, salted_join
from macroloom.sources.scratch import ScratchSpace, materialize


def find_correlation_groups(
    links: DataFrame, series: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Label each series with the lowest id and size of its component of strongly correlated series."""
    strong_links = links.filter(
        (col("link_type") == "CORRELATES_WITH")
        & (F.abs("correlation") > threshold)
        & ~isnan("correlation")
    )
    edges = filter_valid_links(strong_links, series).select(
        "src_series_id", "dst_series_id"
    )
    return connected_components(series.select("series_id"), edges).toDF(
        "series_id", "group_id", "group_size"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, lowest node in its component, component size) for each node.

    `nodes` has one id column and `edges` has two endpoint columns. Each iteration merges every node
    into the node with the lowest hash among itself and its neighbors. The graph shrinks by a
    constant factor each time, so even a long chain takes O(log n) iterations.
    """
    with ScratchSpace(nodes.sparkSession, "components") as scratch:
        edges, mappings = edges.toDF("a", "b"), []
        while True:
            canonical_edges = edges.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            edges, edge_metrics = scratch.measured_table(
                canonical_edges.distinct(), edges=count("*")
            )
            if not edge_metrics["edges"]:
                break
            representatives = _choose_representatives(edges, seed=len(mappings))
            mapping, node_metrics = scratch.measured_table(
                representatives, nodes=count("*"), hub=F.max("degree")
            )
            mappings.append((mapping, node_metrics["nodes"]))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, node_metrics["hub"]),
                "b",
                mapping,
                node_metrics["hub"],
            )

        # Compose the mappings in reverse order, starting from the last and smallest.
        roots = nodes.toDF("node").selectExpr("node", "node AS host")
        composed = None
        for mapping, max_rows_per_node in [*reversed(mappings), (roots, 1)]:
            composed = (
                mapping
                if composed is None
                else _relabel_nodes(mapping, "host", composed, max_rows_per_node)
            )
        roots = scratch.table(composed)
        components = roots.groupBy("host").agg(
            F.min("node").alias("lowest"), count("*").alias("size")
        )
        labelled = SaltedRows(roots, ["host"], spread_by=["node"]).join(components)
        return materialize(labelled.select("node", "lowest", "size"), "groups")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        f"struct(xxhash64({endpoint}, {seed}) AS lot, {endpoint} AS host)"
        for endpoint in ("a", "b")
    ]
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"least({', '.join(hashed_endpoints)}) AS lower",
        )
        .groupBy("node")
        .agg(
            min_by("lower.host", "lower.lot").alias("host"), count("*").alias("degree")
        )
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_rows_per_node: int
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged.

    The join checks for skewed keys only if the upper bound `max_rows_per_node` makes skew possible.
    """
    representatives = mapping.selectExpr(f"node AS {column}", "host AS new_host")
    if max_rows_per_node > ROWS_PER_SALT:
        joined = salted_join(df, representatives, column, "left")
    else:
        joined = df.join(representatives, column, "left")
    return joined.withColumn(column, coalesce("new_host", column)).select(df.columns)
