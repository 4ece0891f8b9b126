"""Tests for the graph model and its algorithms."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import SparkSession
from pytest import approx

from macroloom.jobs import graph, setup
from macroloom.operators.graph import centrality, components, reach
from macroloom.plans.network import queries
from macroloom.schemas import LINKS, SERIES
from tests.support.rows import (
    NOW,
    links,
    collect_as_dict,
    series,
    collect_sorted_tuples,
)


def make_series_ids_df(spark, count):
    return spark.range(count).toDF("series_id")


def solve_pagerank(ids, edges):
    """Compute reference PageRank scores by solving for the fixed point as a linear system."""
    index_by_id = {series_id: index for index, series_id in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for source, target, strength in edges:
        if (
            source != target
            and {source, target} <= index_by_id.keys()
            and 0 < (strength or 0) < np.inf
        ):
            weights[index_by_id[source], index_by_id[target]] += strength
    out_degrees = (weights > 0).sum(axis=1)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(ids)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(ids), 0.15 / len(ids)))
    return [
        (i, approx(score, rel=2e-8), n) for i, score, n in zip(ids, scores, out_degrees)
    ]


def test_centrality_matches_reference_pagerank(spark, data_dir, snapshot):
    ids = [
        series_id
        for (series_id,) in collect_sorted_tuples(snapshot.series, "series_id")
    ]
    links_df = snapshot.read(LINKS).filter("link_type IN ('INFLUENCES', 'LEADS')")
    edges = links_df.select("src_series_id", "dst_series_id", "strength").collect()
    assert collect_sorted_tuples(
        queries.indicator_centrality(spark, data_dir)
    ) == solve_pagerank(ids, edges)


def test_pagerank_handles_cycles_and_invalid_edges(spark):
    edges = [
        (0, 1, 0.5),
        (1, 0, 0.5),
        (1, 2, 0.1),
        (1, 2, 0.2),
        (3, 2, 0.9),
        (3, 3, 1.0),
        (9, 0, 1.0),
    ]
    edges += [
        (4, 0, strength) for strength in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    result_df = centrality.pagerank(
        links(spark, "LEADS", edges), make_series_ids_df(spark, 5)
    )
    assert collect_sorted_tuples(result_df) == solve_pagerank(range(5), edges)


def test_strongest_path_can_differ_from_shortest_path(spark):
    chain_edges = [(a, b, 1.0) for a, b in pairwise(range(15))]
    extra_edges = [
        (0, 13, 0.75),
        (0, 13, 0.8),
        (14, 0, 1.0),
        (14, 15, 0.9),
        (15, 15, 1.0),
    ]
    ignored_edges = [
        (0, 16, 0.7),
        (0, 16, 1.5),
        (0, 16, None),
        (0, 99, 0.9),
        (99, 16, 0.9),
    ]
    influences_df = links(
        spark, "INFLUENCES", chain_edges + extra_edges + ignored_edges
    )
    nodes_df = make_series_ids_df(spark, 17)
    result_df = reach.transmission(
        influences_df, nodes_df, nodes_df.filter("series_id = 0")
    )
    assert collect_sorted_tuples(result_df) == [
        *((n, n, 1.0) for n in range(13)),
        (13, 1, 1.0),
        (14, 2, 1.0),
        (15, 3, 0.9),
    ]
    assert reach.transmission(influences_df, nodes_df, nodes_df.limit(0)).isEmpty()


def test_graph_algorithms_handle_hub_that_triggers_salting(spark):
    leaf_count = 300_000
    nodes_df = make_series_ids_df(spark, leaf_count + 1)
    leaves_df = spark.range(1, leaf_count + 1)
    common_exprs = ["'INFLUENCES' AS link_type", "0.8D AS strength"]
    out_edges_df = leaves_df.selectExpr(
        "0L AS src_series_id", "id AS dst_series_id", *common_exprs
    )
    reached_df = reach.transmission(
        out_edges_df, nodes_df, nodes_df.filter("series_id = 0")
    )
    assert collect_sorted_tuples(
        reached_df.groupBy("hops", "path_strength").count()
    ) == [(0, 1, 1), (1, 0.8, leaf_count)]

    in_edges_df = leaves_df.selectExpr(
        "id AS src_series_id", "0L AS dst_series_id", *common_exprs
    )
    min_max_df = centrality.pagerank(in_edges_df, nodes_df).selectExpr(
        "min(centrality)", "max(centrality)"
    )
    normalizer = leaf_count + 1.85
    assert tuple(min_max_df.first()) == approx(
        (1 / normalizer, (1 + 0.85 / leaf_count) / normalizer), rel=1e-9, abs=0
    )


def test_graph_iterations_run_after_repeated_get_or_create(spark):
    reused_session = SparkSession.builder.config(
        "spark.task.maxFailures", "7"
    ).getOrCreate()
    nodes_df = make_series_ids_df(reused_session, 1)
    assert collect_sorted_tuples(
        reach.transmission(links(reused_session, "LEADS", []), nodes_df, nodes_df)
    ) == [(0, 0, 1.0)]


def test_connected_components_span_long_chains_and_hubs(spark):
    shuffled_ids = random.Random(6).sample(range(500), 500)
    chain_edges = [(a, b, -0.9) for a, b in pairwise(shuffled_ids)]
    star_edges = [(799, leaf, 0.8) for leaf in range(500, 799)]
    ignored_edges = [
        (0, 500, 0.7),
        (0, 500, None),
        (800, 800, 1.0),
        (0, 999, 1.0),
        (999, 500, 1.0),
    ]
    correlations_df = links(
        spark, "CORRELATES_WITH", chain_edges + star_edges + star_edges + ignored_edges
    )
    result_df = components.find_correlation_groups(
        correlations_df, make_series_ids_df(spark, 801)
    )
    expected = [(0, 500)] * 500 + [(500, 300)] * 300 + [(800, 1)]
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == expected


def test_build_graph_rejects_dangling_edges(spark, warehouse):
    setup.register_sources(warehouse, NOW)
    series_attrs = {"geography": "1", "category": "1", "series_type": "FX"}
    warehouse.replace(SERIES, series(spark, series_attrs, {"source_id": 9}))
    counts_df = graph.build_graph(
        warehouse, links(spark, "LEADS", [(1, 2, 0.5), (1, 1, 0.5), (1, 3, 0.5)])
    )
    rejected_counts = {
        label: n
        for label, n in collect_as_dict(counts_df, "label", "rejected_count").items()
        if n
    }
    assert rejected_counts == {"LEADS": 1, "PUBLISHED_BY": 1}

    stored_graph = graph.read_graph(warehouse)
    assert stored_graph.vertices.select("id").distinct().count() == 6
    assert collect_sorted_tuples(stored_graph.find("Indicator", type="FX"), "name") == [
        ("S1",)
    ]
    assert collect_sorted_tuples(
        stored_graph.match("PUBLISHED_BY"), "source.name", "target.id"
    ) == [("S1", "DataSource:1")]
