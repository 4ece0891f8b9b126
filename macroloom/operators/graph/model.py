"""Property graph of labelled vertices and typed edges, with pattern queries."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
)

from macroloom.operators.scaling.joins import SaltedRows
from macroloom.sources.tables import constant_rows

LABELS = ("Indicator", "DataSource", "Country", "Sector")
LINK_TYPES = ("INFLUENCES", "CORRELATES_WITH", "LEADS")
EDGE_TYPES = ("PUBLISHED_BY", "MEASURES", *LINK_TYPES)


def vertex_id(label: str, key: str) -> Column:
    """Build an id such as 'Indicator:42', unique across labels. A null key yields null."""
    return concat(lit(f"{label}:"), col(key).cast("string"))


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def build_indicator_vertices(series: DataFrame) -> DataFrame:
    """Build one (id, label, name, type, geography, series_id) vertex per series."""
    return series.select(
        vertex_id("Indicator", "series_id").alias("id"),
        lit("Indicator").alias("label"),
        col("series_name").alias("name"),
        col("series_type").alias("type"),
        "geography",
        "series_id",
    )


def build_vertices(series: DataFrame, sources: DataFrame) -> DataFrame:
    """Build a vertex for each indicator, source, geography and category."""

    def to_vertices(
        df: DataFrame, label: str, key_col: str, name_col: str
    ) -> DataFrame:
        id_cols = [vertex_id(label, key_col).alias("id"), lit(label).alias("label")]
        return df.select(*id_cols, col(name_col).alias("name")).dropna().distinct()

    return _union_by_name(
        build_indicator_vertices(series),
        to_vertices(sources, "DataSource", "source_id", "source_name"),
        to_vertices(series, "Country", "geography", "geography").withColumn(
            "geography", col("name")
        ),
        to_vertices(series, "Sector", "category", "category"),
    )


def build_link_edges(links: DataFrame) -> DataFrame:
    """Build one edge per analyst link of a known type, keeping duplicates and self-loops."""
    return links.filter(col("link_type").isin(*LINK_TYPES)).select(
        vertex_id("Indicator", "src_series_id").alias("src"),
        vertex_id("Indicator", "dst_series_id").alias("dst"),
        col("link_type").alias("type"),
        "strength",
        "lag_months",
        "correlation",
        "link_id",
    )


def build_correlation_edges(pairs: DataFrame) -> DataFrame:
    """Build CORRELATES_WITH edges from (left_id, right_id, month_count, correlation) rows."""
    return pairs.select(
        vertex_id("Indicator", "left_id").alias("src"),
        vertex_id("Indicator", "right_id").alias("dst"),
        lit("CORRELATES_WITH").alias("type"),
        "*",
    )


def build_candidate_edges(
    series: DataFrame, sources: DataFrame, links: DataFrame
) -> DataFrame:
    """Build all edges, with `has_both_ends` indicating whether both endpoint vertices exist.

    Each endpoint is looked up in its own table to avoid join skew on sources with many edges.
    """

    def build_lookup(df: DataFrame, key: str, join_key: str) -> DataFrame:
        return df.select(col(key).alias(join_key), lit(True).alias(f"known_{join_key}"))

    def to_edges(
        df: DataFrame, edge_type: str, dst: Column, has_both_ends: Column
    ) -> DataFrame:
        return df.select(
            vertex_id("Indicator", "series_id").alias("src"),
            dst.alias("dst"),
            lit(edge_type).alias("type"),
            has_both_ends.alias("has_both_ends"),
        ).dropna()

    lookups = {
        key: build_lookup(build_indicator_vertices(series), "id", key)
        for key in ("src", "dst")
    }
    checked_links = (
        _join_ends(build_link_edges(links), lookups, "left")
        .withColumn("has_both_ends", expr("(known_src AND known_dst) IS TRUE"))
        .drop("known_src", "known_dst")
    )
    with_source = series.join(
        build_lookup(sources, "source_id", "source_id"), "source_id", "left"
    )
    publisher_id = vertex_id("DataSource", "source_id")
    return _union_by_name(
        to_edges(
            with_source, "PUBLISHED_BY", publisher_id, isnotnull("known_source_id")
        ),
        to_edges(series, "MEASURES", vertex_id("Sector", "category"), lit(True)),
        checked_links,
    )


class Graph(NamedTuple):
    """A property graph of (id, label) vertices and (src, dst, type) edges."""

    vertices: DataFrame
    edges: DataFrame

    def find(self, label: str, **properties: object) -> DataFrame:
        """Return the vertices that match the label and all given property values."""
        matched = self.vertices.filter(col("label") == label)
        for name, value in properties.items():
            matched = matched.filter(col(name) == value)
        return matched

    def match(self, edge_type: str) -> DataFrame:
        """Return a (source, edge, target) triplet of structs for each edge of the given type."""
        edges = self.edges.filter(col("type") == edge_type)
        endpoints = self.vertices.select("id", struct("*"))
        lookups = {
            "src": endpoints.toDF("src", "source"),
            "dst": endpoints.toDF("dst", "target"),
        }
        matched = _join_ends(
            edges.select("src", "dst", struct("*").alias("edge")), lookups
        )
        return matched.select("source", "edge", "target")

    def census(self, rejected_edges: DataFrame) -> DataFrame:
        """Count stored and rejected rows per vertex label and edge type, including zero counts."""
        all_labels = constant_rows(
            self.vertices.sparkSession,
            [{"kind": "vertex", "label": label} for label in LABELS]
            + [{"kind": "edge", "label": edge_type} for edge_type in EDGE_TYPES],
            "kind string, label string, stored boolean",
        )
        return (
            all_labels.union(self.vertices.selectExpr("'vertex'", "label", "true"))
            .union(self.edges.selectExpr("'edge'", "type", "true"))
            .union(rejected_edges.selectExpr("'edge'", "type", "false"))
            .groupBy("kind", "label")
            .agg(
                count_if("stored").alias("stored_count"),
                count_if(~col("stored")).alias("rejected_count"),
            )
        )


def filter_valid_links(links: DataFrame, series: DataFrame) -> DataFrame:
    """Keep the links that connect two distinct, registered series."""
    lookups = {
        key: series.select("series_id").toDF(key)
        for key in ("src_series_id", "dst_series_id")
    }
    return _join_ends(
        links.filter("src_series_id != dst_series_id"), lookups, "left_semi"
    )


def _join_ends(
    edges: DataFrame, lookups: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a lookup to each edge endpoint, salting hot keys detected in a single pass."""
    endpoints = edges.select(explode(array(*lookups)).alias("end"))
    salted = SaltedRows(endpoints, ["end"], edges.columns)
    joined = edges
    for join_key, lookup in lookups.items():
        joined = salted.reuse_for(joined, [join_key]).join(lookup, how)
    return joined
