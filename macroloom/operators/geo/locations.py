"""Series locations: assign coordinates to series and aggregate them for maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    sort_array,
    when,
)

from macroloom.functions.sphere import geojson_point, great_circle_km, parse_wkt_point
from macroloom.operators.freshness import with_coverage
from macroloom.operators.scaling.joins import generate_unordered_pairs

_HAS_LOCATION = "location.lon IS NOT NULL AND location.lat IS NOT NULL"


def filter_geolocated(series: DataFrame) -> DataFrame:
    """Return the series that have both coordinates, adding `lon` and `lat` columns."""
    return series.filter(_HAS_LOCATION).select("*", "location.*")


def with_publisher_locations(series: DataFrame, sources: DataFrame) -> DataFrame:
    """Fill in missing series coordinates with the publisher's location.

    Adds the `origin` of each location: 'own', 'publisher' or 'none'.
    """
    publisher_locations = sources.select(
        "source_id", parse_wkt_point("location_wkt").alias("office")
    )
    origin = (
        when(expr(_HAS_LOCATION), "own")
        .when(isnotnull("office"), "publisher")
        .otherwise("none")
    )
    return (
        series.join(publisher_locations, "source_id", "left")
        .withColumn("origin", origin)
        .withColumn("location", expr("if(origin = 'publisher', office, location)"))
        .select(*series.columns, "origin")
    )


def compute_source_centroids(series: DataFrame) -> DataFrame:
    """Return the mean (lon, lat) of each source's series. `series` must include `source_name`."""
    return (
        filter_geolocated(series)
        .groupBy("source_name")
        .agg(*(avg(c).alias(c) for c in ("lon", "lat")))
    )


def compute_source_distances(series: DataFrame) -> DataFrame:
    """Return the great-circle distance between each pair of source centroids."""
    return generate_unordered_pairs(
        compute_source_centroids(series), "source_name"
    ).select(
        col("a.source_name").alias("source_a"),
        col("b.source_name").alias("source_b"),
        great_circle_km("a.lon", "a.lat", "b.lon", "b.lat").alias("distance_km"),
    )


def summarize_by_geography(series: DataFrame) -> DataFrame:
    """Return the series count and the sorted, distinct series types per geography."""
    return series.groupBy("geography").agg(
        count("*").alias("series_count"),
        sort_array(collect_set("series_type")).alias("series_types"),
    )


def compute_type_centroids(series: DataFrame) -> DataFrame:
    """Return the centroid of each series type and the geographies it covers."""
    return (
        filter_geolocated(series.filter("series_type IS NOT NULL"))
        .groupBy("series_type")
        .agg(
            count("*").alias("series_count"),
            avg("lat").alias("centroid_latitude"),
            avg("lon").alias("centroid_longitude"),
            sort_array(collect_set("geography")).alias("geography_list"),
        )
    )


def build_marker_clusters(series: DataFrame) -> DataFrame:
    """Cluster map markers by geography and type, with a centroid and a bounding box to zoom to."""
    return (
        filter_geolocated(series)
        .groupBy("geography", "series_type")
        .agg(
            count("*").alias("series_count"),
            avg("lat").alias("cluster_latitude"),
            avg("lon").alias("cluster_longitude"),
            F.max("lat").alias("bbox_north"),
            F.min("lat").alias("bbox_south"),
            F.max("lon").alias("bbox_east"),
            F.min("lon").alias("bbox_west"),
        )
    )


def build_map_markers(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Build one marker per geolocated series, with a GeoJSON point and coverage statistics."""
    return with_coverage(observations, filter_geolocated(series)).select(
        "series_id",
        "source_series_id",
        "series_name",
        "series_type",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        geojson_point("lon", "lat").alias("geojson"),
        col("latest_date").alias("last_updated"),
        col("row_count").alias("observation_count"),
    )
