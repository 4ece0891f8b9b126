"""Queries for series locations, boundary layers and spatial joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from macroloom import sql
from macroloom.functions.sphere import wkt_point
from macroloom.jobs import boundaries, enrich
from macroloom.operators import housing
from macroloom.operators.geo import (
    containment,
    distances,
    locations,
    maps,
    measures,
    overlay,
    proximity,
)
from macroloom.plans.defaults import AS_OF, create_temp_warehouse
from macroloom.schemas import BOUNDARIES, BOUNDARY_FILES, SEARCHES
from macroloom.sources import exports
from macroloom.sources.scratch import materialize, create_temp_folder
from macroloom.sources.tables import Snapshot

_LOCAL_INDICATORS_SQL = """
    SELECT region_id, rank, series_id, near.source_series_id, distance_km,
           observation_date AS latest_date, value AS latest_value
    FROM (SELECT * FROM region_centres, LATERAL find_nearest_series(latitude, longitude, 10)) near
    LEFT JOIN latest_observations USING (series_id)
"""


def assign_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing coordinates with the publisher's location and return all series locations."""
    series_locations = enrich.assign_locations(create_temp_warehouse(spark, data_dir))
    point = when(col("origin") != "none", col("location"))
    return series_locations.select(
        "series_id",
        "origin",
        point["lon"].alias("longitude"),
        point["lat"].alias("latitude"),
        wkt_point(point["lon"], point["lat"]).alias("location_wkt"),
    )


def series_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series within the search radius of each saved site."""
    tables = Snapshot(spark, data_dir)
    return proximity.series_within_radius(tables.read(SEARCHES), tables.series)


def nearest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series nearest to each saved site."""
    tables = Snapshot(spark, data_dir)
    return proximity.nearest_series(tables.read(SEARCHES), tables.series)


def local_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series nearest each region's centroid and their latest values, using SQL."""
    tables = Snapshot(spark, data_dir)
    sql.publish(tables, AS_OF)
    # Materialize: a lateral call evaluates its arguments twice and float sums are nondeterministic.
    centroids = materialize(
        measures.compute_centroids(tables.read(BOUNDARIES)), "centres"
    )
    centroids.createOrReplaceTempView("region_centres")
    return spark.sql(_LOCAL_INDICATORS_SQL)


def distance_between_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average distance between the providers' series."""
    return locations.compute_source_distances(Snapshot(spark, data_dir).sourced_series)


def series_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series count and series types for each geography."""
    return locations.summarize_by_geography(Snapshot(spark, data_dir).series)


def series_type_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic centroid of each series type."""
    return locations.compute_type_centroids(Snapshot(spark, data_dir).series)


def series_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map marker for each series that has a location."""
    tables = Snapshot(spark, data_dir)
    return locations.build_map_markers(tables.observations, tables.series)


def regional_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group map markers by geography and series type."""
    return locations.build_marker_clusters(Snapshot(spark, data_dir).series)


def load_boundary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically load the Canadian census divisions from their shapefiles."""
    warehouse = create_temp_warehouse(spark, data_dir)
    layer = boundaries.CENSUS_DIVISIONS
    features = boundaries.load_layer(
        warehouse, warehouse.read(BOUNDARY_FILES), layer, layer.name
    )
    return boundaries.describe_features(features)


def load_sharded_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union the per-state US census tract shapefiles, skipping corrupt data."""
    warehouse = create_temp_warehouse(spark, data_dir)
    layer = boundaries.CENSUS_TRACTS
    files = warehouse.read(BOUNDARY_FILES)
    load_result = boundaries.load_sharded_layer(warehouse, files, layer, layer.name)
    return boundaries.describe_features(load_result.features)


def load_named_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed layer with its declared fields and summarize the stored data."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return boundaries.load_named_layers(warehouse, warehouse.read(BOUNDARY_FILES))


def prepare_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export simplified county boundaries as GeoJSON and return the exported features."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return boundaries.export_county_map(warehouse, warehouse.read(BOUNDARIES))


def export_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all regions as full-resolution GeoJSON and return the exported features."""
    regions = Snapshot(spark, data_dir).read(BOUNDARIES).filter("geom IS NOT NULL")
    output_dir = create_temp_folder(spark, "export")
    exports.export_geojson(
        regions, output_dir, "regions", {"LAYER": "layer", "GEOID": "geoid"}
    )
    return exports.read_geojson(spark, output_dir, "regions")


def admin_1_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine US states and Canadian provinces into one layer."""
    return maps.build_admin1_layer(Snapshot(spark, data_dir).read(BOUNDARIES))


def points_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, province, county and tract that contain each series location."""
    tables = Snapshot(spark, data_dir)
    return overlay.join_series_to_regions(tables.series, tables.read(BOUNDARIES))


def regional_inflation_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflation by state and province."""
    tables = Snapshot(spark, data_dir)
    return maps.build_inflation_map(
        tables.observations, tables.series, tables.read(BOUNDARIES)
    )


def cross_border_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation differentials between states and provinces along the border."""
    inflation = regional_inflation_map(spark, data_dir)
    return maps.compare_cross_border_inflation(
        inflation, Snapshot(spark, data_dir).read(BOUNDARIES)
    )


def housing_stress_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's latest price-to-income ratio, rank within its state and map marker."""
    tables = Snapshot(spark, data_dir)
    ratios = housing.compute_affordability(tables.observations, tables.sourced_series)
    return maps.build_housing_stress_map(ratios, tables.read(BOUNDARIES))


def region_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's area and its rank by area within its layer."""
    return measures.compute_areas(Snapshot(spark, data_dir).read(BOUNDARIES))


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each region."""
    return measures.compute_centroids(Snapshot(spark, data_dir).read(BOUNDARIES))


def region_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise centroid distances for all states and provinces."""
    regions = Snapshot(spark, data_dir).read(BOUNDARIES)
    return measures.build_distance_table(
        maps.layers(regions, maps.STATES, maps.PROVINCES)
    )


def regions_intersecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that each river touches, crosses or lies within."""
    regions = Snapshot(spark, data_dir).read(BOUNDARIES)
    return overlay.join_rivers_to_regions(maps.layers(regions, maps.RIVERS), regions)


def _read_boundary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read boundaries with one geometry per row: `course` for rivers, otherwise `geom`."""
    is_river = col("layer") == maps.RIVERS
    geometry_columns = {
        "geom": when(~is_river, col("geom")),
        "course": when(is_river, col("course")),
    }
    return Snapshot(spark, data_dir).read(BOUNDARIES).withColumns(geometry_columns)


def region_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and rivers fully contained in each region, based only on geometry."""
    return containment.build_region_hierarchy(_read_boundary_shapes(spark, data_dir))


def nearest_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's nearest river and the minimum distance between their geometries."""
    shapes = Snapshot(spark, data_dir).read(BOUNDARIES)
    rivers = maps.layers(shapes, maps.RIVERS).drop("geom")
    nearest = distances.nearest_shapes(shapes.drop("course"), rivers).join(
        shapes, "region_id"
    )
    return nearest.selectExpr(
        "region_id", "layer", "geoid", "target_id AS river_id", "distance_km"
    )


def border_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US county's nearest Canadian province and the minimum distance to it."""
    regions = Snapshot(spark, data_dir).read(BOUNDARIES).drop("course")
    counties, provinces = (
        maps.layers(regions, name) for name in (maps.COUNTIES, maps.PROVINCES)
    )
    nearest = distances.nearest_shapes(counties, provinces).join(regions, "region_id")
    return nearest.selectExpr(
        "region_id", "geoid", "target_id AS province_id", "distance_km"
    )


def region_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counties and provinces that touch or overlap, including cross-border pairs."""
    regions = Snapshot(spark, data_dir).read(BOUNDARIES)
    return overlay.find_neighbors(maps.layers(regions, maps.COUNTIES, maps.PROVINCES))


def tracts_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census tracts at least partly within 10 km of each saved site."""
    tables = Snapshot(spark, data_dir)
    tracts = maps.layers(tables.read(BOUNDARIES), maps.TRACTS)
    return proximity.find_regions_near_sites(
        tables.read(SEARCHES), tracts, within_km=10.0
    )
