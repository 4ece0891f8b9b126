"""Load boundary layers from shapefiles and export the county layer for maps."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    flatten,
    inline,
    lit,
    struct,
)

from macroloom.errors import ShapefileError
from macroloom.operators.geo.grid import bounding_box
from macroloom.operators.geo.maps import build_county_layer
from macroloom.operators.scaling.ranking import assign_surrogate_ids
from macroloom.schemas import BOUNDARIES, DECLARED_TABLES, TABLE_NAME
from macroloom.sources import exports
from macroloom.sources.scratch import ScratchSpace
from macroloom.sources.shapefiles.layers import (
    Attribute,
    DecodedLayer,
    Layer,
    decode_layer,
)
from macroloom.sources.shapefiles.polygons import NO_POLYGON
from macroloom.sources.tables import constant_rows
from macroloom.sources.warehouse import Warehouse

CENSUS_DIVISIONS = Layer(
    "ca_divisions",
    {"cduid": "string", "cdname": "string", "pruid": "string", "landarea": "bigint"},
    projected=True,
)
CENSUS_TRACTS = Layer(
    "us_tracts",
    {"geoid": "string", "name": "string", "statefp": "string", "aland": "bigint"},
    projected=False,
)
STATES = Layer(
    "us_states", dict.fromkeys(["geoid", "name", "statefp"], "string"), projected=False
)
COUNTIES = Layer(
    "us_counties", {**STATES.fields, "namelsad": "string"}, projected=False
)
PROVINCES = Layer(
    "ca_provinces", dict.fromkeys(["pruid", "prname"], "string"), projected=True
)
KNOWN_LAYERS = (CENSUS_DIVISIONS, CENSUS_TRACTS, STATES, COUNTIES, PROVINCES)
# EPSG code for geographic NAD83, the datum used by both US and Canadian boundary files.
NAD83_SRID = 4269
# Maps GeoJSON property names to their source columns.
COUNTY_PROPERTIES = {
    "GEOID": "geoid",
    "NAME": "name",
    "NAMELSAD": "namelsad",
    "STATEFP": "statefp",
}
_FIELD_VALUE = "field_name string, field_type string, value string"
_EXTENT = "west double, south double, east double, north double"


class ShardedLoadResult(NamedTuple):
    """Saved features and skipped records; `record_no` is null if a whole shapefile was skipped."""

    features: DataFrame
    skipped: DataFrame


def resolve_layer(name: str, fields: Sequence[str] = ()) -> Layer:
    """Look up a known layer by name, or default to a generic polygon layer that requires a .prj.

    `fields` lists additional attributes to load as strings.
    """
    layer = next(
        (known for known in KNOWN_LAYERS if known.name == name), Layer(name, {}, True)
    )
    return replace(
        layer, fields={field.lower(): "string" for field in fields} | layer.fields
    )


def load_layer(
    warehouse: Warehouse, files: DataFrame, layer: Layer, table: str
) -> DataFrame:
    """Overwrite `table` with a layer's features in an all-or-nothing load.

    A missing or unreadable file raises `ShapefileError` and leaves the existing table unchanged.
    Records without a geometry are kept with a null `geom`.
    """
    with ScratchSpace(warehouse.spark, "shapefiles") as scratch:
        records, bad_files, _ = decode_layer(files, layer, scratch)
        bad_records = records.filter(col("problem") != NO_POLYGON).select(
            "file_path", "problem"
        )
        if first_error := bad_files.union(bad_records).orderBy("file_path").first():
            raise ShapefileError(f"{first_error.file_path}: {first_error.problem}")
        if records.isEmpty():
            raise ShapefileError(f"there are no features for the layer {layer.name}")
        return _save_features(warehouse, table, records)


def load_sharded_layer(
    warehouse: Warehouse, files: DataFrame, layer: Layer, table: str
) -> ShardedLoadResult:
    """Overwrite `table` with the valid features from multiple shapefiles.

    Invalid files and records are listed in `<table>_skipped`.
    """
    with ScratchSpace(warehouse.spark, "shapefiles") as scratch:
        return _save_valid_features(
            warehouse, table, decode_layer(files, layer, scratch)
        )


def load_named_layers(
    warehouse: Warehouse,
    files: DataFrame,
    tables: Mapping[str, str] | None = None,
    publish: bool = False,
) -> DataFrame:
    """Overwrite each layer's table with its valid features, keeping all fields its files declare.

    `tables` maps layer names to table names; by default every layer goes to its `default_table`.
    Each shapefile needs a valid .prj, and `<table>_skipped` lists skipped files and records. With
    `publish`, each layer also replaces its regions in the boundaries table used by map queries.

    Returns one row per saved layer and field, with the field's type, its non-null and distinct
    value counts, and the layer's feature count and extent.
    """
    tables = default_tables(files) if tables is None else tables
    if len(set(tables.values())) < len(tables):
        raise ShapefileError("each layer needs a table of its own")
    field_values = constant_rows(
        warehouse.spark, [], f"layer string, {_FIELD_VALUE}, {_EXTENT}"
    )
    for name, table in tables.items():
        with ScratchSpace(warehouse.spark, "shapefiles") as scratch:
            decoded = decode_layer(
                files, Layer(name, fields=None, projected=True), scratch
            )
            features, _ = _save_valid_features(warehouse, table, decoded)
        if publish:
            publish_regions(warehouse, features, name)
        field_values = field_values.union(
            _explode_field_values(name, features, decoded.attributes)
        )
    return field_values.groupBy("layer", "field_name", "field_type").agg(
        count("value").alias("filled_count"),
        count_distinct("value").alias("distinct_count"),
        count("*").alias("feature_count"),
        *(F.min(side).alias(side) for side in ("west", "south")),
        *(F.max(side).alias(side) for side in ("east", "north")),
    )


def default_tables(files: DataFrame) -> dict[str, str]:
    """Map each layer in `files` to its `default_table`."""
    layer_rows = files.select("layer").distinct().collect()
    return {name: default_table(name) for (name,) in sorted(layer_rows)}


def default_table(layer_name: str) -> str:
    """Return the layer name as a table name, sanitized and hash-suffixed if invalid or reserved."""
    is_reserved = layer_name.endswith("_skipped") or any(
        layer_name == t.name for t in DECLARED_TABLES
    )
    if TABLE_NAME.fullmatch(layer_name) and not is_reserved:
        return layer_name
    return f"layer_{re.sub('[^A-Za-z0-9]', '_', layer_name)}_{zlib.crc32(layer_name.encode()):08x}"


def _explode_field_values(
    name: str, features: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Unpivot a layer to one row per feature and field, including the feature's extent."""
    field_structs = [
        struct(
            lit(attribute.field).alias("field_name"),
            lit("number" if attribute.is_numeric else "text").alias("field_type"),
            col(attribute.column).cast("string").alias("value"),
        )
        for attribute in attributes
    ]
    return features.select(
        array(*field_structs).cast(f"array<struct<{_FIELD_VALUE}>>").alias("cells"),
        bounding_box(flatten(flatten("geom"))).alias("box"),
    ).select(lit(name), inline("cells"), "box.*")


def _save_valid_features(
    warehouse: Warehouse, table: str, decoded: DecodedLayer
) -> ShardedLoadResult:
    skipped = (
        decoded.records.filter("problem IS NOT NULL")
        .select("file_path", "record_no", "problem")
        .unionByName(decoded.bad_files, allowMissingColumns=True)
        .withColumnRenamed("problem", "reason")
    )
    return ShardedLoadResult(
        _save_features(warehouse, table, decoded.records.filter("problem IS NULL")),
        warehouse.save(f"{table}_skipped", skipped),
    )


def _save_features(warehouse: Warehouse, table: str, records: DataFrame) -> DataFrame:
    return warehouse.save(
        table, records.drop("problem").withColumn("srid", lit(NAD83_SRID))
    )


def publish_regions(
    warehouse: Warehouse, features: DataFrame, layer_name: str
) -> DataFrame:
    """Publish loaded features as one layer of the boundaries table used by spatial joins.

    The layer's existing regions are replaced. Attributes are matched by column name.
    """
    other_layers = BOUNDARIES.conform(
        warehouse.read(BOUNDARIES).filter(col("layer") != layer_name)
    )
    regions = assign_surrogate_ids(
        features, ["file_path", "record_no"], other_layers, "region_id"
    )
    new_layer = BOUNDARIES.conform(regions.withColumn("layer", lit(layer_name)))
    return warehouse.replace(BOUNDARIES, other_layers.union(new_layer))


def describe_features(features: DataFrame) -> DataFrame:
    """Return the features with `geom` replaced by its point count and extent."""
    points = flatten(flatten("geom"))
    stats = {
        "point_count": coalesce(array_size(points), lit(0)),
        "box": bounding_box(points),
    }
    return features.withColumns(stats).select("*", "box.*").drop("geom", "srid", "box")


def export_county_map(
    warehouse: Warehouse, boundaries: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Save the simplified county layer and export it as GeoJSON.

    Returns each county's attributes and point counts with the `feature` read back from the export.
    """
    counties = warehouse.save("county_map", build_county_layer(boundaries, tolerance))
    exports.export_geojson(counties, warehouse.root, "counties", COUNTY_PROPERTIES)
    features = exports.read_geojson(warehouse.spark, warehouse.root, "counties")
    return counties.drop("geom").join(features, "region_id")
