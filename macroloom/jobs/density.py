"""Compute total and per-square-kilometre activity by region and year from shapefiles."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from macroloom.jobs import boundaries
from macroloom.operators.geo import maps
from macroloom.schemas import MULTIPOLYGON, Table
from macroloom.sources.scratch import materialize
from macroloom.sources.shapefiles.folders import SPLIT_BYTES, read_layers
from macroloom.sources.tables import constant_rows
from macroloom.sources.warehouse import Warehouse

_RECORD = {"file_path": "string", "record_no": "int"}


class DensityReport(NamedTuple):
    """Density per feature and year, plus the skipped shapefiles and records with their reasons."""

    density: DataFrame
    skipped: DataFrame


def activity_density(
    warehouse: Warehouse,
    folder: str,
    series_type: str = "Housing",
    frequency: str = "M",
    split_bytes: int = SPLIT_BYTES,
) -> DensityReport:
    """Load each subfolder's shapefiles as a layer and aggregate the series within each feature.

    Features are keyed by `layer`, `file_path` within the layer and `record_no`. Metrics come from
    `maps.compute_yearly_density`. Files larger than `split_bytes` are split across multiple tasks.
    """
    files = read_layers(warehouse.spark, folder, split_bytes)
    tables = boundaries.default_tables(files)
    boundaries.load_named_layers(warehouse, files, tables)

    def union_layers(suffix: str, columns: dict[str, str]) -> DataFrame:
        empty = constant_rows(
            warehouse.spark, [], f"layer string, {Table('any', columns).ddl}"
        )
        layers = (
            warehouse.read(Table(table + suffix, columns)).select(lit(layer), "*")
            for layer, table in tables.items()
        )
        return reduce(DataFrame.union, layers, empty)

    features = union_layers("", {**_RECORD, "geom": MULTIPOLYGON})
    features_with_ids = features.withColumn("region_id", monotonically_increasing_id())
    regions = materialize(features_with_ids, "features")
    series_filter = (col("series_type") == series_type) & (
        col("frequency") == frequency
    )
    density = maps.compute_yearly_density(
        warehouse.observations, warehouse.series.filter(series_filter), regions
    )
    return DensityReport(
        regions.drop("geom").join(density, "region_id").drop("region_id"),
        union_layers("_skipped", {**_RECORD, "reason": "string"}),
    )
