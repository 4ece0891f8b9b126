"""Load the manually maintained asset catalog and ontology from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from macroloom.operators.catalog import reconciliation, parse_catalog
from macroloom.schemas import CATALOG_LINES, ONTOLOGY, Table
from macroloom.sources.catalog_csv import read_csv
from macroloom.sources.warehouse import Warehouse

ASSETS = Table(
    "assets",
    {
        **CATALOG_LINES.columns,
        "sprint": "int",
        "created_timestamp": "timestamp",
        "source_id": "bigint",
        "to_ingest": "boolean",
    },
    key=CATALOG_LINES.key,
)


def load_catalog(
    warehouse: Warehouse, catalog_csv: str, ontology_csv: str | None = None
) -> DataFrame:
    """Overwrite the typed catalog table, and optionally the ontology table, from CSV files.

    Both headers are validated before anything is written. Returns the catalog.
    """
    raw_catalog = read_csv(warehouse.spark, catalog_csv, CATALOG_LINES)
    if ontology_csv is not None:
        terms = read_csv(warehouse.spark, ontology_csv, ONTOLOGY)
        warehouse.replace(ONTOLOGY, terms.dropna(thresh=2))
    return warehouse.replace(ASSETS, parse_catalog(raw_catalog, warehouse.sources))


def reconcile_catalog(
    warehouse: Warehouse, catalog_csv: str, ontology_csv: str | None = None
) -> DataFrame:
    """Load the catalog and return its reconciliation report. No status or series is corrected."""
    assets = load_catalog(warehouse, catalog_csv, ontology_csv)
    return reconciliation(assets, warehouse.series, warehouse.observations)
