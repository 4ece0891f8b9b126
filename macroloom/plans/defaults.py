"""Defaults for the predefined queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from macroloom.sources.scratch import create_temp_folder
from macroloom.sources.tables import Snapshot
from macroloom.sources.warehouse import Warehouse

# The reporting date and write timestamp are fixed so that results are reproducible.
AS_OF = date(2025, 6, 30)
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse in the shared directory, backed by the snapshot tables."""
    return Warehouse(
        spark, create_temp_folder(spark, "warehouse"), base=Snapshot(spark, data_dir)
    )
