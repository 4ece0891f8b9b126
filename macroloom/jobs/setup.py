"""Initialize a warehouse and report on its contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, when, year

from macroloom.schemas import OBSERVATIONS, RUN_LOG, SERIES, SOURCES
from macroloom.sources.providers import PROVIDERS, Provider
from macroloom.sources.tables import TableStore, constant_rows
from macroloom.sources.warehouse import Warehouse


def initialize(
    warehouse: Warehouse, run_time: datetime, seed: TableStore | None = None
) -> None:
    """Create any missing core tables and register the providers.

    Sources, series and observations are copied from `seed`, if provided. Existing tables are not
    overwritten.
    """
    for table in (SOURCES, SERIES, OBSERVATIONS, RUN_LOG):
        if not warehouse.holds(table):
            source_store = warehouse if seed is None or table is RUN_LOG else seed
            warehouse.replace(table, source_store.read(table))
    register_sources(warehouse, run_time)


def register_sources(
    warehouse: Warehouse, run_time: datetime, providers: Sequence[Provider] = PROVIDERS
) -> None:
    """Insert unregistered providers, matching by exact name. Existing sources are never updated."""
    names = [provider.name for provider in providers]
    registered_names, max_id = warehouse.sources.agg(
        collect_set(when(col("source_name").isin(names), col("source_name"))),
        greatest(F.max("source_id"), lit(0)),
    ).first()
    missing = [
        provider for provider in providers if provider.name not in registered_names
    ]
    if not missing:
        return
    rows = [
        {
            "source_id": source_id,
            "source_name": provider.name,
            "source_description": provider.description,
            "base_url": provider.base_url,
            "api_key_required": provider.api_key_required,
            "rate_limit_per_minute": provider.requests_per_minute,
        }
        for source_id, provider in enumerate(missing, start=max_id + 1)
    ]
    audit_columns = {"created_at": lit(run_time), "updated_at": lit(run_time)}
    warehouse.append(
        SOURCES,
        constant_rows(warehouse.spark, rows, SOURCES.ddl).withColumns(audit_columns),
    )


def storage_report(tables: TableStore) -> DataFrame:
    """Return series, observation and non-null value counts and the date range per source and year.

    A source with no observations gets one row with a null year.
    """
    per_series = tables.observations.groupBy(
        "series_id", year("observation_date").alias("year")
    ).agg(
        count("*").alias("rows"),
        count("value").alias("values"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )
    per_source = (
        per_series.join(tables.series, "series_id")
        .groupBy("source_id", "year")
        .agg(
            count("*").alias("series_count"),
            F.sum("rows").alias("observation_count"),
            F.sum("values").alias("value_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    count_columns = ["series_count", "observation_count", "value_count"]
    return (
        tables.sources.join(per_source, "source_id", "left")
        .fillna(0, count_columns)
        .select("source_name", "year", *count_columns, "first_date", "last_date")
    )
