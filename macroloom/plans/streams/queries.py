"""Queries that stream a snapshot table into a new warehouse and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs.rollups import MONTHLY_ROLLUP
from macroloom.operators.selection import join_series_metadata
from macroloom.plans.defaults import RUN_TIME, create_temp_warehouse
from macroloom.schemas import FEED, RESPONSES
from macroloom.sources.payloads import filter_by_providers
from macroloom.sources.providers import PROVIDERS
from macroloom.streaming import feed, quotes, responses
from macroloom.streaming.runner import StreamOptions

_CATCH_UP_OPTIONS = StreamOptions(clock=lambda: RUN_TIME)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into the warehouse and return the providers' observations."""
    warehouse = create_temp_warehouse(spark, data_dir)
    landing_path = warehouse.base.path(RESPONSES)
    responses.start_ingestion(
        warehouse, landing_path, _CATCH_UP_OPTIONS
    ).awaitTermination()
    series = filter_by_providers(warehouse.sourced_series, PROVIDERS)
    return join_series_metadata(
        warehouse.observations, series, "source_name", "source_series_id"
    ).select("source_name", "source_series_id", "observation_date", "value")


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the resulting monthly rollup."""
    warehouse = create_temp_warehouse(spark, data_dir)
    feed.start_monthly_rollup(
        warehouse, warehouse.base.path(FEED), _CATCH_UP_OPTIONS
    ).awaitTermination()
    return warehouse.read(MONTHLY_ROLLUP).drop("year")


def stream_fx_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return daily FX statistics for quotes that arrived within seven days."""
    warehouse = create_temp_warehouse(spark, data_dir)
    quotes.start_daily_rates(
        warehouse, warehouse.base.path(FEED), _CATCH_UP_OPTIONS
    ).awaitTermination()
    return warehouse.read(quotes.DAILY_RATES).drop("month")


def stream_fx_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the exchange rates normalized to USD."""
    warehouse = create_temp_warehouse(spark, data_dir)
    feed.start_usd_rates(
        warehouse, warehouse.base.path(FEED), _CATCH_UP_OPTIONS
    ).awaitTermination()
    return warehouse.read(feed.USD_RATES).drop("year")
