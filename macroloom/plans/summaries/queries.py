"""Daily, weekly and monthly rollups and their downstream reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from macroloom.jobs.rollups import MONTHLY_ROLLUP, refresh_range
from macroloom.jobs.upsert import merge_feed
from macroloom.operators import rollups
from macroloom.plans.defaults import AS_OF, RUN_TIME, create_temp_warehouse
from macroloom.schemas import FEED
from macroloom.sources.tables import Snapshot


def fx_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday FX quotes into daily statistics and save the result."""
    warehouse = create_temp_warehouse(spark, data_dir)
    summary = rollups.build_daily_quote_summary(warehouse.read(FEED), warehouse.series)
    return warehouse.save("fx_daily_summary", summary)


def volatility_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return FX rates with high intraday volatility in the last week, most volatile first."""
    tables = Snapshot(spark, data_dir)
    start_date = as_of - timedelta(days=7)
    summary = rollups.build_recent_quote_summary(
        tables.read(FEED), tables.series, start_date
    )
    return rollups.find_volatility_alerts(summary, tables.series, start_date)


def macro_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a monthly summary of each series, including its month-over-month change."""
    warehouse = create_temp_warehouse(spark, data_dir)
    return warehouse.save(
        "macro_monthly_summary", rollups.build_monthly_summary(warehouse.observations)
    )


def interest_rate_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interest rates by week and save the result."""
    warehouse = create_temp_warehouse(spark, data_dir)
    rate_series = warehouse.series.filter("series_type = 'Interest Rate'")
    weekly_rates = rollups.compute_weekly_rates(warehouse.observations, rate_series)
    return warehouse.save("interest_rate_weekly", weekly_rates)


def yield_spread(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute Treasury yields minus the federal funds rate for each of the last 12 weeks."""
    tables = Snapshot(spark, data_dir)
    return rollups.compute_yield_spread(
        tables.observations, tables.sourced_series, as_of
    )


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar months and to 7-day buckets."""
    return rollups.resample(Snapshot(spark, data_dir).observations, ("month", 7))


def refresh_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the monthly rollup, merge the feed, then refresh only January through May 2025."""
    warehouse = create_temp_warehouse(spark, data_dir)
    refresh_range(warehouse)
    merge_feed(warehouse, warehouse.read(FEED), RUN_TIME)
    refresh_range(warehouse, date(2025, 1, 1), date(2025, 6, 1))
    return warehouse.read(MONTHLY_ROLLUP).drop("month_end_value", "year")
